"""Lap-level models that predict lap time, pit stops and timing accuracy."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import (
    is_neutralised,
    is_pit_lap,
    is_timed,
    is_valid,
    normalise_compound,
)
from stintwise.keys import ENTRY, LAP, RACE, RACE_LAP
from stintwise.models.training import SavedModel, clip, is_holdout, select_features
from stintwise.operators.groups import GroupOps
from stintwise.operators.resends import with_previous_lap, with_latest_previous_lap
from stintwise.options import CleanAirOptions
from stintwise.sources.tables import read_races
from stintwise.workspace import checkpoint, output_folder

COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")
HALF_WORN_LAPS = 10
# Clipping bound for lap time deltas. Larger deltas come from incidents, which a pace model should not fit.
TYPICAL_LAP_DELTA_S = 1.0


def next_lap_time_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a next-lap-time model on a driver's earlier laps, tyres and traffic, and score the holdout races."""
    examples = checkpoint(
        read_races(spark, data_dir, "timing_laps").over_latest_laps(
            build_lap_time_examples
        )
    )
    model = SavedModel(f"{output_folder(spark, output_dir, 'models')}/next_lap_time")
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    scored = model.train_and_score(
        estimator,
        examples.where(~is_holdout()),
        examples.where(is_holdout()),
        default=0,
    )
    predicted_s = (F.col("typical_s") + F.col("prediction")).alias("predicted_s")
    predictions = scored.select(
        "row_id", *LAP, "lap_time_s", "previous_lap_s", predicted_s
    )
    model.report_errors(
        predictions, "lap_time_s", "predicted_s", baseline=F.col("previous_lap_s")
    )
    return predictions


def build_lap_time_examples(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Build one example per valid lap that follows another valid lap.

    The label is the clipped difference from the median of the previous three lap times.
    """
    order_by = [F.col("time_ms").isNull(), "time_ms", "row_id"]
    laps = groups.previous(
        laps, RACE_LAP, order_by, ahead=F.struct("time_ms", "lap_time_ms")
    )
    valid_laps = laps.where(is_valid()).withColumns(
        {
            "lap_time_s": ms_to_seconds("lap_time_ms"),
            "gap_s": ms_to_seconds("time_ms") - ms_to_seconds("ahead.time_ms"),
            "ahead_lap_s": ms_to_seconds("ahead.lap_time_ms"),
        }
    )
    valid_laps = with_previous_lap(valid_laps, groups, "gap_s", "ahead_lap_s")
    lag_source = F.struct("lap_time_s", "stint", "lap_number")
    for lag in (1, 2, 3, 4):
        valid_laps = groups.previous(
            valid_laps, ENTRY, ["lap_number"], **{f"back_{lag}": lag_source}
        )
        lag_source = F.col(f"back_{lag}")

    lag1_s = F.col("back_1.lap_time_s")

    def lag_within_stint(lag: int) -> Column:
        lap = F.col(f"back_{lag}")
        is_consecutive = lap["lap_number"] + lag == F.col("lap_number")
        return F.when(
            is_consecutive | (lap["stint"] == F.col("stint")), lap["lap_time_s"]
        )

    lag2_s = lag_within_stint(2)
    lag3_s = lag_within_stint(3)
    median_s = F.greatest(
        F.least(lag1_s, lag2_s), F.least(F.greatest(lag1_s, lag2_s), lag3_s)
    )
    # With fewer than three laps in this stint, a lap from an earlier stint can still flag the last lap as an outlier.
    fallback_s = F.col("back_2.lap_time_s")
    is_outlier = (fallback_s > 0) & ((lag1_s <= 0) | (lag1_s > fallback_s * 1.5))
    examples = valid_laps.dropna(subset="before").withColumn(
        "typical_s",
        F.when(lag2_s.isNotNull() & lag3_s.isNotNull(), median_s)
        .when(is_outlier, fallback_s)
        .otherwise(lag1_s),
    )

    def clipped_delta(lap_time_s: Column) -> Column:
        return clip(lap_time_s - F.col("typical_s"), TYPICAL_LAP_DELTA_S)

    closeness = F.greatest(
        1 - F.col("before.gap_s") / CleanAirOptions.clean_gap_s, F.lit(0)
    )
    features = {
        "last_lap": clipped_delta(lag1_s),
        **{
            f"lap_{lag}_back": clipped_delta(lag_within_stint(lag)) for lag in (2, 3, 4)
        },
        "new_tyres": lag2_s.isNull(),
        "short_history": F.when(lag3_s.isNull(), clipped_delta(lag2_s)),
        "closeness": closeness,
        "held_up": closeness * clipped_delta(F.col("before.ahead_lap_s")),
        "tyre_age": _log_tyre_age(),
        **_one_hot_compounds(),
    }
    label = clipped_delta(F.col("lap_time_s")).alias("label")
    time_cols = ["lap_time_s", lag1_s.alias("previous_lap_s"), "typical_s"]
    return select_features(examples, features, "row_id", *LAP, *time_cols, label)


def pit_stop_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of the probability that a car pits on its upcoming lap, and score the holdout races."""
    laps = read_races(spark, data_dir, "timing_laps")
    examples = checkpoint(
        laps.over_latest_laps(build_pit_stop_examples, required=("tyre_life",))
    )
    model = SavedModel(f"{output_folder(spark, output_dir, 'models')}/pit_stop")
    estimator = LogisticRegression(regParam=1e-4, tol=1e-4)
    scored = model.train_and_score(
        estimator,
        examples.where(~is_holdout()),
        examples.where(is_holdout()),
        default=0,
    )
    predictions = scored.select(
        "row_id",
        *LAP,
        (F.col("label") == 1).alias("pitted"),
        F.col("prediction").alias("pit_probability"),
    )
    model.report_ranking(predictions, "pitted", "pit_probability")
    return predictions


def build_pit_stop_examples(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Build one example per lap, with features for tyre state and events on the previous lap."""
    laps = laps.withColumns({"neutralised": is_neutralised(), "pit_lap": is_pit_lap()})
    features = {
        "tyre_age": _log_tyre_age(),
        "tyre_age_squared": _log_tyre_age() ** 2,
        "fresh_tyres": F.col("tyre_life") <= HALF_WORN_LAPS / 2,
        **_one_hot_compounds(),
        "first_stint": F.col("stint") == 1,
        "distance": F.log1p(F.greatest("lap_number", F.lit(0))),
        "after_neutralised_lap": F.col("before.neutralised"),
        "after_pit_lap": F.col("before.pit_lap"),
    }
    label = F.col("pit_in_time_ms").isNotNull().cast("double").alias("label")
    return select_features(
        with_previous_lap(laps, groups, "neutralised", "pit_lap"),
        features,
        "row_id",
        *LAP,
        label,
    )


def lap_accuracy_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of the feed's accuracy flag, and score the holdout races and all laps where the flag is null."""
    examples = checkpoint(
        read_races(spark, data_dir, "timing_laps").over_races(build_accuracy_examples)
    )
    is_training = F.col("is_accurate").isNotNull() & ~is_holdout()
    model = SavedModel(f"{output_folder(spark, output_dir, 'models')}/lap_accuracy")
    # A regression tree on a 0/1 label predicts each leaf's positive rate, which is a calibrated probability.
    estimator = DecisionTreeRegressor(maxDepth=8, minInstancesPerNode=20, seed=1)
    scored = model.train_and_score(
        estimator, examples.where(is_training), examples.where(~is_training), default=1
    )
    predictions = scored.select(
        "row_id",
        *RACE,
        "is_accurate",
        F.col("prediction").alias("accurate_probability"),
    )
    model.report_ranking(predictions, "is_accurate", "accurate_probability")
    return predictions


def build_accuracy_examples(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Build one example per row, with features for lap type, clock drift and lap time relative to the race median."""
    laps = groups.with_median(laps, RACE, "usual_ms", F.col("lap_time_ms"))
    laps = with_latest_previous_lap(laps, groups, "time_ms")
    elapsed_ms = F.col("time_ms") - F.col("before.time_ms")
    drift_ms = F.abs(elapsed_ms - F.col("lap_time_ms"))
    ratio_to_median = F.try_divide(F.coalesce("lap_time_ms", elapsed_ms), "usual_ms")
    features = {
        "pit_lap": is_pit_lap(),
        "neutralised": is_neutralised(),
        "no_status": F.col("track_status").isNull(),
        "opening_lap": F.col("lap_number") == 1,
        "untimed": ~is_timed(),
        "no_clock": F.col("time_ms").isNull(),
        **{
            f"drift_over_{threshold}_ms": drift_ms > threshold
            for threshold in (1, 100, 1000)
        },
        "timed_coarsely": F.col("lap_time_ms") % 100 == 0,
        "impossibly_fast": ratio_to_median < 0.8,
        **{
            f"slower_by_{percent}_percent": ratio_to_median > 1 + percent / 100
            for percent in (3, 10, 20, 80)
        },
    }
    label = F.col("is_accurate").cast("double").alias("label")
    return select_features(laps, features, "row_id", *RACE, "is_accurate", label)


def _log_tyre_age() -> Column:
    """Return log tyre age, centred on a half-worn set so that it is nearly uncorrelated with its square."""
    return F.when(
        F.col("tyre_life") >= 0, F.log((F.col("tyre_life") + 1.0) / HALF_WORN_LAPS)
    )


def _one_hot_compounds() -> dict[str, Column]:
    return {
        compound.lower(): normalise_compound() == compound for compound in COMPOUNDS
    }
