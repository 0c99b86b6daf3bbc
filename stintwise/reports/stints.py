"""Tyre stint reports: stint boundaries, pace, and pace changes within a stint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import is_valid, normalise_compound
from stintwise.functions.order_statistics import median
from stintwise.keys import LAP, STINT
from stintwise.operators.cleaning import flag_outliers
from stintwise.operators.groups import GroupOps
from stintwise.operators.results import union_all
from stintwise.operators.stints import with_derived_stint
from stintwise.sources.tables import read_races, read_timing_feed
from stintwise.workspace import checkpoint

MIN_LAPS_FOR_SLOPE = 5
MIN_LAPS_FOR_SHIFT = 8
MIN_LAPS_PER_SEGMENT = 3


def recover_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each driver's stint numbers from pit times alone and flag whether they match the feed's."""
    laps = read_races(spark, data_dir, "timing_laps").having("driver", "lap_number")
    return laps.over_races(with_derived_stint).select(
        "row_id",
        *LAP,
        "stint",
        "derived_stint",
        (F.col("stint") == F.col("derived_stint")).alias("agrees")
    )


def stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stint with its lap range, most common compound, and the median and MAD of valid lap times."""
    valid_lap_time = F.when(is_valid(), ms_to_seconds("lap_time_ms"))

    def summarise_stints(laps: DataFrame, groups: GroupOps) -> DataFrame:
        laps = groups.with_median(laps, STINT, "median_s", valid_lap_time)
        return groups.summarise(
            laps.withColumn("deviation_s", F.abs(valid_lap_time - F.col("median_s"))),
            STINT,
            first_lap=F.min("lap_number"),
            last_lap=F.max("lap_number"),
            laps_n=F.count("*"),
            compound=F.mode(normalise_compound(), deterministic=True),
            valid_laps_n=F.count("deviation_s"),
            median_s=F.max("median_s"),
            mad_s=median("deviation_s"),
        )

    stints = read_races(spark, data_dir, "timing_laps").over_latest_laps(
        summarise_stints, required=("stint",)
    )
    return stints.withColumn("mad_s", F.round("mad_s", 6))


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seconds lost per lap of tyre age in each stint by least-squares regression on its clean-air laps."""
    clean_air_laps = read_timing_feed(spark, data_dir).kept_laps().where("is_clean_air")
    return (
        clean_air_laps.dropna(subset=["driver", "stint", "tyre_life"])
        .groupBy(*STINT)
        .agg(
            F.min(normalise_compound()).alias("compound"),
            F.count("*").alias("laps_n"),
            F.regr_slope("lap_time_s", "tyre_life").alias("slope_s"),
            F.regr_intercept("lap_time_s", "tyre_life").alias("new_tyre_lap_s"),
            (F.min("tyre_life") < F.max("tyre_life")).alias("tyres_aged"),
        )
        .where((F.col("laps_n") >= MIN_LAPS_FOR_SLOPE) & F.col("tyres_aged"))
        .drop("tyres_aged")
    )


def stint_pace_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lap where each long stint's clean-air pace shifts most, e.g. from sudden tyre degradation."""
    return read_timing_feed(spark, data_dir).over_kept_laps(find_change_points)


def find_change_points(kept: DataFrame, groups: GroupOps) -> DataFrame:
    """Split each stint into two segments at the lap that minimises the squared error around the segment means.

    This is equivalent to maximising the between-segment variance, which one running sum gives for every split.
    """
    lap_time = F.col("lap_time_s")
    laps = kept.where("is_clean_air").dropna(subset="stint_lap_idx")
    laps = groups.running_sum(
        laps, STINT, ["stint_lap_idx"], through_n=F.lit(1), through_s=lap_time
    )
    laps = groups.totals(laps, STINT, laps_n=F.count("*"), total_s=F.sum(lap_time))

    before_n = F.col("through_n") - 1
    before_s = F.col("through_s") - lap_time
    after_n = F.col("laps_n") - before_n
    mean_before = F.try_divide(before_s, before_n)
    mean_after = (F.col("total_s") - before_s) / after_n
    candidate_split = F.struct(
        (before_n * after_n * (mean_after - mean_before) ** 2).alias("separation"),
        before_n.alias("laps_before_n"),
        F.col("lap_number").alias("shift_lap"),
        mean_before.alias("mean_before_s"),
        mean_after.alias("mean_after_s"),
    )
    has_enough_laps = (F.col("laps_n") >= MIN_LAPS_FOR_SHIFT) & (
        F.least(before_n, after_n) >= MIN_LAPS_PER_SEGMENT
    )
    best_splits = (
        laps.where(has_enough_laps)
        .groupBy(*STINT, "laps_n")
        .agg(F.max(candidate_split).alias("cut"))
    )
    return best_splits.select(*STINT, "laps_n", "cut.*").drop("separation")


def repeated_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the outlier filter to each stint until it drops no more laps, to show what a single pass misses."""
    return read_timing_feed(spark, data_dir).over_kept_laps(filter_until_converged)


def filter_until_converged(kept: DataFrame, groups: GroupOps) -> DataFrame:
    """Remove outliers iteratively. Stints with no outliers skip later passes, so the input shrinks quickly."""
    laps = kept.dropna(subset="stint_lap_idx").select(
        *STINT, "stint_lap_idx", "lap_time_s"
    )
    laps = groups.totals(laps, STINT, laps_before_n=F.count("*"))
    has_outliers = F.col("shrinks")
    converged = []
    while True:
        flagged = groups.totals(
            flag_outliers(laps, groups, STINT, F.col("lap_time_s")),
            STINT,
            shrinks=F.bool_or("is_outlier"),
            laps_after_n=F.count("*"),
            first_index=F.min("stint_lap_idx"),
        )
        # A converged stint needs only one representative row.
        should_keep = F.when(has_outliers, ~F.col("is_outlier")).otherwise(
            F.col("stint_lap_idx") == F.col("first_index")
        )
        remaining = checkpoint(flagged.where(should_keep))
        passes_n = F.lit(len(converged)).alias("extra_passes_n")
        converged.append(
            remaining.where(~has_outliers).select(
                *STINT, "laps_before_n", "laps_after_n", passes_n, "median_s"
            )
        )
        laps = remaining.where(has_outliers).select(*laps.columns)
        if laps.isEmpty():
            return union_all(converged)
