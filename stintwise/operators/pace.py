"""Pace statistics per driver and race, for either feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.order_statistics import median, median_of_smallest, quantile
from stintwise.keys import ENTRY, RACE
from stintwise.operators.groups import GroupOps, Keys, Aggregation

BEST_LAPS = 5
MIN_LAPS_FOR_PACE = 5


def clean_air_aggregations(clean_time_col: str) -> dict[str, Aggregation]:
    """Return the aggregations for a column that holds the lap time for clean-air laps and null otherwise."""
    return {
        "clean_air_laps_n": F.count(clean_time_col),
        "clean_air_lap_time_median_s": median(clean_time_col),
        "clean_air_lap_time_p25_s": quantile(clean_time_col, 0.25),
        "clean_air_best5_median_s": median_of_smallest(clean_time_col, BEST_LAPS),
    }


def clean_air_statistics(
    kept: DataFrame, groups: GroupOps, clean_gap_s: float, variant: Keys = ()
) -> DataFrame:
    """Aggregate representative laps into overall and clean-air pace per race, driver and team."""
    clean_air_aggs = clean_air_aggregations("clean_time_s")
    return groups.summarise(
        kept.withColumn(
            "clean_time_s", F.when(F.col("is_clean_air"), F.col("lap_time_s"))
        ),
        [*variant, *ENTRY, "team"],
        valid_laps_n=F.count("lap_time_s"),
        clean_air_laps_n=clean_air_aggs.pop("clean_air_laps_n"),
        lap_time_median_s=median("lap_time_s"),
        **clean_air_aggs,
    ).withColumn("clean_gap_s", F.lit(float(clean_gap_s)))


def pace_only_outcomes(
    timings: DataFrame, groups: GroupOps, error_code: str
) -> DataFrame:
    """Compute pace over all timed laps per race and driver, from timings with a nullable `fault` column.

    A race with any fault produces a single row with `error_code` and null metrics. A driver with no timed laps
    gets a row with a lap count of zero, which records that the race had input.
    """
    has_fault = F.col("fault").isNotNull()
    metrics = {
        "valid_laps_n": F.count("lap_time_s"),
        "lap_time_median_s": median("lap_time_s"),
        "lap_time_p25_s": quantile("lap_time_s", 0.25),
        "best5_median_s": median_of_smallest("lap_time_s", BEST_LAPS),
    }
    # Group faulty rows under a null driver, so every failed race has one group to use as its error row.
    keyed_timings = timings.withColumn("driver", F.when(~has_fault, F.col("driver_id")))
    entries = groups.summarise(
        keyed_timings, ENTRY, **metrics, has_fault=F.bool_or(has_fault)
    )
    race_failed = F.col("race_fails")
    return (
        groups.totals(entries, RACE, race_fails=F.bool_or("has_fault"))
        .where(~race_failed | F.col("has_fault"))
        .select(
            *ENTRY,
            *(F.when(~race_failed, F.col(name)).alias(name) for name in metrics),
            F.when(race_failed, error_code).alias("error"),
        )
    )


def filter_pace_laps(kept: DataFrame) -> DataFrame:
    """Keep clean-air laps with a positive lap time, which are comparable between cars."""
    return kept.where(F.col("is_clean_air") & (F.col("lap_time_s") > 0))


def driver_paces(kept: DataFrame, groups: GroupOps, **more: Aggregation) -> DataFrame:
    """Compute `pace_s`, the median clean-air lap time, per race and non-null driver with enough clean-air laps."""
    paces = groups.summarise(
        filter_pace_laps(kept).dropna(subset="driver"),
        ENTRY,
        clean_laps_n=F.count("*"),
        pace_s=median("lap_time_s"),
        **more,
    )
    return paces.where(F.col("clean_laps_n") >= MIN_LAPS_FOR_PACE)


def pace_ratios(kept: DataFrame, groups: GroupOps, **more: Aggregation) -> DataFrame:
    """Return driver paces with `pace_ratio`: pace normalized by the race median, comparable across circuits."""
    paces = groups.with_median(
        driver_paces(kept, groups, **more), RACE, "field_pace_s", F.col("pace_s")
    )
    return paces.withColumn("pace_ratio", F.col("pace_s") / F.col("field_pace_s")).drop(
        "field_pace_s"
    )


def team_entries(features: DataFrame) -> DataFrame:
    """Select the clean-air median as `pace_s` for entries with a driver, a team and enough clean-air laps."""
    eligible = features.dropna(subset=["driver", "team"]).where(
        F.col("clean_air_laps_n") >= MIN_LAPS_FOR_PACE
    )
    return eligible.select(
        *ENTRY, "team", F.col("clean_air_lap_time_median_s").alias("pace_s")
    )
