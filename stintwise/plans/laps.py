"""Lap-level diagnostics for the timing data cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import (
    is_accurate,
    is_green,
    is_pit_lap,
    is_timed,
    is_valid,
)
from stintwise.keys import ENTRY, LAP, RACE
from stintwise.operators.cleaning import flag_outliers, add_cleaning_flags
from stintwise.operators.gaps import with_gap_ahead, with_gap_on_track
from stintwise.operators.groups import GroupOps
from stintwise.options import CleanAirOptions
from stintwise.sources.tables import read_races, read_timing_feed


def gap_to_car_ahead(
    spark: SparkSession, data_dir: str, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Return each lap's gap to the car ahead in race order and its clean-air flag, before any filtering."""
    gaps = read_timing_feed(spark, data_dir).over_all_laps(
        lambda laps, groups: with_gap_ahead(laps, groups, options.clean_gap_s)
    )
    return gaps.select(
        "row_id",
        *LAP,
        "position",
        "ahead_row_id",
        "ahead_driver",
        "gap_ahead_s",
        "is_clean_air",
    )


def on_track_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's gap to the car physically ahead at the finish line, which may be a lapped car."""
    crossings = read_races(spark, data_dir, "timing_laps").having("driver", "time_ms")
    gaps = crossings.narrowed("row_id", "driver", "lap_number", "time_ms").over_races(
        with_gap_on_track
    )
    return gaps.select("row_id", *gaps.drop("row_id", "time_ms").columns)


def annotated_laps(
    spark: SparkSession, data_dir: str, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Return the laps used for clean-air features, with their gap, index within the stint and clean-air flag."""
    passthrough_columns = [
        "row_id",
        *ENTRY,
        "team",
        "lap_number",
        "position",
        "stint",
        "tyre_life",
        "compound",
    ]
    cleaned_laps = read_timing_feed(spark, data_dir).kept_laps(options)
    return cleaned_laps.select(
        *passthrough_columns,
        "lap_time_s",
        "gap_ahead_s",
        "stint_lap_idx",
        "is_clean_air",
    )


def stint_outlier_filter(
    spark: SparkSession, data_dir: str, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Return each lap evaluated by the outlier filter, with the median and MAD used and a `non_outlier` flag."""
    flagged_laps = read_timing_feed(spark, data_dir).over_all_laps(
        lambda laps, groups: add_cleaning_flags(laps.where("is_valid"), groups, options)
    )
    non_outlier = F.col("is_kept").alias("non_outlier")
    return flagged_laps.where(F.col("is_kept") | F.col("is_outlier")).select(
        "row_id",
        *LAP,
        "stint",
        "stint_lap_idx",
        "lap_time_s",
        "median_s",
        "mad_s",
        non_outlier,
    )


def race_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among each race's valid laps across all drivers. This is the rule for laps without stint data."""
    valid_laps = read_races(spark, data_dir, "timing_laps").where(is_valid())
    lap_times = valid_laps.narrowed(
        "row_id",
        "driver",
        "lap_number",
        ms_to_seconds("lap_time_ms").alias("lap_time_s"),
    )
    flagged_laps = lap_times.over_races(
        lambda laps, groups: flag_outliers(laps, groups, RACE, F.col("lap_time_s"))
    )
    return flagged_laps.select(
        "row_id",
        *LAP,
        "lap_time_s",
        F.col("median_s").alias("race_median_s"),
        F.col("mad_s").alias("race_mad_s"),
        (~F.col("is_outlier")).alias("non_outlier"),
    )


def lap_exclusion_funnel(
    spark: SparkSession, data_dir: str, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Count each race's laps by their first exclusion reason, classifying the rest as traffic or clean air."""
    category_conditions = {
        "untimed": ~is_timed(),
        "inaccurate": ~is_accurate(),
        "pit": is_pit_lap(),
        "not_green": ~is_green(),
        "failed_race": F.col("race_fails"),
        "trimmed": F.col("is_trimmed"),
        "outlier": F.col("is_outlier"),
        "traffic": ~F.col("is_clean_air"),
        "clean": F.lit(True),
    }
    lap_category = F.coalesce(
        *(
            F.when(condition, category)
            for category, condition in category_conditions.items()
        )
    )

    def count_by_category(laps: DataFrame, groups: GroupOps) -> DataFrame:
        flagged_laps = add_cleaning_flags(
            with_gap_ahead(laps, groups, options.clean_gap_s), groups, options
        )
        counts = [
            F.count_if(F.col("fate") == category).alias(f"{category}_n")
            for category in category_conditions
        ]
        return (
            flagged_laps.withColumn("fate", lap_category)
            .groupBy(*RACE)
            .agg(F.count("*").alias("rows_n"), *counts)
        )

    return read_timing_feed(spark, data_dir).over_all_laps(count_by_category)
