"""Detect missing, duplicate and inconsistent records within a single source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import ENTRY, LAP, RACE, SEASON
from stintwise.operators.groups import GroupOps
from stintwise.options import DATASETS, TIMING_FEED
from stintwise.sinks.tables import save_table
from stintwise.sources.json_feed import validate_lap_pages
from stintwise.sources.saved_results import parse_saved_results
from stintwise.sources.tables import read_races, read_table
from stintwise.workspace import checkpoint, output_folder

CLOCK_TOLERANCE_MS = 1


def page_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate pages, invalid pages and timings missing from the declared total, per race."""
    pages = validate_lap_pages(read_table(spark, data_dir, "lap_pages"))
    laps = pages.select("*", F.posexplode_outer("laps").alias("lap_slot", "lap")).drop(
        "laps"
    )
    timings = laps.withColumn("lap_number", F.col("lap.number").try_cast("int")).select(
        "*", F.posexplode_outer("lap.Timings.driverId").alias("slot", "driver_id")
    )

    # Each page's first row also produces a page-level row, so pages and timings are counted from a single parse.
    is_first_page_row = (F.coalesce("lap_slot", F.lit(0)) == 0) & (
        F.coalesce("slot", F.lit(0)) == 0
    )
    is_page = F.col("is_page")
    items = timings.withColumn("is_page", F.explode(F.lit([True, False]))).where(
        F.when(is_page, is_first_page_row).otherwise(F.col("slot").isNotNull())
    )
    distinct_items = items.groupBy(
        *RACE,
        "is_page",
        F.when(is_page, F.col("page_offset")).otherwise(F.col("lap_number")),
        F.when(~is_page, F.col("driver_id")),
    ).agg(
        F.count("*").alias("copies"),
        F.count("fault").alias("bad_n"),
        F.max("total").alias("total"),
    )

    pages_n = F.sum(F.when(is_page, F.col("copies")))
    declared_total = F.max("total")
    distinct_timings_n = F.count_if(~is_page)
    return distinct_items.groupBy(*RACE).agg(
        pages_n.alias("pages_n"),
        (pages_n - F.count_if(is_page)).alias("repeated_pages_n"),
        F.sum("bad_n").alias("bad_pages_n"),
        declared_total.alias("declared_total"),
        (F.sum("copies") - pages_n).alias("timings_n"),
        distinct_timings_n.alias("distinct_timings_n"),
        (declared_total - F.least(declared_total, distinct_timings_n)).alias(
            "missing_n"
        ),
    )


def lap_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing laps, conflicting duplicates and session clock mismatches, per race and driver."""
    return (
        read_races(spark, data_dir, "timing_laps")
        .having("driver", "lap_number")
        .over_races(_check_lap_sequences)
    )


def _check_lap_sequences(rows: DataFrame, groups: GroupOps) -> DataFrame:
    laps = rows.groupBy(*LAP).agg(
        F.count("*").alias("rows_n"),
        (F.min("lap_time_ms") != F.max("lap_time_ms")).alias("conflicts"),
        F.max_by("lap_time_ms", "row_id").alias("lap_time_ms"),
        F.max_by("time_ms", "row_id").alias("time_ms"),
    )
    lap_number = F.col("lap_number").cast("bigint")
    laps = groups.previous(
        laps, ENTRY, ["lap_number"], lap_before=lap_number, started_ms=F.col("time_ms")
    )
    drift_ms = F.abs(F.col("time_ms") - F.col("started_ms") - F.col("lap_time_ms"))
    clock_mismatch = (F.col("lap_before") == lap_number - 1) & (
        drift_ms > CLOCK_TOLERANCE_MS
    )
    return laps.groupBy(*ENTRY).agg(
        F.sum("rows_n").alias("rows_n"),
        F.count("*").alias("laps_n"),
        (F.max(lap_number) - F.min(lap_number) + 1 - F.count("*")).alias(
            "missing_laps_n"
        ),
        F.count_if("conflicts").alias("conflicting_laps_n"),
        F.count_if(clock_mismatch).alias("clock_mismatches_n"),
    )


def invariant_violations() -> dict[str, Column]:
    """Return a predicate for each pace metric invariant, true for result rows that violate it."""

    def column_for_feed(timing_col: str, pace_only_col: str) -> Column:
        return F.when(F.col("dataset") == TIMING_FEED, F.col(timing_col)).otherwise(
            F.col(pace_only_col)
        )

    valid_n = F.col("valid_laps_n")
    laps_n = column_for_feed("clean_air_laps_n", "valid_laps_n")
    median = column_for_feed("clean_air_lap_time_median_s", "lap_time_median_s")
    p25 = column_for_feed("clean_air_lap_time_p25_s", "lap_time_p25_s")
    best5 = column_for_feed("clean_air_best5_median_s", "best5_median_s")
    return {
        "bad_count": ~((valid_n >= 1) & laps_n.between(0, valid_n)).eqNullSafe(True),
        "bad_null": (median.isNull() != (laps_n == 0))
        | (p25.isNull() != (laps_n == 0)),
        "bad_best5": best5.isNull() != (laps_n < 5),
        "bad_order": (p25 > median) | (best5 > median),
    }


def saved_feature_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count saved driver rows that violate an invariant, and write one row per violation."""
    checks = invariant_violations()
    rows = checkpoint(parse_saved_results(read_table(spark, data_dir, "feature_files")))
    rows = rows.where(F.col("error").isNull() & F.col("dataset").isin(*DATASETS))

    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in checks.items()))
    )
    output_dir = output_folder(spark, output_dir, "saved_feature_checks")
    save_table(
        rows.withColumn("law", F.explode(violations)), output_dir, "offending_rows"
    )

    violation_counts = [
        F.count_if(is_violated).alias(f"{name}_n")
        for name, is_violated in checks.items()
    ]
    return rows.groupBy(*SEASON, "dataset").agg(
        F.count("*").alias("rows_n"), *violation_counts
    )
