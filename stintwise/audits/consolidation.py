"""Merge both feeds into one lap table, filling each feed's missing data from the other."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.audits.reconciliation import match_drivers
from stintwise.keys import DRIVER_SEASON, LAP, SEASON
from stintwise.operators.resends import with_previous_lap
from stintwise.sinks.tables import save_table
from stintwise.sources.tables import read_page_laps, read_races
from stintwise.workspace import ScratchTable, output_folder


def consolidate_lap_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge laps from both feeds, keeping the highest-priority lap time and its `source`.

    The priority order is the timing feed, the pace-only feed, then the time derived from the session clock.
    Non-positive times are ignored. `conflicts` flags laps for which the two feeds report different times.
    """
    laps = read_races(spark, data_dir, "timing_laps")
    page_laps = ScratchTable(spark).save(read_page_laps(spark, data_dir))
    id_map = (
        match_drivers(laps.rows, page_laps)
        .where("is_mutual")
        .select(*DRIVER_SEASON, "driver_id")
    )
    pace_only_laps = page_laps.join(id_map, [*SEASON, "driver_id"]).groupBy(*LAP)
    pace_only_laps = pace_only_laps.agg(
        F.min(_positive_or_null(F.col("lap_time_ms"))).alias("pace_only")
    )
    timing_laps = laps.over_latest_laps(
        lambda rows, groups: with_previous_lap(rows, groups, "time_ms")
    ).select(
        *LAP,
        "row_id",
        _positive_or_null(F.col("lap_time_ms")).alias("timing"),
        _positive_or_null(F.try_subtract("time_ms", "before.time_ms")).alias("clock"),
    )
    sources = ["timing", "pace_only", "clock"]
    consolidated = timing_laps.join(pace_only_laps, LAP, "full").select(
        *LAP,
        "row_id",
        F.coalesce(*sources).alias("lap_time_ms"),
        F.coalesce(
            *(F.when(F.col(source).isNotNull(), source) for source in sources)
        ).alias("source"),
        (F.col("timing") != F.col("pace_only")).eqNullSafe(True).alias("conflicts"),
    )
    return save_table(
        consolidated,
        output_folder(spark, output_dir, "consolidate_lap_feeds"),
        "consolidated_laps",
    )


def _positive_or_null(time_ms: Column) -> Column:
    return F.when(time_ms > 0, time_ms)
