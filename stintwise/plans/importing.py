"""Import downloaded files into the input tables. Re-importing replaces only the rows with matching keys.

Unreadable files do not fail an import. They are quarantined: listed with their `path` and `fault` in the returned
table, which is saved under `quarantine/` in the data directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import is_valid
from stintwise.keys import RACE, SEASON
from stintwise.operators.conform import apply_export_metadata
from stintwise.sinks.tables import save_table
from stintwise.sources.export_files import NO_UNIT
from stintwise.sources.files import (
    FileRows,
    read_page_files,
    read_race_list_files,
    read_schedule_files,
    read_season_files,
)
from stintwise.sources.listing import list_files
from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.sources.tables import read_timing_feed, table_path, writable_table
from stintwise.sources.timing_export import (
    MIXED_COLUMNS,
    build_export_metadata,
    open_lap_exports,
)
from stintwise.workspace import hadoop_path, temporary_folder


def create_missing_tables(spark: SparkSession, data_dir: str) -> None:
    """Create an empty table for each input missing from `data_dir`, so that every job can run against it."""
    for table in TABLE_SCHEMAS:
        file_system, path = hadoop_path(spark, table_path(data_dir, table))
        if not file_system.exists(path):
            file_system.mkdirs(path)


def import_laps(
    spark: SparkSession, data_dir: str, source: str, duration_unit: str | None = None
) -> DataFrame:
    """Upsert Parquet exports by race. Race keys come from `series_id=<s>/year=<y>/round=<r>/` paths or file columns.

    A race with an unreadable file in its directory produces an error row in the season run. Raises `ValueError` before
    storing anything if `duration_unit` is required but missing, or if a race's files have different columns.
    If a file is corrupted or deleted after validation, the import fails before any laps are replaced.
    """
    with temporary_folder(spark) as temp_dir:
        parsed, races = open_lap_exports(
            list_files(spark, source), temp_dir, duration_unit
        )
        if unitless_file := parsed.reports.where(F.col("fault") == NO_UNIT).first():
            raise ValueError(
                f"{unitless_file.path} has plain numbers for times, so a duration unit is needed"
            )
        races = races.union(parsed.reports.select("file_id", *RACE).dropna()).distinct()
        metadata = save_table(
            build_export_metadata(races.join(parsed.reports.drop(*RACE), "file_id")),
            temp_dir,
            "notes",
        )
        if (
            mixed_schema_race := metadata.where(F.col("fault") == MIXED_COLUMNS)
            .select(*RACE)
            .first()
        ):
            raise ValueError(
                f"the files of race {tuple(mixed_schema_race)} differ in their columns"
            )
        # Write metadata first, so an interrupted import never leaves laps without the metadata explaining their nulls.
        writable_table(spark, data_dir, "lap_exports", RACE).replace(metadata)
        writable_table(spark, data_dir, "timing_laps", RACE).replace(
            parsed.rows, removed=metadata
        )
        return quarantine_files(parsed.reports, data_dir, "timing_laps")


def describe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the timing tables by race: row count, missing columns, timed and valid lap counts, and total times."""
    feed = read_timing_feed(spark, data_dir)
    agg_exprs = {
        "timed_laps_n": F.count("lap_time_ms"),
        "valid_laps_n": F.count_if(is_valid()),
        "lap_time_sum_s": F.sum(F.col("lap_time_ms").cast("double")) / 1000,
        "last_time_s": F.max(ms_to_seconds("time_ms")),
    }
    races = apply_export_metadata(feed.laps, feed.exports).groupBy(*RACE)
    races = races.agg(
        F.count("*").alias("rows_n"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    absent_columns = F.sort_array(F.coalesce("absent_columns", F.array())).alias(
        "absent_columns"
    )
    return races.join(feed.exports, RACE, "left").select(
        *RACE, "rows_n", absent_columns, *agg_exprs
    )


def import_schedules(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Upsert CSV schedules from `series_id=<s>/year=<y>/` by season. Headers may differ between files."""
    return _import_files(
        spark, data_dir, source, read_schedule_files, "fresh_schedules", SEASON
    )


def import_pages(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Upsert saved JSON lap pages from `series_id=<s>/year=<y>/round=<r>/` by file."""
    return _import_files(
        spark, data_dir, source, read_page_files, "lap_pages", [*RACE, "page_id"]
    )


def import_race_lists(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Upsert saved JSON race lists from `series_id=<s>/year=<y>/` by file."""
    return _import_files(
        spark,
        data_dir,
        source,
        read_race_list_files,
        "race_lists",
        [*SEASON, "list_id"],
    )


def import_season_files(spark: SparkSession, data_dir: str, source: str) -> None:
    """Upsert previous runs' season CSVs from `series_id=<s>/<dataset>/` by file."""
    files = read_season_files(spark, source)
    writable_table(
        spark, data_dir, "feature_files", ["series_id", "folder", "file_name"]
    ).replace(files)


def quarantine_files(reports: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Save and return the `path`, race key and `fault` of each invalid file."""
    return save_table(
        reports.dropna(subset="fault").select("path", *RACE, "fault"),
        data_dir,
        f"quarantine/{name}",
    )


def _import_files(
    spark: SparkSession,
    data_dir: str,
    source: str,
    reader: Callable[[DataFrame, str], FileRows],
    table: str,
    key_columns: Sequence[str],
) -> DataFrame:
    with temporary_folder(spark) as temp_dir:
        parsed = reader(list_files(spark, source), temp_dir)
        writable_table(spark, data_dir, table, key_columns).replace(parsed.rows)
        return quarantine_files(parsed.reports, data_dir, table)
