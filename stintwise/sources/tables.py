"""Access to the input tables, each stored as a Parquet file or folder in the data directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stintwise.keys import RACE
from stintwise.operators.races import RaceRows
from stintwise.operators.timing_feed import TimingFeed
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sources.json_feed import (
    MAX_TIMINGS_PER_PAGE,
    as_timing_laps,
    validate_lap_pages,
    explode_page_timings,
)
from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.workspace import folder_bytes, matching_paths

# Tables that are bucketed by race, mapped to the maximum number of laps per row.
_LAPS_PER_ROW = {"timing_laps": 1, "lap_pages": MAX_TIMINGS_PER_PAGE, "text_laps": 1}
_IMPORT_METADATA_SCHEMAS = {
    "timing_laps": "file_id long",
    "fresh_schedules": "file_id long",
    "lap_exports": "fault string",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def imported_table(spark: SparkSession, data_dir: str, table: str) -> KeyedTable | None:
    """Return the imported table, including its import metadata, or None if it is plain Parquet."""
    keyed_table = KeyedTable.stored_at(spark, table_path(data_dir, table))
    return keyed_table and replace(keyed_table, row_weight=_LAPS_PER_ROW.get(table, 1))


def read_table(
    spark: SparkSession, data_dir: str, table: str, with_notes: bool = False
) -> DataFrame:
    """Read a plain or imported table with its declared schema, which avoids opening files for schema inference.

    `with_notes` adds the import metadata columns: a row's source `file_id`, or an export's `fault`.
    """
    keyed_table = imported_table(spark, data_dir, table)
    schema = _schema(table, with_notes)
    if keyed_table:
        return replace(keyed_table, schema=schema).read()
    return _read_plain_parquet(spark, table_path(data_dir, table), schema)


def writable_table(
    spark: SparkSession, data_dir: str, table: str, key: Sequence[str]
) -> KeyedTable:
    """Return an input table that imports upsert into by `key`, initialised from any plain Parquet in its folder."""
    path = table_path(data_dir, table)
    schema = _schema(table, with_notes=True)
    keyed_table = KeyedTable(
        spark,
        path,
        key,
        schema,
        table in _LAPS_PER_ROW,
        row_weight=_LAPS_PER_ROW.get(table, 1),
    )
    if (
        not keyed_table.exists()
        and matching_paths(spark, path)
        and folder_bytes(spark, path)
    ):
        keyed_table.load(_read_plain_parquet(spark, path, schema))
    return keyed_table


def unreadable_races(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the races with an export that failed to import, or None if no import was ever attempted."""
    export_metadata = imported_table(spark, data_dir, "lap_exports")
    return export_metadata and export_metadata.read().dropna(subset="fault").select(
        *RACE
    )


def read_races(spark: SparkSession, data_dir: str, table: str) -> RaceRows:
    """Read a table for per-race processing, reusing its bucket layout and size statistics if it was imported."""
    df = read_table(spark, data_dir, table)
    keyed_table = imported_table(spark, data_dir, table)
    return RaceRows(df, keyed_table.layout()) if keyed_table else RaceRows(df)


def read_timing_feed(spark: SparkSession, data_dir: str) -> TimingFeed:
    laps = read_races(spark, data_dir, "timing_laps")
    return TimingFeed(
        laps.rows, read_table(spark, data_dir, "lap_exports"), laps.layout
    )


def read_page_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pace-only feed's laps for comparison with timing laps. An invalid page loses only its own timings."""
    return as_timing_laps(
        explode_page_timings(
            validate_lap_pages(read_table(spark, data_dir, "lap_pages"))
        )
    )


def _schema(table: str, with_notes: bool) -> str:
    return ", ".join(
        filter(
            None,
            [TABLE_SCHEMAS[table], with_notes and _IMPORT_METADATA_SCHEMAS.get(table)],
        )
    )


def _read_plain_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if not matching_paths(spark, f"{path}/segment=*"):
        return reader.parquet(path)
    # The initial import was interrupted, so read only the files that predate it.
    original_glob = f"{path}/{{*.parquet,series_id=*,year=*}}"
    return (
        reader.option("basePath", path).parquet(original_glob)
        if matching_paths(spark, original_glob)
        else reader.parquet()
    )
