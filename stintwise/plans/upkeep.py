"""Compaction and storage usage reports for stored tables. Both require only the table path."""

from collections.abc import Collection
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sinks.segments import MANIFEST_FILE, SegmentStore
from stintwise.workspace import matching_paths

BUCKET_BYTES = 4 << 30


def list_stored_tables(spark: SparkSession, root_dir: str) -> list[str]:
    """Return the path of the table at `root_dir` or, if it is not a table, the paths of the tables under it."""

    def find_table_paths(pattern: str) -> set[str]:
        manifest_paths = matching_paths(
            spark, f"{root_dir.rstrip('/')}{pattern}/segment=*/{MANIFEST_FILE}"
        )
        return {path.rsplit("/", 2)[0] for path in manifest_paths}

    return sorted(
        find_table_paths("") or find_table_paths("/*") | find_table_paths("/*/*")
    )


def compact_table(
    spark: SparkSession,
    path: str,
    years: Collection[int] | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> list[str]:
    """Merge each year's small files and drop superseded records. An interruption leaves the table unchanged.

    If `years` is given, only those years are read or written. Otherwise, the table is rebucketed when any year's
    average bucket size exceeds `bucket_bytes`. The bucket count at least doubles, which limits full rewrites to one
    per doubling in size.

    Superseded folders written by this run are deleted. Those from earlier runs are returned instead, for the storage
    owner to delete once all reads that started before this call have finished.
    """
    table = _open_stored_table(spark, path)
    segments = SegmentStore(spark, table.path)
    num_buckets = segments.contents().buckets_n
    required_buckets = (
        ceil(max(segments.season_bytes().values(), default=0) / bucket_bytes)
        if years is None
        else 0
    )
    if required_buckets > num_buckets:
        table.rebucket(max(required_buckets, 2 * num_buckets))
    else:
        table.compact(years)
    return table.superseded_folders()


def compact_tables(
    spark: SparkSession,
    root_dir: str,
    years: Collection[int] | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> list[str]:
    """Compact every stored table in a data or output folder. All jobs that write to them must be stopped first."""
    paths = list_stored_tables(spark, root_dir)
    if not paths:
        raise FileNotFoundError(f"{root_dir} holds no stored table")
    return [
        superseded
        for path in paths
        for superseded in compact_table(spark, path, years, bucket_bytes)
    ]


def storage_report(spark: SparkSession, path: str, after_segment: int = 0) -> DataFrame:
    """Report data file count (`files_n`), size (`bytes_n`) and record count (`stored_n`) per year.

    Superseded files are included. `written_n` counts the records in segments after `after_segment`, and
    `last_segment` is the year's latest segment.
    """
    num_records = F.col("records_n")
    return (
        _open_stored_table(spark, path)
        .files()
        .groupBy("year")
        .agg(
            F.count("*").alias("files_n"),
            F.sum("bytes_n").alias("bytes_n"),
            F.sum(num_records).alias("stored_n"),
            F.sum(
                F.when(F.col("segment") > after_segment, num_records).otherwise(0)
            ).alias("written_n"),
            F.max("segment").alias("last_segment"),
        )
    )


def _open_stored_table(spark: SparkSession, path: str) -> KeyedTable:
    table = KeyedTable.stored_at(spark, path.rstrip("/"))
    if table is None:
        raise FileNotFoundError(f"{path} holds no stored table")
    return table
