"""Upsert downloaded pages from the pace-only feed and identify pages that still need to be fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import RACE
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sinks.tables import save_table
from stintwise.sources.json_feed import validate_lap_pages
from stintwise.sources.schemas import LAP_TYPES, TABLE_SCHEMAS, ddl
from stintwise.sources.tables import read_table, writable_table
from stintwise.workspace import checkpoint

PAGE_KEYS = [*RACE, "page_offset"]
_DOWNLOAD_LOG_SCHEMA = f"{ddl(LAP_TYPES, RACE)}, page_offset int, fetched_at timestamp, page_id bigint, body_sha256 string"


def import_downloads(spark: SparkSession, data_dir: str, source: str) -> None:
    """Import a Parquet table of downloads with the `lap_pages` schema and update the list of pages to fetch."""
    upsert_downloads(
        spark.read.schema(TABLE_SCHEMAS["lap_pages"]).parquet(source), data_dir
    )
    report_pages(spark, data_dir)


def upsert_downloads(downloads: DataFrame, data_dir: str) -> None:
    """Upsert each page's latest download into `lap_pages`, even if invalid. Idempotent and order-independent."""
    spark = downloads.sparkSession
    log_entries = (
        downloads.withColumn("body_sha256", F.sha2("body", 256)).drop("body").distinct()
    )
    log = _download_log(spark, data_dir).near(downloads)
    log.replace(log_entries)
    latest_ids = (
        log.read()
        .groupBy(*PAGE_KEYS)
        .agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    )
    latest_pages = downloads.join(
        latest_ids, [*PAGE_KEYS, "page_id"], "left_semi"
    ).dropDuplicates([*PAGE_KEYS, "page_id"])
    writable_table(spark, data_dir, "lap_pages", PAGE_KEYS).replace(latest_pages)


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's download history, `status` and timing count. Expected pages not yet stored are `missing`.

    Expected pages are each race's first page and any next page indicated by a valid page. Invalid and missing pages
    are also written to the `pages_to_fetch` table.
    """
    download = F.struct("fetched_at", "page_id", "body_sha256")
    body_changed = ~F.min(download)["body_sha256"].eqNullSafe(
        F.max(download)["body_sha256"]
    )
    log = _download_log(spark, data_dir).read()
    history = log.groupBy(*PAGE_KEYS).agg(
        F.count("*").alias("downloads_n"), body_changed.alias("changed")
    )

    timings_n = F.size(F.flatten(F.array_compact("laps.Timings")))
    offset = F.col("page_offset").cast("bigint")
    next_offset = offset + F.col("page_size")
    stored = checkpoint(
        validate_lap_pages(read_table(spark, data_dir, "lap_pages")).select(
            *RACE,
            offset.alias("page_offset"),
            "page_id",
            F.when(F.col("fault").isNull(), "good").otherwise("bad").alias("status"),
            F.greatest(timings_n, F.lit(0)).cast("bigint").alias("timings_n"),
            F.when(next_offset < F.col("total"), next_offset).alias("following"),
        )
    )
    expected = (
        stored.select(
            *RACE, F.explode(F.array(F.lit(0), "following")).alias("page_offset")
        )
        .dropna()
        .distinct()
    )
    pages = stored.join(expected, PAGE_KEYS, "full").join(history, PAGE_KEYS, "left")
    report = pages.select(
        *PAGE_KEYS, "page_id", "downloads_n", "changed", "status", "timings_n"
    )
    report = report.fillna({"downloads_n": 0, "status": "missing", "timings_n": 0})
    save_table(
        report.where(F.col("status") != "good").select(*PAGE_KEYS, "status"),
        data_dir,
        "pages_to_fetch",
    )
    return report


def _download_log(spark: SparkSession, data_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{data_dir}/page_downloads",
        [*PAGE_KEYS, "page_id"],
        _DOWNLOAD_LOG_SCHEMA,
    )
