"""Convert plain input tables to keyed tables, whose layout lets downstream jobs avoid shuffles and prune by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import RACE, SEASON
from stintwise.operators.results import union_all
from stintwise.operators.stamps import compute_key_checksums
from stintwise.options import SeasonOptions
from stintwise.plans.importing import create_missing_tables
from stintwise.plans.season import season_features
from stintwise.sources.tables import read_table, writable_table
from stintwise.workspace import checkpoint, output_folder

# The tables to store, each mapped to the key used for change detection and upserts.
TABLE_KEYS = {
    "timing_laps": RACE,
    "lap_exports": RACE,
    "lap_corrections": RACE,
    "lap_pages": RACE,
    "text_laps": RACE,
    "race_lists": SEASON,
    "fresh_schedules": SEASON,
    "saved_schedules": SEASON,
}


def store_input_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the input tables to `output_dir`, organised by year and race. Reruns write only the changes.

    Returns statistics read back per table and year: the row count (`rows_n`), the number of races or seasons
    (`units_n`), and how many of those this run wrote (`written_n`).
    """
    output_dir = output_folder(spark, output_dir, "store_input_tables")
    reports = [
        _store_table(spark, data_dir, output_dir, table_name)
        for table_name in TABLE_KEYS
    ]
    create_missing_tables(spark, output_dir)
    return union_all(reports)


def stored_season_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: SeasonOptions = SeasonOptions(),
) -> DataFrame:
    """Run the nightly incremental pipeline: store the input changes, then recompute only the affected races."""
    output_dir = output_folder(spark, output_dir, "stored_season_features")
    store_input_tables(spark, data_dir, f"{output_dir}/tables")
    return season_features(
        spark, f"{output_dir}/tables", output_dir, options, resume=True
    )


def _store_table(
    spark: SparkSession, data_dir: str, output_dir: str, table_name: str
) -> DataFrame:
    key = TABLE_KEYS[table_name]
    source_rows = read_table(spark, data_dir, table_name, with_notes=True)
    table = writable_table(spark, output_dir, table_name, key)
    checksums = checkpoint(
        compute_key_checksums(key, source_rows).select(
            *key, F.xxhash64("stamp").alias("stamp")
        )
    )
    changed_keys = checkpoint(table.outdated(checksums))
    changed_rows = (
        source_rows.join(changed_keys, key, "left_semi")
        if table.exists()
        else source_rows
    )
    table.replace(
        changed_rows,
        changed_keys,
        removed=table.written_keys().join(checksums, key, "left_anti"),
    )

    key_counts = table.read().groupBy(*key).count().join(changed_keys, key, "left")
    metrics = (
        F.sum("count").alias("rows_n"),
        F.count("*").alias("units_n"),
        F.count("stamp").alias("written_n"),
    )
    return key_counts.groupBy(F.lit(table_name).alias("table_name"), "year").agg(
        *metrics
    )
