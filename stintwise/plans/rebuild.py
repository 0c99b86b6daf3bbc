"""Process season files from previous runs without recomputing any races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.results import to_result_schema, feed_sort_key, union_all
from stintwise.options import DATASETS
from stintwise.sinks.csv_export import (
    export_comparison,
    exported_years,
    read_season_exports,
)
from stintwise.sinks.tables import save_table
from stintwise.sources.files import SEASON_PART_CHARS, read_season_parts
from stintwise.sources.saved_results import (
    FILE_KEYS,
    validate_saved_files,
    parse_saved_results,
)
from stintwise.sources.schemas import DATASET_COLUMNS, RESULT_TYPES
from stintwise.sources.tables import read_table
from stintwise.workspace import checkpoint, output_folder, temporary_folder


def read_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all readable season files, conformed to the season results schema."""
    return parse_saved_results(read_table(spark, data_dir, "feature_files")).select(
        *RESULT_TYPES
    )


def rebuild_from_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Rebuild the comparison from saved files, sorted by series, dataset folder, file name and record position."""
    records = checkpoint(parse_saved_results(files))
    file_order_columns = records.drop(*RESULT_TYPES, "folder").columns
    export_comparison(
        records, output_dir, ["series_id", feed_sort_key("folder"), *file_order_columns]
    )
    return records.select(*RESULT_TYPES)


def rebuild_from_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    part_chars: int = SEASON_PART_CHARS,
) -> DataFrame:
    """Rebuild the comparison from files of any size, read in chunks. Files with an unreadable chunk are skipped."""
    with temporary_folder(spark) as temp_dir:
        parts = save_table(
            read_season_parts(spark, folder, part_chars=part_chars), temp_dir, "parts"
        )
        invalid_parts = validate_saved_files(parts).where(
            "status = 'unreadable' OR fault IS NOT NULL"
        )
        return rebuild_from_files(
            parts.join(invalid_parts, "file_id", "left_anti"), output_dir
        )


def rebuild_from_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rebuild the comparison from all seasons exported to `output_dir`, including those from earlier runs."""

    def read_exported_records(dataset: str) -> DataFrame:
        lines = read_season_exports(
            spark, output_dir, dataset, exported_years(spark, output_dir, dataset)
        )
        typed_columns = (
            F.col(name).try_cast(RESULT_TYPES[name]).alias(name)
            for name in DATASET_COLUMNS[dataset]
        )
        return to_result_schema(lines.where(~F.col("is_header")).select(*typed_columns))

    results = union_all(map(read_exported_records, DATASETS))
    export_comparison(results, output_dir)
    return results


def rebuild_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the comparison from saved season files, whose headers may differ. Unreadable files are skipped."""
    files = read_table(spark, data_dir, "feature_files")
    return rebuild_from_files(
        files, output_folder(spark, output_dir, "rebuild_comparison")
    )


def scan_feature_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which saved files a rebuild reads or skips, to help detect missing seasons."""
    is_read = F.col("status") == "read"
    return validate_saved_files(read_table(spark, data_dir, "feature_files")).select(
        *FILE_KEYS,
        "status",
        F.when(is_read, F.size("records"))
        .otherwise(0)
        .cast("bigint")
        .alias("records_n"),
        F.when(is_read, F.col("header")).alias("header"),
        F.when(is_read, ~F.array_contains("header", "dataset")).alias(
            "dataset_backfilled"
        ),
    )
