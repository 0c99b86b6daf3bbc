"""CSV exports of season results. Each export is a directory; reading its part files by name preserves row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.text import parse_integer
from stintwise.operators.results import feed_sort_key
from stintwise.sources.schemas import CSV_HEADER_NAMES, DATASET_COLUMNS, RESULT_TYPES
from stintwise.workspace import checkpoint, matching_paths

# Escape quotes by doubling them and preserve whitespace, as spreadsheets and other CSV readers expect.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def season_folder(output_dir: str, dataset: str, year: int | str) -> str:
    return f"{output_dir}/{dataset}/season={year}"


def exported_years(spark: SparkSession, output_dir: str, dataset: str) -> list[int]:
    return [
        int(path.rsplit("=", 1)[1])
        for path in matching_paths(spark, season_folder(output_dir, dataset, "*"))
    ]


def sort_for_export(results: DataFrame) -> DataFrame:
    """Sort and checkpoint the results once, so each season's subset is also sorted."""
    return checkpoint(results.orderBy(*_comparison_order()))


def export_seasons(
    results: DataFrame, output_dir: str, datasets: Sequence[str], years: Sequence[int]
) -> None:
    """Overwrite one partition per dataset and year with that dataset's columns, leaving other partitions untouched.

    `results` must already be sorted by `sort_for_export`. A season with no rows gets a header-only file.
    """
    selected = results.where(
        F.col("dataset").isin(*datasets) & F.col("year").isin(*years)
    )
    non_empty_partitions = {
        tuple(row) for row in selected.select("dataset", "year").distinct().collect()
    }
    for dataset in datasets:
        dataset_df = selected.where(F.col("dataset") == dataset).select(
            *DATASET_COLUMNS[dataset]
        )
        # Spark omits partition columns from the data files, so partition by a copy of the year.
        sorted_df = dataset_df.withColumn("season", F.col("year")).sortWithinPartitions(
            "season", *_comparison_order()
        )
        writer = (
            _csv_writer(sorted_df)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("season")
        )
        writer.csv(f"{output_dir}/{dataset}")
        for year in years:
            if (dataset, year) not in non_empty_partitions:
                _csv_writer(dataset_df.limit(0)).csv(
                    season_folder(output_dir, dataset, year)
                )


def read_season_exports(
    spark: SparkSession, output_dir: str, dataset: str, years: Sequence[int]
) -> DataFrame:
    """Read every row of a dataset's exports as strings, with the `season` partition column and an `is_header` flag."""
    columns_ddl = ", ".join(f"{name} string" for name in DATASET_COLUMNS[dataset])
    partition_dirs = [season_folder(output_dir, dataset, year) for year in years]
    options = {**CSV_OPTIONS, "header": "false", "multiLine": "true"}
    if partition_dirs:
        options["basePath"] = f"{output_dir}/{dataset}"
    raw_df = (
        spark.read.schema(f"{columns_ddl}, season int")
        .options(**options)
        .csv(partition_dirs)
    )
    return raw_df.withColumn(
        "is_header", parse_integer(F.col("series_id"), "bigint").isNull()
    )


def export_comparison(
    results: DataFrame, output_dir: str, order: Sequence[Column | str] | None = None
) -> None:
    """Overwrite the comparison export with all datasets and years as one table, even if it is empty.

    An empty `order` skips sorting and keeps the existing row order.
    """
    order = _comparison_order() if order is None else order
    _csv_writer(
        (results.orderBy(*order) if order else results).select(*RESULT_TYPES)
    ).csv(f"{output_dir}/comparison")


def _comparison_order() -> list[Column | str]:
    return [
        "series_id",
        "year",
        feed_sort_key("dataset"),
        *map(F.asc_nulls_last, ("round", "driver", "team", "event")),
    ]


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return (
        df.withColumnsRenamed(CSV_HEADER_NAMES)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
    )
