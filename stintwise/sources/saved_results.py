"""Parse season results saved by earlier runs as CSV files, whose columns vary from file to file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions import csv_text
from stintwise.functions.text import parse_number, parse_whole_number
from stintwise.operators.projection import with_columns_evaluated_once
from stintwise.options import DATASETS
from stintwise.sources.schemas import CSV_HEADER_NAMES, RESULT_TYPES

FILE_KEYS = ["file_id", "series_id", "folder", "file_name"]
_SAVED_COLUMNS = [name for name in RESULT_TYPES if name != "series_id"]


def split_csv(files: DataFrame, text: Column) -> DataFrame:
    """Add the CSV `text` without its byte-order mark, its `header` as an array of names and its `records` as lines."""
    files = files.withColumn("text", F.regexp_replace(text, r"\A\x{FEFF}", ""))
    return with_columns_evaluated_once(
        with_columns_evaluated_once(files, lines=csv_text.split_records(F.col("text"))),
        header=F.transform(
            csv_text.split_raw_fields(F.get("lines", 0)), csv_text.unquote
        ),
        records=F.slice("lines", 2, F.array_size("lines")),
    ).drop("lines")


def is_unreadable_csv() -> Column:
    """Check the output of `split_csv` for an unclosed quote or a record with more fields than the header."""
    has_extra_fields = F.exists(
        "records",
        lambda record: F.size(csv_text.split_raw_fields(record)) > F.size("header"),
    )
    return csv_text.has_unclosed_quote(F.col("text")) | has_extra_fields


def validate_saved_files(files: DataFrame) -> DataFrame:
    """Add each file's `status`, its `header` as an array of names and its `records` as an array of lines.

    The status is `ignored` outside the two dataset folders or without the `.csv` extension, `unreadable` with an
    unclosed quote or a record with more fields than the header, `empty` without records, and `read` otherwise.
    """
    is_dataset_csv = F.col("folder").isin(*DATASETS) & F.col("file_name").endswith(
        ".csv"
    )
    split_files = split_csv(files, F.when(is_dataset_csv, F.col("content")))
    status = (
        F.when(~is_dataset_csv, "ignored")
        .when(is_unreadable_csv(), "unreadable")
        .when(F.size("records") > 0, "read")
        .otherwise("empty")
    )
    return with_columns_evaluated_once(split_files, status=status).drop(
        "content", "text"
    )


def parse_saved_results(files: DataFrame) -> DataFrame:
    """Parse each record of the readable files into a typed row, matching columns by header name, without a shuffle.

    Besides the result columns, each row has its source `folder`, `file_name`, `part` (if present) and `record_number`.
    The dataset falls back to the folder name only when the file has no `dataset` column.
    """
    column_indices = F.struct(
        *(
            (F.array_position("header", CSV_HEADER_NAMES.get(name, name)) - 1)
            .cast("int")
            .alias(name)
            for name in _SAVED_COLUMNS
        )
    )
    readable_files = (
        validate_saved_files(files)
        .where(F.col("status") == "read")
        .withColumn("places", column_indices)
    )
    lineage_columns = [
        name for name in ("folder", "file_name", "part") if name in files.columns
    ]
    records = readable_files.select(
        "series_id",
        *lineage_columns,
        "places",
        F.posexplode("records").alias("record_number", "record")
    )
    raw_fields = with_columns_evaluated_once(
        records, fields=csv_text.split_raw_fields(F.col("record"))
    )
    unquoted_fields = raw_fields.withColumns(
        {
            name: csv_text.unquote(F.get("fields", F.col("places")[name]))
            for name in _SAVED_COLUMNS
        }
    )
    typed_columns = {
        name: _parse_as_type(F.col(name), RESULT_TYPES[name]) for name in _SAVED_COLUMNS
    }
    typed_columns["dataset"] = F.when(
        F.col("places.dataset") < 0, F.col("folder")
    ).otherwise(typed_columns["dataset"])
    return unquoted_fields.withColumns(typed_columns).select(
        *RESULT_TYPES, *lineage_columns, "record_number"
    )


def _parse_as_type(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.when(text != "", text)
    return (
        parse_number(text)
        if data_type == "double"
        else parse_whole_number(text, data_type)
    )
