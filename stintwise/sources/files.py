"""Read listed text files into the input tables: schedules, saved responses and season files.

A file's ID is the hash of its path relative to the listed directory. A zero-byte file is read as an empty string and
therefore fails validation.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions import csv_text
from stintwise.functions.text import parse_integer
from stintwise.keys import RACE, SEASON
from stintwise.operators.projection import with_columns_evaluated_once
from stintwise.sinks.tables import save_table
from stintwise.sources.json_feed import validate_lap_pages, validate_race_lists
from stintwise.sources.listing import list_files, extract_partition_value, read_files
from stintwise.sources.saved_results import is_unreadable_csv, split_csv

MISPLACED = "misplaced"
SEASON_PART_CHARS = 1 << 22
FILE_COLUMNS = ["path", "file_id", *RACE, "modified_at"]
_MAX_CELL_BYTES = (1 << 31) - 1
_LOCATION_COLUMNS = ["root", "path", "file_id", "modified_at"]


@dataclass(frozen=True)
class FileRows:
    """The result of reading files: `rows` tagged with their `file_id`, and per-file `reports` with a nullable `fault`."""

    rows: DataFrame
    reports: DataFrame


def misplaced_fault(key_columns: Sequence[str]) -> Column:
    """Return the `MISPLACED` fault for a file or row with a null in any of `key_columns`."""
    return F.when(
        F.expr(" OR ".join(f"{name} IS NULL" for name in key_columns)), MISPLACED
    )


def read_schedule_files(files: DataFrame, scratch: str) -> FileRows:
    """Read schedules from CSV files under `series_id=<s>/year=<y>/`, resolving columns by each file's header.

    `RoundNumber` and `EventName` are required. `EventFormat` and `EventDate` are optional in any season.
    """

    def get_field(name: str) -> Column:
        value = csv_text.unquote(
            F.get("fields", (F.array_position("header", name) - 1).cast("int"))
        )
        return F.nullif(value, F.lit(""))

    has_required = F.array_contains("header", "RoundNumber") & F.array_contains(
        "header", "EventName"
    )
    fault = F.when(is_unreadable_csv(), "not_csv").when(
        ~has_required.eqNullSafe(True), "missing_column"
    )
    parsed = split_csv(_read_texts(files, SEASON), F.col("text"))
    validated = save_table(
        parsed.withColumn("fault", F.coalesce("fault", fault)).drop("text"),
        scratch,
        "schedules",
    )
    records = validated.where("fault IS NULL").select(
        "file_id", *SEASON, "header", F.explode("records").alias("record")
    )
    events = with_columns_evaluated_once(
        records, fields=csv_text.split_raw_fields(F.col("record"))
    ).select(
        "file_id",
        *SEASON,
        get_field("RoundNumber")
        .try_cast("double")
        .try_cast("int")
        .alias("round_number"),
        get_field("EventName").alias("event_name"),
        get_field("EventFormat").alias("event_format"),
        F.array_contains("header", "EventFormat").alias("has_format"),
        get_field("EventDate").try_cast("date").alias("event_date"),
    )
    return FileRows(events, validated.select(*FILE_COLUMNS, "fault"))


def read_page_files(files: DataFrame, scratch: str) -> FileRows:
    """Read `lap_pages` from `series_id=<s>/year=<y>/round=<r>/`. Invalid pages are kept so that their race fails."""
    offset = F.coalesce(
        parse_integer(F.get_json_object("body", "$.MRData.offset")), F.lit(0)
    )
    pages = save_table(_read_responses(files, RACE, "page_id"), scratch, "pages")
    return FileRows(
        pages.dropna(subset=RACE).withColumn("page_offset", offset),
        _build_file_reports(validate_lap_pages(pages)),
    )


def read_race_list_files(files: DataFrame, scratch: str) -> FileRows:
    """Read `race_lists` from `series_id=<s>/year=<y>/`. Invalid lists are kept but produce no races."""
    race_lists = save_table(
        _read_responses(files, SEASON, "list_id"), scratch, "race_lists"
    )
    return FileRows(
        race_lists.dropna(subset=SEASON),
        _build_file_reports(validate_race_lists(race_lists)),
    )


def read_season_files(
    spark: SparkSession, folder: str, series_id: int = 1
) -> DataFrame:
    """Read `feature_files` from `<dataset>/<name>.csv`, with each file's full content in a single row.

    Files may be nested under `series_id=<s>` partition directories. Otherwise they default to `series_id`.
    """
    return _as_season_files(
        read_files(
            _list_season_files(spark, folder),
            _read_whole_text,
            "text string",
            _LOCATION_COLUMNS,
        ),
        series_id,
    )


def read_season_parts(
    spark: SparkSession,
    folder: str,
    series_id: int = 1,
    part_chars: int = SEASON_PART_CHARS,
) -> DataFrame:
    """Read season files of any size in chunks numbered by `part`, each holding the header and complete records.

    A file that could not be read completely also gets a row with a `fault`.
    """
    parts = read_files(
        _list_season_files(spark, folder),
        partial(_read_csv_parts, part_chars),
        "part int, text string",
        _LOCATION_COLUMNS,
    )
    return _as_season_files(parts, series_id, "part", "fault")


def _list_season_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder).where(
        F.col("path").rlike("^(series_id=[^/]*/)?[^/]+/[^/]+$")
    )


def _as_season_files(
    text_df: DataFrame, series_id: int, *extra_columns: str
) -> DataFrame:
    return text_df.select(
        "file_id",
        F.coalesce(
            extract_partition_value(F.concat_ws("/", "root", "path"), "series_id"),
            F.lit(series_id),
        ).alias("series_id"),
        F.element_at(F.split("path", "/"), -2).alias("folder"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "modified_at",
        F.coalesce("text", F.lit("")).alias("content"),
        *extra_columns,
    )


def _read_texts(files: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    text_df = read_files(files, _read_whole_text, "text string", FILE_COLUMNS)
    return text_df.withColumn(
        "fault", F.coalesce(misplaced_fault(key_columns), "fault")
    )


def _read_responses(
    files: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    responses = _read_texts(files, key_columns).withColumnsRenamed(
        {"text": "body", "fault": "file_fault"}
    )
    return responses.withColumns(
        {id_column: F.col("file_id"), "fetched_at": F.col("modified_at")}
    )


def _build_file_reports(validated: DataFrame) -> DataFrame:
    return validated.select(
        *FILE_COLUMNS, F.coalesce("file_fault", "fault").alias("fault")
    )


def _read_whole_text(file: dict, opened: io.RawIOBase) -> Iterator[dict]:
    if file["size"] > _MAX_CELL_BYTES:
        raise ValueError("too large to be one value")
    yield {"text": [opened.readall().decode(errors="replace")]}


def _read_csv_parts(part_chars: int, _: dict, opened: io.RawIOBase) -> Iterator[dict]:
    """Yield chunks of raw CSV text. Python's CSV reader only finds record boundaries; Spark parses the fields."""
    buffer, header, part_index = io.StringIO(newline=""), "", 0

    def buffer_line(line: str) -> str:
        buffer.write(line)
        return line

    lines = io.TextIOWrapper(
        io.BufferedReader(opened, SEASON_PART_CHARS), "utf-8-sig", "replace", newline=""
    )
    csv.field_size_limit(max(part_chars, SEASON_PART_CHARS))
    try:
        for _ in csv.reader(map(buffer_line, lines)):
            if not header.strip():
                header = buffer.getvalue()
            elif buffer.tell() >= part_chars:
                yield {"part": [part_index], "text": [buffer.getvalue()]}
                buffer, part_index = io.StringIO(newline=""), part_index + 1
                buffer.write(header)
    except csv.Error as error:
        raise ValueError(error) from None
    yield {"part": [part_index], "text": [buffer.getvalue()]}
