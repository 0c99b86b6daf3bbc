"""Builders for test rows and data directories. All names and times are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.timing_feed import TimingFeed
from stintwise.sources.schemas import TABLE_SCHEMAS

NOON = datetime(2021, 5, 2, 12, tzinfo=timezone.utc)
SEASON_2021 = {"series_id": 1, "year": 2021}
RACE_1 = {**SEASON_2021, "round": 1}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_ids = count(1)


def make_lap(
    driver: str | None = "AAA",
    lap_number: int | None = 1,
    time_s: float | None = 90,
    **changes,
) -> dict:
    """Build a valid lap for the leader in stint 1, with `changes` as overrides. Row ids increase with each call."""
    defaults = {
        "team": "Alder",
        "position": 1,
        "stint": 1,
        "track_status": "1",
        "is_accurate": True,
        "received_at": NOON,
    }
    lap_time_ms = None if time_s is None else round(time_s * 1000)
    fields = {
        "row_id": next(_ids),
        "driver": driver,
        "lap_number": lap_number,
        "lap_time_ms": lap_time_ms,
    }
    return {**RACE_1, **defaults, **fields, **changes}


def make_laps(
    driver: str,
    times_s: Sequence[float],
    first_lap: int = 1,
    start_s: float = 0,
    **changes,
) -> list[dict]:
    """Build consecutive laps for one driver, with session time accumulated from the lap times."""
    return [
        make_lap(
            driver,
            first_lap + i,
            time_s,
            time_ms=round((start_s + sum(times_s[: i + 1])) * 1000),
            **changes,
        )
        for i, time_s in enumerate(times_s)
    ]


def export(*absent_columns: str, **changes) -> dict:
    return {
        **RACE_1,
        "absent_columns": list(absent_columns),
        "exported_at": NOON,
        **changes,
    }


def make_correction(change_kind: str | None, **changes) -> dict:
    return {
        **make_lap(),
        "correction_id": next(_ids),
        "change_kind": change_kind,
        "issued_at": NOON,
        **changes,
    }


def make_page_body(laps: Iterable[dict], total: str | None = "1") -> str:
    return json.dumps(
        {"MRData": {"total": total, "RaceTable": {"Races": [{"Laps": list(laps)}]}}}
    )


def build_timed_laps(**times_by_driver: Sequence[str]) -> list[dict]:
    """Build a page's nested lap records from each driver's lap time strings."""
    return [
        {
            "number": str(lap_number),
            "Timings": [
                {"driverId": driver, "position": str(position), "time": lap_time}
            ],
        }
        for position, (driver, lap_times) in enumerate(times_by_driver.items(), start=1)
        for lap_number, lap_time in enumerate(lap_times, start=1)
    ]


def build_page(body: str | None, **changes) -> dict:
    return {
        **RACE_1,
        "page_id": next(_ids),
        "page_offset": 0,
        "fetched_at": NOON,
        "body": body,
        **changes,
    }


def build_event(
    round_number: int | None = 1, event_name: str | None = "Alder Cup", **changes
) -> dict:
    defaults = {"event_format": "conventional", "has_format": True}
    return {
        **SEASON_2021,
        "round_number": round_number,
        "event_name": event_name,
        **defaults,
        **changes,
    }


def build_saved_file(
    folder: str, content: str, file_name: str = "2021.csv", series_id: int = 1
) -> dict:
    fields = {"folder": folder, "file_name": file_name, "content": content}
    return {
        "file_id": next(_ids),
        "series_id": series_id,
        "modified_at": NOON,
        **fields,
    }


@cache
def get_arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in TABLE_SCHEMAS[table].split(", "))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])


def create_dataframe(
    spark: SparkSession, table: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), get_arrow_schema(table))
    )


def feed(
    spark: SparkSession, laps: Iterable[dict], exports: Iterable[dict] = ()
) -> TimingFeed:
    return TimingFeed(
        create_dataframe(spark, "timing_laps", laps),
        create_dataframe(spark, "lap_exports", exports),
    )


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), get_arrow_schema(table)), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)
