"""Executor-side readers for a single Parquet export: its footer, or a range of its row groups."""

import io
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from stintwise.keys import RACE

UNITS_PER_MILLISECOND = {"s": 0.001, "ms": 1, "us": 1_000, "ns": 1_000_000}
NO_UNIT = "no_duration_unit"

# The client's columns, mapped to widened types that are compatible with every file schema.
_DURATIONS = ("LapTime", "Time", "PitInTime", "PitOutTime")
WIDE_TYPES = {
    **dict.fromkeys(("row_id", "series_id", "year", "round"), "long"),
    **dict.fromkeys(("Driver", "Team", "Compound", "TrackStatus"), "string"),
    **dict.fromkeys(
        ("LapNumber", "Position", "Stint", "TyreLife", *_DURATIONS), "double"
    ),
    "IsAccurate": "boolean",
}
FOOTER_SCHEMA = "columns array<string>, ranges array<struct<first_group int, end_group int, first_row long>>"

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_BUFFER_BYTES = 1 << 20


def read_footer(
    duration_unit: str | None, range_bytes: int, _: dict, opened: io.RawIOBase
) -> Iterator[dict]:
    """Yield a file's known `columns` and its row groups, split into `ranges` of about `range_bytes` each."""
    parquet = pq.ParquetFile(opened)
    if None in _resolve_duration_units(parquet.schema_arrow, duration_unit).values():
        yield {"fault": [NO_UNIT]}
        return
    ranges = []
    row_offset = 0
    current_bytes = range_bytes
    for index, row_group in enumerate(
        map(parquet.metadata.row_group, range(parquet.num_row_groups))
    ):
        if current_bytes >= range_bytes:
            ranges.append({"first_group": index, "first_row": row_offset})
            current_bytes = 0
        ranges[-1]["end_group"] = index + 1
        row_offset = row_offset + row_group.num_rows
        current_bytes = current_bytes + row_group.total_byte_size
    yield {"columns": [_known_columns(parquet)], "ranges": [ranges]}


def read_range(
    duration_unit: str | None, file: dict, opened: io.RawIOBase
) -> Iterator[dict]:
    """Yield a range's rows cast to `WIDE_TYPES`, with durations in milliseconds and the file row index as `place`."""
    parquet = pq.ParquetFile(
        opened, buffer_size=_BUFFER_BYTES, page_checksum_verification=True
    )
    units = _resolve_duration_units(parquet.schema_arrow, duration_unit)
    row_offset = file["first_row"]
    row_groups = range(file["first_group"], file["end_group"])
    for batch in parquet.iter_batches(
        row_groups=row_groups, columns=_known_columns(parquet), use_threads=False
    ):
        # Race keys from the partition path take precedence over columns stored in the file.
        data_columns = (name for name in batch.column_names if file.get(name) is None)
        columns = {
            name: _cast_to_wide_type(name, batch[name], units.get(name))
            for name in data_columns
        }
        yield {"place": np.arange(row_offset, row_offset + len(batch)), **columns}
        row_offset += len(batch)


def read_range_races(
    duration_unit: str | None, file: dict, opened: io.RawIOBase
) -> Iterator[dict]:
    """Yield one row per race and batch, fully decoding the range to surface the same errors as `read_range`."""
    for columns in read_range(duration_unit, file, opened):
        key_columns = [name for name in RACE if name in columns]
        table = pa.table({name: columns[name] for name in ("place", *key_columns)})
        if len(table):
            races = table.group_by(key_columns, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield races.rename_columns({"place_min": "place"}).to_pydict()


def _known_columns(parquet: pq.ParquetFile) -> list[str]:
    columns = [name for name in parquet.schema_arrow.names if name in WIDE_TYPES]
    if len(set(columns)) < len(columns):
        raise ValueError("a column is there twice")
    return columns


def _resolve_duration_units(
    schema: pa.Schema, duration_unit: str | None
) -> dict[str, str | None]:
    """Return each duration column's unit from the Arrow or Spark metadata, falling back to `duration_unit`."""
    spark_fields = json.loads((schema.metadata or {}).get(_SPARK_SCHEMA_KEY, "{}")).get(
        "fields", ()
    )
    interval_columns = {
        field["name"]
        for field in spark_fields
        if str(field["type"]).startswith("interval")
    }
    units = {}
    for field in (field for field in schema if field.name in _DURATIONS):
        if pa.types.is_duration(field.type):
            units[field.name] = field.type.unit
        elif (
            pa.types.is_integer(field.type)
            or pa.types.is_floating(field.type)
            or pa.types.is_decimal(field.type)
        ):
            units[field.name] = (
                "us" if field.name in interval_columns else duration_unit
            )
    return units


def _cast_to_wide_type(name: str, values: pa.Array, unit: str | None) -> pa.Array:
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), None, values)
        if WIDE_TYPES[name] == "string":
            # Arrow would cast the track status 1.0 to "1", which would be treated as a green flag.
            return pa.array(
                [None if value is None else str(value) for value in values.to_pylist()],
                pa.string(),
            )
    if unit:
        ticks = values.cast(pa.int64()) if pa.types.is_duration(values.type) else values
        return pc.divide(
            ticks.cast(pa.float64(), safe=False), UNITS_PER_MILLISECOND[unit]
        )
    if name in _DURATIONS:
        # An unparseable pit time still marks a pit lap.
        return pc.if_else(
            values.is_valid(),
            pa.scalar(0 if name.startswith("Pit") else None, pa.float64()),
            None,
        )
    return values.cast(_ARROW_TYPES[WIDE_TYPES[name]], safe=False)
