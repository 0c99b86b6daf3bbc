"""Read tables exported by the timing feed's client, which uses its own column names and types."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DayTimeIntervalType,
    DoubleType,
    FractionalType,
    NumericType,
)

from stintwise.functions.durations import interval_milliseconds
from stintwise.keys import RACE
from stintwise.operators.timing_feed import TimingFeed
from stintwise.sinks.tables import save_table
from stintwise.sources.export_files import (
    FOOTER_SCHEMA,
    UNITS_PER_MILLISECOND,
    WIDE_TYPES,
    read_footer,
    read_range,
    read_range_races,
)
from stintwise.sources.files import FILE_COLUMNS, FileRows, misplaced_fault
from stintwise.sources.listing import FileReader, read_files
from stintwise.sources.schemas import LAP_TYPES, ddl

# The client's name for each lap column.
EXPORT_NAMES = {
    "driver": "Driver",
    "team": "Team",
    "lap_number": "LapNumber",
    "lap_time_ms": "LapTime",
    "time_ms": "Time",
    "position": "Position",
    "stint": "Stint",
    "tyre_life": "TyreLife",
    "compound": "Compound",
    "track_status": "TrackStatus",
    "is_accurate": "IsAccurate",
    "pit_in_time_ms": "PitInTime",
    "pit_out_time_ms": "PitOutTime",
}
MIXED_COLUMNS = "mixed_columns"
RANGE_BYTES = 64 << 20


def conform_lap_export(
    export: DataFrame, duration_unit: str | None = None, first_row_id: int = 0
) -> TimingFeed:
    """Cast exported laps that share one schema and include the race key, and record which columns are missing.

    Durations are expected as intervals. Numeric durations are accepted only if `duration_unit` is set. Existing
    row ids are preserved, and the remaining laps get increasing ids in input order.
    """
    laps = _cast_laps(
        export,
        duration_unit,
        F.monotonically_increasing_id() + first_row_id,
        F.current_timestamp(),
    )
    metadata = {
        "absent_columns": _absent_columns(F.lit(export.columns)),
        "exported_at": F.current_timestamp(),
    }
    return TimingFeed(laps, laps.select(*RACE).distinct().withColumns(metadata))


def read_lap_exports(
    files: DataFrame,
    scratch: str,
    duration_unit: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> FileRows:
    """Timing laps from listed Parquet exports whose columns, types and duration units differ from file to file.

    A first pass fetches only the footers, which tell each file's `columns`, units and row groups. A second one reads
    the row groups, those of a large file in several tasks. `duration_unit` is for the files that state none.

    A file gives all of its laps or, with a fault anywhere in it, none. A lap was received when its file was written,
    and without an id of its own it gets one from the file's path and its place there, so an import can be repeated.
    """
    footers = _read_footers(files, scratch, duration_unit, range_bytes)
    laps = save_table(
        _read_ranges(footers, partial(read_range, duration_unit)), scratch, "laps"
    )
    return _filter_valid_files(laps, footers, scratch)


def open_lap_exports(
    files: DataFrame, scratch: str, duration_unit: str | None = None
) -> tuple[FileRows, DataFrame]:
    """Return the `read_lap_exports` result without materialising the laps, plus each valid file's races by `file_id`.

    Decoding a file is much cheaper than writing its laps, so each file is decoded now to find its faults and races,
    and again on every action on the laps. That action fails if a file has since become unreadable.
    """
    footers = _read_footers(files, scratch, duration_unit, RANGE_BYTES)
    races = _read_ranges(footers, partial(read_range_races, duration_unit)).select(
        "file_id", *RACE, "fault"
    )
    races = _filter_valid_files(
        save_table(races.distinct(), scratch, "races"), footers, scratch
    )
    valid_footers = footers.join(
        races.reports.where("fault IS NULL"), "file_id", "left_semi"
    )
    laps = _read_ranges(valid_footers, partial(read_range, duration_unit))
    no_fault_check = F.assert_true(
        F.isnull("fault"),
        F.concat(F.lit("an export changed while it was read: "), "fault"),
    )
    return (
        FileRows(laps.where(no_fault_check.isNull()).drop("fault"), races.reports),
        races.rows,
    )


def build_export_metadata(reports: DataFrame) -> DataFrame:
    """Aggregate file reports into `lap_exports` rows with any `fault`. The reports must cover all files of a race."""
    absent_columns = _absent_columns(F.col("columns"))
    return reports.groupBy(*RACE).agg(
        F.coalesce(F.min(absent_columns), F.array()).alias("absent_columns"),
        F.max("modified_at").alias("exported_at"),
        F.coalesce(
            F.min("fault"),
            F.when(F.min(absent_columns) != F.max(absent_columns), MIXED_COLUMNS),
        ).alias("fault"),
    )


def _read_footers(
    files: DataFrame, scratch: str, duration_unit: str | None, range_bytes: int
) -> DataFrame:
    footers = read_files(
        files,
        partial(read_footer, duration_unit, range_bytes),
        FOOTER_SCHEMA,
        ["root", *FILE_COLUMNS],
    )
    return save_table(footers, scratch, "footers")


def _read_ranges(footers: DataFrame, reader: FileReader) -> DataFrame:
    """Read each file range with `reader` and return typed laps with their `file_id` and any `fault`."""
    ranges = footers.select("root", *FILE_COLUMNS, F.inline("ranges"))
    schema = f"place long, {ddl(WIDE_TYPES, [name for name in WIDE_TYPES if name not in RACE])}"
    raw_laps = read_files(ranges, reader, schema, ["file_id", *RACE, "modified_at"])
    row_id = F.shiftrightunsigned("file_id", 2) + F.col("place")
    laps = _cast_laps(raw_laps, "ms", row_id, F.col("modified_at"), "file_id", "fault")
    return laps.withColumn("fault", F.coalesce("fault", misplaced_fault(RACE)))


def _filter_valid_files(rows: DataFrame, footers: DataFrame, scratch: str) -> FileRows:
    """Return the `rows` from files with no row or footer fault, along with a report for every file."""
    faults = (
        rows.dropna(subset="fault")
        .groupBy("file_id")
        .agg(F.min("fault").alias("later_fault"))
    )
    reports = footers.join(faults, "file_id", "left").withColumn(
        "fault", F.coalesce("fault", "later_fault")
    )
    reports = save_table(
        reports.select(*FILE_COLUMNS, "columns", "fault"), scratch, "reports"
    )
    invalid_files = save_table(
        reports.dropna(subset="fault").select("file_id"), scratch, "broken"
    )
    return FileRows(
        rows.join(invalid_files, "file_id", "left_anti").drop("fault"), reports
    )


def _absent_columns(present: Column) -> Column:
    absent = (
        F.when(~F.array_contains(present, export_name), name)
        for name, export_name in EXPORT_NAMES.items()
    )
    return F.when(present.isNotNull(), F.array_compact(F.array(*absent)))


def _cast_laps(
    export: DataFrame,
    unit: str | None,
    row_id: Column,
    received_at: Column,
    *extra_columns: str,
) -> DataFrame:
    def convert_column(name: str) -> Column:
        export_name = EXPORT_NAMES.get(name, name)
        if export_name not in export.columns and name not in RACE:
            return F.lit(None)
        value = _nan_to_null(export, export_name)
        data_type = export.schema[export_name].dataType
        if not name.endswith("_ms"):
            return value
        if isinstance(data_type, DayTimeIntervalType):
            return interval_milliseconds(value)
        is_numeric_duration = unit and isinstance(data_type, NumericType)
        duration_ms = (
            F.round(value / UNITS_PER_MILLISECOND[unit])
            if is_numeric_duration
            else F.lit(None)
        )
        if unit == "ms" and isinstance(data_type, DoubleType):
            # Spark rounds a double via its decimal string. Skip that for whole numbers, which nearly all of these are.
            duration_ms = F.when(value == F.rint(value), value).otherwise(duration_ms)
        # An unparseable pit time still marks a pit lap.
        return F.coalesce(
            duration_ms, F.when(value.isNotNull() & name.startswith("pit_"), 0)
        )

    return export.select(
        F.coalesce(convert_column("row_id").try_cast("bigint"), row_id).alias("row_id"),
        *(
            convert_column(name).try_cast(data_type).alias(name)
            for name, data_type in LAP_TYPES.items()
        ),
        F.lit(None).cast("timestamp").alias("lap_end_at"),
        received_at.alias("received_at"),
        *extra_columns,
    )


def _nan_to_null(rows: DataFrame, name: str) -> Column:
    """Replace NaN, the client's missing value, with null. Spark would count NaN and sort it above every number."""
    if isinstance(rows.schema[name].dataType, FractionalType):
        return F.when(~F.isnan(name), F.col(name))
    return F.col(name)
