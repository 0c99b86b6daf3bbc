"""Normalise timing laps across race exports that contain different sets of columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import GREEN
from stintwise.keys import RACE

GAP_INPUT_COLUMNS = ("lap_number", "position", "time_ms")


def with_absent_columns(df: DataFrame, exports: DataFrame) -> DataFrame:
    """Add `absent_columns` to a table keyed by race. It is null in the common case of a complete export."""
    incomplete_exports = exports.where(F.size("absent_columns") > 0).select(
        *RACE, "absent_columns"
    )
    return df.join(incomplete_exports, RACE, "left")


def is_absent(*columns: str) -> Column:
    """Return whether any of `columns` is missing from the race's export."""
    return F.arrays_overlap("absent_columns", F.lit(list(columns))).eqNullSafe(True)


def apply_export_metadata(laps: DataFrame, exports: DataFrame) -> DataFrame:
    """Use export metadata to distinguish missing columns from null values.

    A null accuracy flag or track status invalidates a lap. If the export lacks the column entirely, it defaults to
    a value that passes validation. The `has_*` flags indicate which processing steps the race's data supports.
    """
    return (
        with_absent_columns(laps, exports)
        .withColumns(
            {
                "is_accurate": is_absent("is_accurate") | F.col("is_accurate"),
                "track_status": F.when(is_absent("track_status"), GREEN).otherwise(
                    F.col("track_status")
                ),
                "has_stint": ~is_absent("stint"),
                "has_positions": ~is_absent("position"),
                "has_gap_inputs": ~is_absent(*GAP_INPUT_COLUMNS),
            }
        )
        .drop("absent_columns")
    )


def convert_to_seconds(laps: DataFrame) -> DataFrame:
    """Convert every `*_ms` column to a `*_s` column in seconds, preserving column order."""
    return laps.select(
        *(
            (
                ms_to_seconds(name).alias(f"{name[:-3]}_s")
                if name.endswith("_ms")
                else name
            )
            for name in laps.columns
        )
    )
