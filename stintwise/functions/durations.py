"""Conversions between the duration units used by the feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ms_to_seconds(ms_col: str) -> Column:
    """Convert a millisecond column to seconds as a double."""
    return F.col(ms_col) / 1000.0


def seconds_to_ms(duration_s: Column) -> Column:
    """Convert seconds to integer milliseconds, rounding half away from zero.

    Spark's `round` gives the same result but allocates a decimal for every row.
    """
    magnitude = F.floor(F.abs(duration_s) * 1000.0 + 0.5)
    return F.when(duration_s < 0, -magnitude).otherwise(magnitude)


def round_to_microsecond(duration_s: Column) -> Column:
    """Round seconds to six decimal places to remove floating-point error from subtracting doubles."""
    return F.rint(duration_s * 1e6) / 1e6 + 0.0


def interval_milliseconds(interval: Column) -> Column:
    """Convert a day-time interval to milliseconds. Only a decimal cast keeps both minutes and fractional seconds."""
    return F.round(
        interval.cast("interval day to second").cast("decimal(24,6)") * 1000
    ).cast("bigint")
