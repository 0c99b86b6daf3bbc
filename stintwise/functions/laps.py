"""Predicates on a single lap. They never return null, so they are safe to negate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A track status has one digit for each state that the track was in during the lap.
GREEN = "1"
SAFETY_CAR = "4"
RED_FLAG = "5"
VIRTUAL_SAFETY_CAR = "67"

# Scale factor and threshold for modified z-score outlier detection (Iglewicz and Hoaglin, 1993).
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 4.5


def is_timed() -> Column:
    return F.col("lap_time_ms").isNotNull()


def is_accurate() -> Column:
    """Check whether the feed flags the timing as accurate. A null flag is treated as false."""
    return F.col("is_accurate").eqNullSafe(True)


def is_pit_lap() -> Column:
    """Check whether the car entered or left the pits on this lap."""
    return F.col("pit_in_time_ms").isNotNull() | F.col("pit_out_time_ms").isNotNull()


def is_green() -> Column:
    return F.col("track_status").eqNullSafe(GREEN)


def is_neutralised() -> Column:
    """Check whether any part of the lap was under a safety car, virtual safety car or red flag."""
    return (
        F.col("track_status")
        .rlike(f"[{SAFETY_CAR}{RED_FLAG}{VIRTUAL_SAFETY_CAR}]")
        .eqNullSafe(True)
    )


def is_valid() -> Column:
    """Check whether this is an accurately timed green-flag lap with no pit entry or exit."""
    return is_timed() & is_accurate() & ~is_pit_lap() & is_green()


def lacks_stint_key() -> Column:
    """Check whether any column needed to place the lap in a stint is null."""
    return (
        F.col("driver").isNull()
        | F.col("stint").isNull()
        | F.col("lap_number").isNull()
    )


def in_clean_air(clean_gap_s: Column | float) -> Column:
    """Check whether the car is leading, or the gap ahead is unknown or exceeds `clean_gap_s` seconds."""
    gap = F.col("gap_ahead_s")
    return gap.isNull() | (gap > clean_gap_s) | F.col("position").eqNullSafe(1)


def is_outlier(time: Column, median: Column, mad: Column) -> Column:
    """Check whether the absolute modified z-score exceeds the threshold. A group with zero MAD has no outliers."""
    z_score = F.try_divide(MAD_SCALE * (time - median), mad)
    return (F.abs(z_score) > OUTLIER_THRESHOLD).eqNullSafe(True)


def normalise_compound() -> Column:
    """Trim and uppercase the tyre compound to match the feed's standard format."""
    return F.upper(F.trim("compound"))
