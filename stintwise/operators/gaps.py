"""Compute the time gap from each car to the car ahead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import in_clean_air
from stintwise.keys import RACE, RACE_LAP
from stintwise.operators.groups import GroupOps
from stintwise.options import CleanAirOptions

CLEAN_GAP_MS = int(CleanAirOptions.clean_gap_s * 1000)


def with_gap_ahead(
    laps: DataFrame, groups: GroupOps, clean_gap_s: float = CleanAirOptions.clean_gap_s
) -> DataFrame:
    """Add the car ahead in race order, the gap to it and `is_clean_air`.

    The car ahead is the previous row by position on the same lap number, so missing positions are skipped and null
    positions sort last. Pass unfiltered laps: a car that pits or has no lap time still counts as traffic.
    """
    is_comparable = F.col("has_positions") & F.col("lap_number").isNotNull()
    with_car_ahead = groups.previous(
        laps,
        RACE_LAP,
        [F.col("position").isNull(), "position", "row_id"],
        ahead_row_id=F.when(is_comparable, F.col("row_id")),
        ahead_driver=F.when(is_comparable, F.col("driver")),
        ahead_time_ms=F.when(is_comparable, F.col("time_ms")),
    )
    return (
        with_car_ahead.withColumn(
            "gap_ahead_s", ms_to_seconds("time_ms") - ms_to_seconds("ahead_time_ms")
        )
        .withColumn("is_clean_air", in_clean_air(clean_gap_s))
        .drop("ahead_time_ms")
    )


def with_gap_on_track(
    laps: DataFrame, groups: GroupOps, clean_gap_s: float = CleanAirOptions.clean_gap_s
) -> DataFrame:
    """Add the car ahead on track and the gap to it: the last other car to cross the line, regardless of lap number.

    Consecutive crossings by the same car all use the car that preceded the first of them. A lap with a null driver
    or session time has no car ahead and is never used as the car ahead of another lap.
    """
    has_crossing = F.col("driver").isNotNull() & F.col("time_ms").isNotNull()
    crossing = F.struct("time_ms", "row_id", "driver", "lap_number")
    order = ["is_placed", "time_ms", "row_id"]
    laps = groups.previous(
        laps.withColumn("is_placed", has_crossing),
        RACE,
        order,
        before=F.when(has_crossing, crossing),
    )
    other_car = F.when(F.col("before.driver") != F.col("driver"), F.col("before"))
    laps = groups.running_max(laps, RACE, order, ahead=other_car)
    gap_ms = F.col("time_ms") - F.col("ahead.time_ms")
    return laps.withColumns(
        {
            "ahead_driver": F.col("ahead.driver"),
            "gap_ms": gap_ms,
            "laps_apart": F.col("ahead.lap_number") - F.col("lap_number"),
            "is_clear": gap_ms.isNull() | (gap_ms / 1000.0 > clean_gap_s),
        }
    ).drop("is_placed", "before", "ahead")
