"""Derive stints from pit times, for laps whose reported stint number is missing or unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.keys import ENTRY, LAP
from stintwise.operators.groups import GroupOps


def with_derived_stint(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Add `derived_stint`. A new stint starts on a pit-out lap or on the next lap after a pit-in lap."""
    order = ["lap_number", "row_id"]
    lap_number = F.col("lap_number")
    laps = groups.totals(
        laps,
        LAP,
        enters_pits=F.bool_or(F.col("pit_in_time_ms").isNotNull()),
        leaves_pits=F.bool_or(F.col("pit_out_time_ms").isNotNull()),
    )
    laps = groups.previous(
        laps, ENTRY, order, lap_before=lap_number, entered_before=F.col("enters_pits")
    )
    is_stint_start = (F.col("lap_before") < lap_number) & (
        F.col("leaves_pits") | F.col("entered_before")
    )
    laps = groups.running_sum(
        laps, ENTRY, order, starts_n=is_stint_start.eqNullSafe(True).cast("int")
    )
    return laps.withColumn("derived_stint", (F.col("starts_n") + 1).cast("int")).drop(
        "enters_pits", "leaves_pits", "lap_before", "entered_before", "starts_n"
    )
