"""Lap deduplication for jobs that must not double-count resent laps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.keys import ENTRY, LAP, RACE
from stintwise.operators.groups import (
    GroupOps,
    GroupTransform,
    GroupLayout,
    apply_by_group_size,
)


def deduplicate_laps(laps: DataFrame, *order_by: Column) -> DataFrame:
    """Keep the first row per race, driver and lap number, sorted by `order_by`.

    Spark also applies the row-number limit before the shuffle, so heavily duplicated laps do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*LAP).orderBy(*order_by))
    return (
        laps.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def over_latest_laps(
    laps: DataFrame,
    transform: GroupTransform,
    required: tuple[str, ...] = (),
    layout: GroupLayout = GroupLayout(),
) -> DataFrame:
    """Apply `transform` to the last delivered version of each lap. It must process each race independently.

    Rows with a null driver, lap number or `required` column are dropped before deduplication.
    """

    def transform_latest(df: DataFrame, groups: GroupOps) -> DataFrame:
        return transform(deduplicate_laps(df, F.desc("row_id")), groups)

    return apply_by_group_size(
        laps.dropna(subset=["driver", "lap_number", *required]),
        RACE,
        transform_latest,
        layout=layout,
    )


def with_previous_lap(laps: DataFrame, groups: GroupOps, *columns: str) -> DataFrame:
    """Add `before`, a struct of `columns` from the driver's lap `lap_number - 1`, or null if that lap is missing."""
    return _nullify_non_adjacent(
        groups.previous(
            laps, ENTRY, ["lap_number"], before=F.struct("lap_number", *columns)
        )
    )


def with_latest_previous_lap(
    laps: DataFrame, groups: GroupOps, *columns: str
) -> DataFrame:
    """Like `with_previous_lap`, but allows duplicate laps. Each row gets the latest version of the previous lap."""
    order = ["lap_number", "row_id"]
    lap_number = F.col("lap_number")
    laps = groups.previous(
        laps, ENTRY, order, row_before=F.struct("lap_number", *columns)
    )
    previous_lap = F.when(
        F.col("row_before.lap_number") < lap_number, F.col("row_before")
    )
    return _nullify_non_adjacent(
        groups.running_max(laps, ENTRY, order, before=previous_lap).drop("row_before")
    )


def _nullify_non_adjacent(laps: DataFrame) -> DataFrame:
    return laps.withColumn(
        "before",
        F.when(F.col("before.lap_number") + 1 == F.col("lap_number"), F.col("before")),
    )
