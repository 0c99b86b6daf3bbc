"""Validate and deduplicate timing corrections, and apply them to laps as upserts and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.keys import LAP
from stintwise.operators.groups import GroupOps
from stintwise.sources.schemas import LAP_COLUMNS

UPSERT, DELETE = "upsert", "delete"
ARCHIVE_COLUMNS = ["row_id", "correction_id", *LAP_COLUMNS]


def lap_key_fault() -> Column:
    """Return the reason a row's lap key is invalid, or null if it is valid."""
    return F.when(F.col("driver").isNull(), "no_driver").when(
        F.col("lap_number").isNull(), "no_lap_number"
    )


def correction_fault() -> Column:
    """Return the reason a correction is invalid, or null if it is valid."""
    change_kind = F.col("change_kind")
    return lap_key_fault().when(
        change_kind.isNull() | ~change_kind.isin(UPSERT, DELETE), "unknown_change_kind"
    )


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    return corrections.withColumn("fault", correction_fault()).dropna(subset="fault")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each lap. Uses a plain aggregation, so it also works on a stream."""
    order_cols = ["issued_at", "correction_id"]
    value_cols = [name for name in LAP_COLUMNS if name not in LAP]
    latest = F.max_by(
        F.struct(*order_cols, "change_kind", *value_cols), F.struct(*order_cols)
    )
    valid_corrections = corrections.where(correction_fault().isNull())
    return (
        valid_corrections.groupBy(*LAP)
        .agg(latest.alias("latest"))
        .select(*LAP, "latest.*")
    )


def to_archive_schema(laps: DataFrame) -> DataFrame:
    """Convert timing laps to the schema of the corrected archive."""
    return laps.withColumn("correction_id", F.lit(None).cast("bigint")).select(
        *ARCHIVE_COLUMNS
    )


def union_corrections(laps: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Union laps with their corrections, so that a single shuffle partitions both by race.

    Cleaning breaks ties by `row_id`, which corrections lack. It is replaced with a struct that sorts original laps
    before corrected laps, each ordered by their own id.
    """
    combined = to_archive_schema(laps).unionByName(
        latest_corrections.drop("issued_at"), allowMissingColumns=True
    )
    return combined.withColumn("row_id", F.struct("correction_id", "row_id")).drop(
        "correction_id"
    )


def drop_superseded(both: DataFrame, groups: GroupOps) -> DataFrame:
    """Filter the output of `union_corrections` to uncorrected laps and upserts."""
    with_counts = groups.totals(both, LAP, corrections_n=F.count("change_kind"))
    is_current = (F.col("corrections_n") == 0) | (F.col("change_kind") == UPSERT)
    return with_counts.where(is_current).drop("corrections_n", "change_kind")
