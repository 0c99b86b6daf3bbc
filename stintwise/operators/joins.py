"""Helpers for joining per-group aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.workspace import ScratchTable, checkpoint

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, matching `groupBy` semantics. The result keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if its row count is small. Larger ones get no hint."""
    lookup_df = ScratchTable(lookup_df.sparkSession).save(lookup_df)
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def materialize_keys(keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a key-only table and return it with its row count. A small table is broadcast to avoid a shuffle.

    Without the hint, Spark only detects that an aggregate is small after it has started shuffling both sides.
    """
    keys_df = checkpoint(keys_df)
    key_count = keys_df.count()
    return (
        F.broadcast(keys_df) if key_count <= MAX_BROADCAST_KEYS else keys_df
    ), key_count
