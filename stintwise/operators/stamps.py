"""Checksums of each race's input, used for change detection between runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.operators.results import union_all


def row_hash(columns: Sequence[str]) -> Column:
    """Hash `columns`. Spark's hash functions skip nulls, so a null indicator is included for each column."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def compute_key_checksums(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Compute `rows_n` and `stamp` (sum of row hashes) per key across `dfs`. Order is ignored; duplicates count."""
    hashed = (
        df.select(*keys, row_hash(df.columns).cast("decimal(20,0)").alias("stamp"))
        for df in dfs
    )
    return (
        union_all(hashed)
        .groupBy(*keys)
        .agg(F.sum("stamp").alias("stamp"), F.count("*").alias("rows_n"))
    )


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between `old_df` and `new_df`. Only keys and hashes are shuffled."""
    digest = row_hash(old_df.columns).cast("decimal(20,0)")
    signed_hashes = old_df.select(*keys, digest.alias("_digest")).union(
        new_df.select(*keys, -digest)
    )
    return (
        signed_hashes.groupBy(*keys)
        .agg(F.sum("_digest").alias("_balance"))
        .where("_balance != 0")
        .select(*keys)
    )
