"""Ranks and trailing means for groups of any size, built on `GroupOps`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.groups import GroupOps, Keys, Order

LOOK_BACK_BLOCK_ROWS = 100_000


def with_rank(
    df: DataFrame, groups: GroupOps, keys: Keys, score: Column, id_col: str, name: str
) -> DataFrame:
    """Add each row's rank by ascending `score`; ties share a rank. `id_col` must be unique within each group."""
    numbered = groups.numbered(
        df.withColumn("_score", score), keys, ["_score", id_col], "_number"
    )
    ranked = groups.totals(numbered, [*keys, "_score"], _first=F.min("_number"))
    return ranked.withColumn(name, F.col("_first").cast("int")).drop(
        "_score", "_number", "_first"
    )


def with_trailing_means(
    df: DataFrame,
    groups: GroupOps,
    keys: Keys,
    order: Order,
    column: str,
    recent: int,
    block_rows: int = LOOK_BACK_BLOCK_ROWS,
) -> DataFrame:
    """Add `earlier_n` and `earlier_mean` over the group's preceding rows, and `recent_mean` over the last `recent`.

    The window is partitioned into blocks of `block_rows`. Each block's last rows are copied into the next as overlap.
    """
    cumulative = groups.running_sum(
        df, keys, order, _number=F.lit(1), _sum=F.col(column)
    )
    row_number = F.col("_number")
    current_block = F.floor(row_number / block_rows)
    next_block = F.floor((row_number + recent) / block_rows)
    blocks = cumulative.withColumn(
        "_block", F.explode(F.sequence(current_block, next_block))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(row_number)
    return (
        blocks.withColumns(
            {
                "earlier_n": row_number - 1,
                "earlier_mean": F.try_divide(
                    F.lag("_sum").over(block_window), row_number - 1
                ),
                "recent_mean": F.avg(column).over(
                    block_window.rowsBetween(-recent, -1)
                ),
            }
        )
        .where(F.col("_block") == current_block)
        .drop("_number", "_sum", "_block")
    )
