"""Running totals within groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.llm.columns import temp_column_name
from stintwise.llm.scratch import save_durable
from stintwise.operators.joins import join_null_safe, materialize_lookup

RunningTotals = Callable[..., DataFrame]


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], **values: Column
) -> DataFrame:
    """Add a column for each entry in `values` with its per-group running total, excluding the current row.

    Rows are range-partitioned and materialized to pin the partition boundaries. Each partition computes its own running
    totals, offset by the totals of the preceding partitions, so no task processes more than one partition of a group.
    The order of rows that tie in `order` is nondeterministic.
    """
    input_partition_col = temp_column_name("origin")
    partition_col = temp_column_name("part")
    repartitioned = rows.withColumn(
        input_partition_col, F.spark_partition_id()
    ).repartitionByRange(*keys, *order, input_partition_col)
    materialized = save_durable(
        repartitioned.withColumn(partition_col, F.spark_partition_id()).drop(
            input_partition_col
        )
    )

    offset_cols = {name: temp_column_name(name) for name in values}
    partition_sums = materialized.groupBy(*keys, partition_col).agg(
        *(F.sum(value).alias(offset_cols[name]) for name, value in values.items())
    )
    offset_window = Window.partitionBy(*keys).orderBy(partition_col)
    offsets = materialize_lookup(
        partition_sums.withColumns(
            {
                name: _exclusive_running_sum(name, offset_window)
                for name in offset_cols.values()
            }
        )
    )

    local_window = Window.partitionBy(*keys, partition_col).orderBy(*order)
    totals = {
        name: F.col(offset_cols[name]) + _exclusive_running_sum(value, local_window)
        for name, value in values.items()
    }
    return (
        join_null_safe(materialized, offsets, [*keys, partition_col], "inner")
        .withColumns(totals)
        .drop(partition_col, *offset_cols.values())
    )


def with_window_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], **values: Column
) -> DataFrame:
    """Like `with_running_totals`, but with a single window and no materialization. Each group must fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: _exclusive_running_sum(value, window) for name, value in values.items()}
    )


def _exclusive_running_sum(value: Column | str, window: Window) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
