"""Exact per-group window operations and order statistics that stay parallel under data skew.

A window or an exact median processes each group in a single task. That is the fastest plan for a race of a few
hundred laps and the slowest for a key that holds a third of the table. `apply_by_group_size` therefore computes
group sizes first and passes the transform one of two implementations of the same interface:

* `GroupOps` for groups known to fit in one task. They are shuffled once, with a partition count based on their row
  count, and every later step reuses that partitioning.
* `SkewedGroupOps` for oversized groups. Each step partitions them by its own, finer keys. If those groups are still
  too large, it splits them into sorted slices and combines only one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stintwise.functions.order_statistics import OrderStatistic, interpolate, median
from stintwise.operators.joins import join_null_safe, materialize_lookup
from stintwise.workspace import checkpoint

MAX_GROUP_ROWS_SETTING = "spark.stintwise.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000
TASK_ROWS_SETTING = "spark.stintwise.taskRows"
DEFAULT_TASK_ROWS = 200_000
SLICES_PER_TASK = 16

Keys = Sequence[str]
Order = Sequence[Column | str]
Aggregation = Column | OrderStatistic


class GroupOps:
    """Per-group operations using plain windows. Null keys form a group; `order` must be ascending with no ties."""

    def previous(
        self, rows: DataFrame, keys: Keys, order: Order, **values: Column
    ) -> DataFrame:
        """Add each of `values` lagged by one row within the group; null on the first row."""
        window = _ordered_window(keys, order)
        return rows.withColumns(
            {name: F.lag(value).over(window) for name, value in values.items()}
        )

    def numbered(
        self, rows: DataFrame, keys: Keys, order: Order, name: str
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_sum(rows, keys, order, **{name: F.lit(1)})

    def running_sum(
        self, rows: DataFrame, keys: Keys, order: Order, **values: Column
    ) -> DataFrame:
        """Add the cumulative sum of each of `values`, including the current row. Values must not be null."""
        return _accumulate(rows, _ordered_window(keys, order), F.sum, values)

    def running_max(
        self, rows: DataFrame, keys: Keys, order: Order, **values: Column
    ) -> DataFrame:
        """Add the cumulative maximum of each of `values`, including the current row."""
        return _accumulate(rows, _ordered_window(keys, order), F.max, values)

    def totals(self, rows: DataFrame, keys: Keys, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row. They must have fixed-size state, as counts do."""
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def with_median(
        self, rows: DataFrame, keys: Keys, name: str, value: Column
    ) -> DataFrame:
        """Add the group's exact median of `value` to each row."""
        return rows.withColumn(name, F.median(value).over(Window.partitionBy(*keys)))

    def summarise(
        self, rows: DataFrame, keys: Keys, **aggregations: Aggregation
    ) -> DataFrame:
        """Aggregate to one row per group, with any mix of standard aggregates and exact order statistics."""
        agg_exprs, stats_by_column = _split_aggregations(aggregations)
        sorted_arrays = [
            F.sort_array(F.collect_list(column)).alias(f"_sorted_{column}")
            for column in stats_by_column
        ]
        stat_exprs = {
            name: statistic.of_sorted(F.col(f"_sorted_{column}")).alias(name)
            for column, statistics in stats_by_column.items()
            for name, statistic in statistics.items()
        }
        return (
            rows.groupBy(*keys)
            .agg(*agg_exprs, *sorted_arrays)
            .select(*keys, *(stat_exprs.get(name, name) for name in aggregations))
        )


class SkewedGroupOps(GroupOps):
    """`GroupOps` for groups of any size. Each method uses a plain window only if all its groups fit in a task."""

    def __init__(self, *known_oversized: Keys) -> None:
        self._fitting = {frozenset(keys): False for keys in known_oversized}

    def previous(
        self, rows: DataFrame, keys: Keys, order: Order, **values: Column
    ) -> DataFrame:
        if self._fit(rows, keys):
            return super().previous(rows, keys, order, **values)
        values_struct = F.struct(*(value.alias(name) for name, value in values.items()))
        sliced = _assign_slices(rows, keys, order).withColumn("_values", values_struct)
        slice_keys = [*keys, "_slice"]
        prev_slice_last = F.lag(F.max_by("_values", "_place")).over(
            _ordered_window(keys, ["_slice"])
        )
        boundary_values = sliced.groupBy(*slice_keys).agg(
            prev_slice_last.alias("_carried")
        )
        lagged = sliced.withColumn(
            "_within", F.lag("_values").over(_ordered_window(slice_keys, ["_place"]))
        )
        return (
            join_null_safe(
                lagged, materialize_lookup(boundary_values), slice_keys, "left"
            )
            .withColumns(
                {name: F.coalesce("_within", "_carried")[name] for name in values}
            )
            .drop("_place", "_slice", "_values", "_within", "_carried")
        )

    def running_sum(
        self, rows: DataFrame, keys: Keys, order: Order, **values: Column
    ) -> DataFrame:
        if self._fit(rows, keys):
            return super().running_sum(rows, keys, order, **values)
        return _accumulate_in_slices(
            rows,
            keys,
            order,
            F.sum,
            lambda local, prefix: F.coalesce(local + prefix, local),
            values,
        )

    def running_max(
        self, rows: DataFrame, keys: Keys, order: Order, **values: Column
    ) -> DataFrame:
        if self._fit(rows, keys):
            return super().running_max(rows, keys, order, **values)
        return _accumulate_in_slices(rows, keys, order, F.max, F.greatest, values)

    def totals(self, rows: DataFrame, keys: Keys, **aggregates: Column) -> DataFrame:
        if self._fit(rows, keys):
            return super().totals(rows, keys, **aggregates)
        group_totals = rows.groupBy(*keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return join_null_safe(rows, materialize_lookup(group_totals), keys, "left")

    def with_median(
        self, rows: DataFrame, keys: Keys, name: str, value: Column
    ) -> DataFrame:
        if self._fit(rows, keys):
            return super().with_median(rows, keys, name, value)
        medians = order_statistics(
            rows.withColumn("_value", value), keys, **{name: median("_value")}
        )
        return join_null_safe(
            rows, materialize_lookup(medians.drop("values_n")), keys, "left"
        )

    def summarise(
        self, rows: DataFrame, keys: Keys, **aggregations: Aggregation
    ) -> DataFrame:
        if self._fit(rows, keys):
            return super().summarise(rows, keys, **aggregations)
        agg_exprs, stats_by_column = _split_aggregations(aggregations)
        summary = rows.groupBy(*keys).agg(F.count("*").alias("_rows"), *agg_exprs)
        for statistics in stats_by_column.values():
            stats_df = order_statistics(rows, keys, **statistics).drop("values_n")
            summary = join_null_safe(summary, stats_df, keys, "left")
        return summary.select(*keys, *aggregations)

    def _fit(self, rows: DataFrame, keys: Keys) -> bool:
        """Return whether every group fits in one task. The result is cached per key set for later steps."""
        if frozenset(keys) not in self._fitting:
            self._fitting[frozenset(keys)] = _find_oversized_keys(rows, keys).isEmpty()
        return self._fitting[frozenset(keys)]


GroupTransform = Callable[[DataFrame, GroupOps], DataFrame]


@dataclass(frozen=True)
class GroupLayout:
    """Known size and partitioning of a table's groups.

    Attributes:
        largest_n: Upper bound on rows per group, which lets the size check be skipped.
        together: Each group is co-located in one scan partition, so groups known to fit need no shuffle.
        unless: A SQL predicate on the group keys, never null, matching groups for which neither guarantee holds.
        spread_n: The row count, set if the scan has too few partitions. Forces a shuffle even if co-located.
    """

    largest_n: int | None = None
    together: bool = False
    unless: str | None = None
    spread_n: int = 0


def split_by_size(
    rows: DataFrame, keys: Keys, weight: Column | int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups. The latter is None if all groups fit.

    `weight` is the processing cost of each input row, measured in rows. The size check reads only the key columns
    and partially aggregates them before the shuffle.
    """
    oversized_keys = _find_oversized_keys(rows, keys, weight)
    return (
        (rows, None)
        if oversized_keys.isEmpty()
        else _split_by_keys(rows, keys, oversized_keys)
    )


def split_by_pair_count(
    rows: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame | None]:
    """Split like `split_by_size`, but apply the size limit to the number of row pairs in each group."""
    return split_by_size(rows, keys, isqrt(max_group_rows(rows)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for `row_count` rows at the configured rows per task."""
    return ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_by_size(rows: DataFrame, keys: Keys, row_count: int) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count` to bound partition size.

    By default Spark caps the count at the session's shuffle partitions and coalesces them by compressed size, even
    though each sort in a chain of windows holds its whole partition uncompressed.
    """
    spark = rows.sparkSession
    num_partitions = estimate_task_count(spark, row_count)
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def apply_by_group_size(
    rows: DataFrame,
    keys: Keys,
    transform: GroupTransform,
    weight: Column | int = 1,
    layout: GroupLayout = GroupLayout(),
) -> DataFrame:
    """Apply `transform` with the `GroupOps` suited to each group's size. All its grouping keys must include `keys`."""
    if layout.unless:
        is_unknown = F.expr(layout.unless)
        known_layout = replace(layout, unless=None)
        fallback_result = apply_by_group_size(
            rows.where(is_unknown), keys, transform, weight
        )
        return apply_by_group_size(
            rows.where(~is_unknown), keys, transform, weight, known_layout
        ).unionByName(fallback_result)
    # A weight is only an upper bound, so let Spark size partitions of weighted rows by bytes, which is more accurate.
    is_unweighted = isinstance(weight, int) and weight == 1
    if layout.largest_n is not None and layout.largest_n * weight <= max_group_rows(
        rows
    ):
        if layout.spread_n and is_unweighted:
            return transform(
                repartition_by_size(rows, keys, layout.spread_n), GroupOps()
            )
        return transform(
            rows if layout.together else rows.repartition(*keys), GroupOps()
        )
    fits = F.col("_size") <= max_group_rows(rows)
    row_count, oversized_count = (
        _sizes(rows, keys, weight)
        .agg(F.sum(F.when(fits, F.col("_size"))), F.count_if(~fits))
        .first()
    )
    regular, oversized = (
        _split_by_keys(rows, keys, _find_oversized_keys(rows, keys, weight))
        if oversized_count
        else (rows, None)
    )
    result = transform(
        (
            repartition_by_size(regular, keys, row_count or 0)
            if is_unweighted
            else regular.repartition(*keys)
        ),
        GroupOps(),
    )
    return (
        result
        if oversized is None
        else result.unionByName(transform(oversized, SkewedGroupOps(keys)))
    )


def join_many_to_many(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Inner join with salting for high-fan-out keys, whose output skew Spark's skew handling cannot detect.

    Output rows per key are counted first, so both sides should be cheap to read twice. For keys over the limit, the
    left rows are salted and the right rows are replicated once per salt value.
    """
    counts = [
        side.groupBy(*keys).agg(F.count("*").alias(name))
        for side, name in ((left, "_left"), (right, "_right"))
    ]
    num_salts = F.least(
        "_left", F.ceil(F.col("_left") * (F.col("_right") / max_group_rows(left)))
    )
    hot_keys = (
        counts[0]
        .join(counts[1], keys)
        .select(*keys, num_salts.alias("_slices"))
        .where("_slices > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)
    hot_keys, num_partitions = materialize_lookup(hot_keys), int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        salted = (
            side.join(hot_keys, keys, "left")
            .fillna({"_slices": 1})
            .withColumn("_slice", salt)
        )
        return salted.drop("_slices").repartition(num_partitions, *keys, "_slice")

    salted_left = add_salt(left, F.pmod(F.xxhash64(*left.columns), "_slices"))
    replicated_right = add_salt(
        right, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_slice"]).drop("_slice")


def summarise_groups(
    rows: DataFrame, keys: Keys, **aggregations: Aggregation
) -> DataFrame:
    """Apply `GroupOps.summarise`, checkpointing the input first so the size check does not recompute it."""
    return apply_by_group_size(
        checkpoint(rows),
        keys,
        lambda df, groups: groups.summarise(df, keys, **aggregations),
    )


def order_statistics(
    rows: DataFrame, keys: Keys, **statistics: OrderStatistic
) -> DataFrame:
    """Compute exact order statistics of one column, plus `values_n`, for groups of any size with a non-null value.

    Values are aggregated into a histogram before the shuffle. Times have millisecond precision, so a group of
    billions of laps reduces to a few thousand rows.
    """
    (column,) = {statistic.column for statistic in statistics.values()}
    histogram = rows.groupBy(*keys, column).agg(F.count("*").alias("copies"))
    return histogram_statistics(checkpoint(histogram), keys, **statistics)


def histogram_statistics(
    histogram: DataFrame, keys: Keys, **statistics: OrderStatistic
) -> DataFrame:
    """Compute `order_statistics` from a histogram: one row per group and value, with its frequency in `copies`."""
    (column,) = {statistic.column for statistic in statistics.values()}

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col(column)))

    def build_stat_expr(statistic: OrderStatistic) -> Column:
        rank = statistic.rank(F.col("values_n"))
        return interpolate(
            value_at(F.floor(rank)), value_at(F.ceil(rank)), F.max(rank - F.floor(rank))
        )

    def compute_statistics(values: DataFrame, groups: GroupOps) -> DataFrame:
        values = groups.running_sum(values, keys, [column], _through=F.col("copies"))
        values = groups.totals(values, keys, values_n=F.sum("copies"))
        stat_exprs = [
            build_stat_expr(statistic).alias(name)
            for name, statistic in statistics.items()
        ]
        return values.groupBy(*keys, "values_n").agg(*stat_exprs)

    return apply_by_group_size(
        histogram.select(*keys, column, "copies").dropna(subset=column),
        keys,
        compute_statistics,
    )


def _sizes(rows: DataFrame, keys: Keys, weight: Column | int) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum(F.lit(weight)).alias("_size"))


def _find_oversized_keys(
    rows: DataFrame, keys: Keys, weight: Column | int = 1
) -> DataFrame:
    return (
        _sizes(rows, keys, weight)
        .where(F.col("_size") > max_group_rows(rows))
        .select(*keys)
    )


def _split_by_keys(
    rows: DataFrame, keys: Keys, oversized_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    oversized_keys = materialize_lookup(oversized_keys)
    return join_null_safe(rows, oversized_keys, keys, "left_anti"), join_null_safe(
        rows, oversized_keys, keys, "left_semi"
    )


def max_group_rows(rows: DataFrame) -> int:
    return group_limit(rows.sparkSession)


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def _assign_slices(rows: DataFrame, keys: Keys, order: Order) -> DataFrame:
    """Add `_place` and `_slice`, both monotonic in sort order. Checkpoints because range boundaries are sampled."""
    slice_bits = max(max_group_rows(rows) // SLICES_PER_TASK, 1).bit_length()
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    return indexed_df.withColumn("_slice", F.shiftright("_place", slice_bits))


def _accumulate(
    rows: DataFrame,
    window: WindowSpec,
    agg_func: Callable,
    values: Mapping[str, Column],
) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {name: agg_func(value).over(running_window) for name, value in values.items()}
    )


def _accumulate_in_slices(
    rows: DataFrame,
    keys: Keys,
    order: Order,
    agg_func: Callable,
    combine: Callable,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute a running aggregate per slice and `combine` it with the aggregate of the group's preceding slices."""
    sliced = _assign_slices(rows, keys, order)
    slice_keys = [*keys, "_slice"]
    prefix_window = _ordered_window(keys, ["_slice"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_exprs = [
        agg_func(agg_func(value)).over(prefix_window).alias(name)
        for name, value in values.items()
    ]
    prefix_aggs = sliced.groupBy(*slice_keys).agg(
        F.struct(*prefix_exprs).alias("_carried")
    )
    local_aggs = _accumulate(
        sliced, _ordered_window(slice_keys, ["_place"]), agg_func, values
    )
    return (
        join_null_safe(local_aggs, materialize_lookup(prefix_aggs), slice_keys, "left")
        .withColumns(
            {name: combine(F.col(name), F.col("_carried")[name]) for name in values}
        )
        .drop("_place", "_slice", "_carried")
    )


def _split_aggregations(
    aggregations: Mapping[str, Aggregation],
) -> tuple[list[Column], dict[str, dict[str, OrderStatistic]]]:
    """Split aggregations into standard aggregate expressions and order statistics keyed by input column."""
    agg_exprs, stats_by_column = [], {}
    for name, aggregation in aggregations.items():
        if isinstance(aggregation, OrderStatistic):
            stats_by_column.setdefault(aggregation.column, {})[name] = aggregation
        else:
            agg_exprs.append(aggregation.alias(name))
    return agg_exprs, stats_by_column


def _ordered_window(keys: Keys, order: Order) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)
