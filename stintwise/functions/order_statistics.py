"""Exact order statistics computed from a group's sorted values."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OrderStatistic:
    """The value at a given rank among the non-null values of `column`.

    `rank` maps the value count to a zero-based rank. A fractional rank interpolates linearly between
    adjacent values, and a null rank returns null.
    """

    column: str
    rank: Callable[[Column], Column]

    def of_sorted(self, values: Column) -> Column:
        """Compute the statistic from a sorted array, or return null if it is empty."""
        rank = self.rank(F.size(values))
        lower, upper = (
            F.get(values, round_fn(rank).cast("int")) for round_fn in (F.floor, F.ceil)
        )
        return interpolate(lower, upper, rank - F.floor(rank))


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def quantile(column: str, probability: float) -> OrderStatistic:
    return OrderStatistic(column, lambda count: (count - 1) * probability)


def median(column: str) -> OrderStatistic:
    return quantile(column, 0.5)


def median_of_smallest(column: str, n: int) -> OrderStatistic:
    """Return the median of the `n` smallest values, which is null if there are fewer than `n`."""
    return OrderStatistic(column, lambda count: F.when(count >= n, (n - 1) / 2))
