"""Confidence intervals for a driver's race pace, and pace corrected for fuel load, tyre wear and traffic."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.order_statistics import OrderStatistic
from stintwise.keys import ENTRY, RACE
from stintwise.operators.groups import GroupOps
from stintwise.operators.pace import driver_paces
from stintwise.sources.tables import read_timing_feed

CONFIDENCE = 0.95
# Maps each term of the lap-time model to its coefficient column.
TERMS = {
    "lap_number": "per_lap_s",
    "tyre_life": "per_tyre_lap_s",
    "in_traffic": "traffic_s",
}


def clean_median_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each driver's clean-air pace analytically, without resampling."""
    low = OrderStatistic("lap_time_s", bootstrap_low_rank)
    high = OrderStatistic(
        "lap_time_s", lambda laps_n: laps_n - 1 - bootstrap_low_rank(laps_n)
    )
    feed = read_timing_feed(spark, data_dir)
    return feed.over_kept_laps(
        lambda kept, groups: driver_paces(kept, groups, low_s=low, high_s=high)
    )


def bootstrap_low_rank(laps_n: Column) -> Column:
    """Return the zero-based rank of the lap at the confidence interval's lower bound.

    Resampling a lap is equivalent to drawing a uniform quantile of the sorted laps. The median of uniform draws has a
    symmetric beta distribution, so the rank depends only on the lap count (Efron, 1982). The beta quantile uses
    Wallace's (1959) closed-form approximation. With an even lap count, the median may fall midway between two laps.
    """
    z = NormalDist().inv_cdf((1 - CONFIDENCE) / 2)
    is_even = laps_n % 2 == 0
    degrees_of_freedom = laps_n + F.when(is_even, 2).otherwise(1)
    position = (
        laps_n * (1 - F.sqrt(1 - F.exp(-(z**2) / (degrees_of_freedom - 0.5)))) / 2
    )
    return F.when(is_even, F.floor(2 * position - 0.5) / 2).otherwise(F.floor(position))


def corrected_driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's clean-air lap time at the race's mean fuel load and tyre age, even with no clean laps."""
    return read_timing_feed(spark, data_dir).over_kept_laps(fit_race_effects)


def fit_race_effects(kept: DataFrame, groups: GroupOps) -> DataFrame:
    """Fit a per-race regression with driver fixed effects and a unit ridge penalty on three shared coefficients.

    Centring on each driver's means eliminates the fixed effects, leaving three normal equations in summed covariances.
    """
    laps = kept.dropna(subset=["driver", "lap_number", "tyre_life"])
    variables = [*TERMS, "lap_time_s"]
    moments = {
        _moment_column_name(term, variable): (term, variable)
        for term in TERMS
        for variable in variables
    }
    entries = (
        laps.withColumn("in_traffic", (~F.col("is_clean_air")).cast("int"))
        .groupBy(*ENTRY)
        .agg(
            F.count("*").alias("laps_n"),
            *(F.avg(name).alias(name) for name in variables),
            *(
                (F.covar_pop(*pair) * F.count("*")).alias(f"own_{name}")
                for name, pair in moments.items()
            ),
        )
    )
    entries = groups.totals(
        entries,
        RACE,
        race_laps_n=F.sum("laps_n"),
        **{f"race_{term}": F.sum(F.col(term) * F.col("laps_n")) for term in TERMS},
        **{name: F.sum(f"own_{name}") for name in moments},
    )
    matrix = [
        [
            F.col(_moment_column_name(row, column)) + int(row == column)
            for column in TERMS
        ]
        for row in TERMS
    ]
    coefficients = _solve_symmetric_3x3(
        matrix, [F.col(_moment_column_name(term, "lap_time_s")) for term in TERMS]
    )

    reference_values = {
        term: F.col(f"race_{term}") / F.col("race_laps_n") for term in TERMS
    } | {"in_traffic": F.lit(0)}
    correction = sum(
        F.col(coefficient) * (reference_values[term] - F.col(term))
        for term, coefficient in TERMS.items()
    )
    return entries.withColumns(dict(zip(TERMS.values(), coefficients))).select(
        *ENTRY,
        "laps_n",
        (F.col("lap_time_s") + correction).alias("corrected_pace_s"),
        *TERMS.values(),
    )


def _moment_column_name(first: str, second: str) -> str:
    return "_by_".join(sorted([first, second]))


def _solve_symmetric_3x3(
    matrix: Sequence[Sequence[Column]], rhs: Sequence[Column]
) -> list[Column]:
    """Solve a symmetric 3x3 linear system using Cramer's rule."""

    def cofactor(row: int, column: int) -> Column:
        upper, lower = matrix[row - 2], matrix[row - 1]
        return (
            upper[column - 2] * lower[column - 1]
            - upper[column - 1] * lower[column - 2]
        )

    determinant = sum(matrix[0][column] * cofactor(0, column) for column in range(3))
    return [
        sum(cofactor(row, column) * rhs[column] for column in range(3)) / determinant
        for row in range(3)
    ]
