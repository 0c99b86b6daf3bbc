"""Fit a convex model per series, storing parameters as DataFrame rows to scale to any number of them.

Uses the compact form of L-BFGS (Byrd, Nocedal and Schnabel, 1994). Each parameter's row stores its own components of
the history vectors. Each iteration is a single write, which also aggregates the inner products for the next step.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stintwise.keys import SERIES
from stintwise.models.resident import StaticJoinSide
from stintwise.workspace import ScratchTable

HISTORY_SIZE = 6

Derivatives = Callable[[DataFrame | StaticJoinSide, DataFrame], DataFrame]


class _IterationStats(NamedTuple):
    largest_step: float
    descent: float
    rise: float
    products: list[float]


def minimise(
    data: DataFrame,
    initial_params: DataFrame,
    derivatives: Derivatives,
    tolerance: float,
    joined_on: Sequence[str] = (),
) -> DataFrame:
    """Return each parameter's `value` at the minimum, skipping iteration for series that have already converged.

    Args:
        data: The training data, keyed by series.
        initial_params: One row per parameter, with its key columns and an initial `value`.
        derivatives: Maps data and parameter values to keys, `gradient` and `curvature` (the positive second derivative).
        tolerance: Convergence threshold on the largest per-parameter Newton step, `abs(gradient / curvature)`.
        joined_on: The keys of the first join on the data in `derivatives`, if they differ from the parameter keys.
    """
    spark = data.sparkSession
    key_cols = initial_params.drop("value").columns
    initial_params = ScratchTable(spark).save(initial_params)
    initial_state = ScratchTable(spark).save(
        initial_params.join(derivatives(data, initial_params), key_cols)
    )
    unconverged = (
        initial_state.where(F.expr("abs(gradient / curvature)") > tolerance)
        .select(*SERIES)
        .distinct()
    )
    if unconverged.isEmpty():
        return initial_params
    data = StaticJoinSide(
        data.join(unconverged, SERIES, "left_semi"), joined_on or key_cols
    )
    fitted = _run_descent(
        initial_state.join(unconverged, SERIES, "left_semi"),
        key_cols,
        lambda params: derivatives(data, params),
        tolerance,
    )
    return initial_params.join(unconverged, SERIES, "left_anti").unionByName(fitted)


def _run_descent(
    state: DataFrame,
    key_cols: Sequence[str],
    derivatives: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Run L-BFGS to convergence, backtracking when the directional derivative at a trial point shows an overshoot."""
    scratch = ScratchTable(state.sparkSession)
    history_len = 1
    empty_history = [
        f"CAST(array() AS array<double>) AS {name}" for name in ("moves", "changes")
    ]
    state = state.selectExpr(
        *key_cols, "value", "gradient", *empty_history, "-gradient / curvature AS move"
    )
    while True:
        trial_derivatives = derivatives(
            state.selectExpr(*key_cols, "value + move AS value")
        ).withColumnRenamed("gradient", "slope")
        trial = state.join(trial_derivatives, key_cols).selectExpr(
            "*",
            f"slice(array_append(moves, move), -{history_len}, {history_len}) AS new_moves",
            f"slice(array_append(changes, slope - gradient), -{history_len}, {history_len}) AS new_changes",
        )
        trial, stats = _save_and_measure(trial, history_len, scratch)
        if stats.largest_step <= tolerance:
            return trial.selectExpr(*key_cols, "value + move AS value")
        if stats.rise > stats.descent / 2:
            reduced_step = F.col("move") * (
                stats.descent / (stats.descent + stats.rise)
            )
            state = trial.withColumn("move", reduced_step).select(*state.columns)
        else:
            next_state_cols = [
                F.expr("value + move"),
                "slope",
                "new_moves",
                "new_changes",
                _quasi_newton_step(stats, history_len),
            ]
            state = trial.select(*key_cols, *next_state_cols).toDF(*state.columns)
            history_len = min(history_len + 1, HISTORY_SIZE)


def _basis(history_len: int) -> list[str]:
    indices = range(history_len)
    return [f"new_moves[{i}]" for i in indices] + [
        f"new_changes[{i}] / curvature" for i in indices
    ]


def _save_and_measure(
    trial: DataFrame, history_len: int, scratch: ScratchTable
) -> tuple[DataFrame, _IterationStats]:
    right_vectors = [*(f"new_changes[{i}]" for i in range(history_len)), "slope"]
    inner_products = ", ".join(
        f"sum({left} * {right})"
        for left in _basis(history_len)
        for right in right_vectors
    )
    metrics = [
        "max(abs(slope / curvature))",
        "-sum(move * gradient)",
        "sum(move * slope)",
        f"array({inner_products})",
    ]
    observation = Observation()
    observed = trial.observe(
        observation,
        *(
            F.expr(expr).alias(name)
            for name, expr in zip(_IterationStats._fields, metrics)
        ),
    )
    saved = scratch.save(observed)
    stats = _IterationStats(**observation.get)
    if not np.isfinite([*stats[:-1], *stats.products]).all():
        raise ArithmeticError("the fit has left the range of finite numbers")
    return saved, stats


def _quasi_newton_step(stats: _IterationStats, history_len: int) -> Column:
    """Build a column expression for each parameter's quasi-Newton step."""
    step_products, grad_diff_products = np.reshape(
        stats.products, (2, history_len, history_len + 1)
    )
    upper = np.triu(step_products[:, :-1])
    scale = upper[-1, -1] / grad_diff_products[-1, -2]
    grad_diff_weights = np.linalg.solve(upper, step_products[:, -1])
    coupling = np.diag(np.diag(upper)) + scale * grad_diff_products[:, :-1]
    step_weights = np.linalg.solve(
        upper.T, scale * grad_diff_products[:, -1] - coupling @ grad_diff_weights
    )
    # A single array keeps the weights out of Spark's generated code, so it is not recompiled on every iteration.
    weights = ", ".join(
        f"{weight:.17e}"
        for weight in (*step_weights, *(scale * grad_diff_weights), -scale)
    )
    vectors = ", ".join([*_basis(history_len), "slope / curvature"])
    return F.expr(
        f"aggregate(zip_with(array({vectors}), array({weights}), (x, y) -> x * y), 0D, (x, y) -> x + y)"
    )
