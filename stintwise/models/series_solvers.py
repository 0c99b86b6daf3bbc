"""NumPy solvers for a series, or a block of one, that Spark has aggregated and sized to fit in a single task.

This module imports nothing else from the package, so that it can be pickled by value and shipped to executors.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRENGTH_TOLERANCE = 1e-5


def fit_strengths(entries: pd.DataFrame) -> pd.DataFrame:
    """Fit Bradley-Terry log-strengths to each driver's per-race `wins` using Newton's method."""
    driver_idx, drivers = pd.factorize(entries["driver"])
    size = len(drivers)
    left, right, games = _count_driver_pairs(
        driver_idx, entries.groupby(["year", "round"]).indices.values(), size
    )
    wins = np.bincount(driver_idx, entries["wins"], size)

    def compute_gradient(log_strength: np.ndarray) -> np.ndarray:
        log_odds = log_strength[left] - log_strength[right]
        expected = _sum_by_endpoint(
            left, games * _logistic(log_odds), right, games * _logistic(-log_odds), size
        )
        return wins + 1 - expected - 2 * _logistic(log_strength)

    log_strength = np.zeros(size)
    while True:
        variance = games * _logistic_derivative(
            log_strength[left] - log_strength[right]
        )
        curvature = _sum_by_endpoint(
            left, variance, right, variance, size
        ) + 2 * _logistic_derivative(log_strength)
        gradient = compute_gradient(log_strength)
        step = _solve_conjugate_gradient(curvature, left, right, -variance, gradient)
        if np.abs(step).max() < _STRENGTH_TOLERANCE:
            return pd.DataFrame(
                {
                    "series_id": entries["series_id"].iat[0],
                    "driver": drivers,
                    "value": log_strength + step,
                }
            )
        while compute_gradient(log_strength + step) @ step < -abs(gradient @ step) / 2:
            step /= 2
        log_strength += step


def fit_effects(pairings: pd.DataFrame) -> pd.DataFrame:
    """Fit driver and team effects by ridge regression, from the observation count and sum of each pairing."""
    effect_idx, effects = pd.factorize(
        pd.concat([pairings["driver_effect"], pairings["team_effect"]])
    )
    driver, team = np.split(effect_idx, 2)
    races = pairings["races_n"].to_numpy(float)
    total = pairings["total"].to_numpy()
    size = len(effects)
    diagonal = _sum_by_endpoint(driver, races, team, races, size) + 1
    value = _solve_conjugate_gradient(
        diagonal,
        driver,
        team,
        races,
        _sum_by_endpoint(driver, total, team, total, size),
    )
    return pd.DataFrame(
        {"series_id": pairings["series_id"].iat[0], "effect": effects, "value": value}
    )


def search_network(seats: pd.DataFrame) -> pd.DataFrame:
    """Find each driver's connected component and hop count to its smallest driver, using min-label propagation."""
    driver_idx, drivers = pd.factorize(seats["driver"], sort=True)
    line_up_idx, line_ups = pd.factorize(seats["line_up"])
    size = len(drivers)
    labels = np.arange(size)
    hops = np.zeros(size, dtype="int32")
    for distance in range(1, size):
        line_up_labels = np.full(len(line_ups), size)
        new_labels = labels.copy()
        np.minimum.at(line_up_labels, line_up_idx, labels[driver_idx])
        np.minimum.at(new_labels, driver_idx, line_up_labels[line_up_idx])
        if np.array_equal(new_labels, labels):
            break
        hops[new_labels < labels] = distance
        labels = new_labels

    left, right, _ = _count_driver_pairs(
        driver_idx, seats.groupby("line_up").indices.values(), size
    )
    return pd.DataFrame(
        {
            "series_id": seats["series_id"].iat[0],
            "driver": drivers,
            "teammates_n": np.bincount(np.concatenate([left, right]), minlength=size),
            "anchor_driver": drivers[labels],
            "network_size": np.bincount(labels)[labels],
            "hops": hops,
        }
    )


def _count_driver_pairs(
    driver_idx: np.ndarray, row_groups, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices and the co-occurrence count for each distinct pair of drivers that share a group."""
    groups = (driver_idx[rows] for rows in row_groups)
    pair_codes = np.concatenate(
        [
            np.add.outer(group * size, group)[np.less.outer(group, group)]
            for group in groups
        ]
    )
    pair_codes, counts = np.unique(pair_codes, return_counts=True)
    return *np.divmod(pair_codes, size), counts


def _solve_conjugate_gradient(diagonal, left, right, weight, rhs) -> np.ndarray:
    """Solve a symmetric system with off-diagonal `weight` at (left, right) by preconditioned conjugate gradient."""
    solution = np.zeros(len(diagonal))
    residual = rhs.astype(float)
    direction = residual / diagonal
    rho = residual @ direction
    tolerance = rho * 1e-24
    while rho > tolerance:
        off_diagonal = _sum_by_endpoint(
            left,
            weight * direction[right],
            right,
            weight * direction[left],
            len(diagonal),
        )
        matvec = diagonal * direction + off_diagonal
        step_size = rho / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        rho, rho_prev = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / rho_prev * direction
    if not np.isfinite(rho):
        raise ArithmeticError("the fit has left the range of finite numbers")
    return solution


def _sum_by_endpoint(left, left_weights, right, right_weights, size: int) -> np.ndarray:
    return np.bincount(left, left_weights, size) + np.bincount(
        right, right_weights, size
    )


def _logistic(value: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -value))


def _logistic_derivative(value: np.ndarray) -> np.ndarray:
    return _logistic(value) * _logistic(-value)
