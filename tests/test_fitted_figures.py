"""Test jobs that cannot be expressed in SQL against brute-force implementations or their defining equations."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stintwise import models, reports
from stintwise.keys import CAREER, DRIVER_SEASON, ENTRY, RACE, SEASON, STINT
from stintwise.models.descent import minimise
from stintwise.models.networks import build_line_up_members, find_teammate_networks
from stintwise.models.race_pace import bootstrap_low_rank
from stintwise.models.ratings import (
    estimate_effects,
    game_derivatives,
    race_scores,
    estimate_strengths,
)
from stintwise.sources.tables import read_timing_feed
from tests.builders import make_laps, create_dataframe, make_lap, write_tables
from tests.compare import assert_same_rows, run_sql_definition, run_sql


@pytest.fixture(params=["odd_dir", "tiny_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_repeated_outlier_filter(spark, data_dir):
    expected = []
    for key, stint_pdf in (
        run_sql_definition(data_dir, "annotated_laps")
        .dropna(subset="stint_lap_idx")
        .groupby(STINT)
    ):
        times = stint_pdf["lap_time_s"].to_numpy()
        iterations = 0
        while True:
            deviations = times - np.median(times)
            mad = np.median(np.abs(deviations))
            inliers = times[np.abs(0.6745 * deviations / mad) <= 4.5] if mad else times
            if len(inliers) == len(times):
                break
            times, iterations = inliers, iterations + 1
        stint_key = (*map(int, key[:3]), key[3], int(key[4]))
        expected.append(
            (
                *stint_key,
                len(stint_pdf),
                len(times),
                iterations,
                float(np.median(times)),
            )
        )
    assert any(row[7] for row in expected)
    assert_same_rows(
        reports.repeated_outlier_filter(spark, data_dir).collect(), expected
    )


def test_stint_pace_shifts_change_point_minimises_squared_error(spark, data_dir):
    clean_air_pdf = (
        run_sql_definition(data_dir, "annotated_laps")
        .query("is_clean_air")
        .dropna(subset="stint_lap_idx")
    )
    stints = {
        key: laps_pdf
        for key, laps_pdf in clean_air_pdf.sort_values("stint_lap_idx").groupby(STINT)
        if len(laps_pdf) >= 8
    }
    shifts = reports.stint_pace_shifts(spark, data_dir).collect()
    assert len(shifts) == len(stints) > 0
    for shift in shifts:
        laps_pdf, split_idx = stints[shift[:5]], shift.laps_before_n
        times = laps_pdf["lap_time_s"].to_numpy()
        costs = {
            n: times[:n].var() * n + times[n:].var() * (len(times) - n)
            for n in range(3, len(times) - 2)
        }
        assert costs[split_idx] == pytest.approx(min(costs.values()), abs=1e-8)
        assert (shift.laps_n, shift.shift_lap) == (
            len(times),
            laps_pdf["lap_number"].iloc[split_idx],
        )
        assert (shift.mean_before_s, shift.mean_after_s) == pytest.approx(
            (times[:split_idx].mean(), times[split_idx:].mean())
        )


def fit_ridge(
    design: np.ndarray, target: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    return np.linalg.solve(design.T @ design + np.diag(penalties), design.T @ target)


def test_corrected_driver_pace_matches_full_regression(spark, data_dir):
    expected = []
    laps_pdf = run_sql_definition(data_dir, "annotated_laps").dropna(
        subset=["driver", "lap_number", "tyre_life"]
    )
    for key, race_pdf in laps_pdf.groupby(RACE):
        driver_dummies = pd.get_dummies(race_pdf["driver"], dtype=float)
        covariates = np.column_stack(
            [race_pdf["lap_number"], race_pdf["tyre_life"], ~race_pdf["is_clean_air"]]
        ).astype(float)
        coefs = fit_ridge(
            np.hstack([covariates, driver_dummies]),
            race_pdf["lap_time_s"].to_numpy(),
            np.r_[1, 1, 1, np.zeros(driver_dummies.shape[1])],
        )
        mean_effect = covariates[:, :2].mean(axis=0) @ coefs[:2]
        for driver, intercept in zip(driver_dummies, coefs[3:]):
            expected.append(
                (
                    *map(int, key),
                    driver,
                    int(driver_dummies[driver].sum()),
                    *map(float, (intercept + mean_effect, *coefs[:3])),
                )
            )
    assert_same_rows(
        models.corrected_driver_pace(spark, data_dir).collect(),
        expected,
        tolerance=1e-8,
    )


def assert_strengths_solve_their_equations(ratings: list, data_dir: str) -> None:
    strengths = {row[:2]: row.strength for row in ratings}
    games = Counter()
    wins = Counter()
    expected_wins = Counter()
    paces_pdf = run_sql_definition(data_dir, "driver_paces")
    for _, race_pdf in paces_pdf.groupby(RACE):
        for entry, opponent in permutations(race_pdf.itertuples(), 2):
            driver_key = (entry.series_id, entry.driver)
            opponent_key = (opponent.series_id, opponent.driver)
            games[driver_key] += 1
            wins[driver_key] += (
                1 + np.sign(round(opponent.pace_s, 6) - round(entry.pace_s, 6))
            ) / 2
            expected_wins[driver_key] += strengths[driver_key] / (
                strengths[driver_key] + strengths[opponent_key]
            )
    assert len(ratings) == paces_pdf.groupby(CAREER).ngroups
    for row in ratings:
        assert (row.games_n, row.wins) == (games[row[:2]], wins[row[:2]])
        assert expected_wins[row[:2]] + 2 * row.strength / (
            row.strength + 1
        ) == pytest.approx(row.wins + 1, abs=1e-6)


def test_driver_strength_ratings(spark, data_dir):
    assert_strengths_solve_their_equations(
        models.driver_strength_ratings(spark, data_dir).collect(), data_dir
    )


def test_estimate_strengths_with_oversized_series(spark, odd_dir, group_limit):
    scores_df = read_timing_feed(spark, odd_dir).over_kept_laps(race_scores)
    with group_limit(1):
        assert_strengths_solve_their_equations(
            estimate_strengths(scores_df).collect(), odd_dir
        )


def test_bucketed_expected_wins_match_pairwise_computation(spark):
    log_strengths = np.random.default_rng(1).normal(0, 0.5, 2000)
    entries_pdf = pd.DataFrame(
        {
            "series_id": 1,
            "year": 2021,
            "round": 1,
            "driver": range(2000),
            "wins": 0,
            "value": log_strengths,
        }
    )
    entries_df = spark.createDataFrame(entries_pdf)
    derivatives_pdf = (
        game_derivatives(entries_df.drop("value"), entries_df.select(*CAREER, "value"))
        .orderBy("driver")
        .toPandas()
    )

    expected_wins = (
        1 / (1 + np.exp(-np.subtract.outer(log_strengths, log_strengths)))
    ).sum(axis=1) - 0.5
    assert derivatives_pdf["gradient"].to_numpy() == pytest.approx(
        expected_wins + np.tanh(log_strengths / 2), abs=1e-7
    )


def test_ratings_are_neutral_for_single_driver_and_tied_drivers(spark, tmp_path):
    laps = (
        make_laps("AAA", [90] * 6)
        + make_laps("BBB", [90] * 6)
        + make_laps("AAA", [90] * 6, series_id=2)
    )
    data_dir = write_tables(tmp_path, timing_laps=laps)
    expected = [
        (1, "AAA", 1, 0.5, 1.0),
        (1, "BBB", 1, 0.5, 1.0),
        (2, "AAA", 0, 0.0, 1.0),
    ]
    assert_same_rows(
        models.driver_strength_ratings(spark, data_dir).collect(), expected
    )
    assert {
        row[-2:] for row in models.driver_team_effects(spark, data_dir).collect()
    } == {(1.0, 1.0)}


def compute_centered_log_paces(data_dir: str) -> pd.DataFrame:
    pdf = run_sql_definition(data_dir, "clean_air_features").dropna(
        subset=["driver", "team"]
    )
    pdf = pdf.query("clean_air_laps_n >= 5 and clean_air_lap_time_median_s > 0")
    pdf = pdf.assign(log_pace=np.log(pdf["clean_air_lap_time_median_s"]))
    return pdf.assign(
        log_pace=pdf["log_pace"] - pdf.groupby(RACE)["log_pace"].transform("mean")
    )


def solve_dense_effects(paces_pdf: pd.DataFrame) -> list[tuple]:
    driver_dummies, team_dummies = (
        pd.get_dummies(paces_pdf.groupby(key).ngroup(), dtype=float)
        for key in (CAREER, [*SEASON, "team"])
    )
    design = np.hstack([driver_dummies, team_dummies])
    coefs = fit_ridge(
        design, paces_pdf["log_pace"].to_numpy(), np.ones(design.shape[1])
    )
    driver_effects, team_effects = np.split(coefs, [driver_dummies.shape[1]])
    paces_pdf = paces_pdf.assign(
        driver_factor=np.exp(driver_dummies @ driver_effects),
        team_factor=np.exp(team_dummies @ team_effects),
    )
    aggregations = {"round": "size", "driver_factor": "max", "team_factor": "max"}
    effects_pdf = paces_pdf.groupby([*DRIVER_SEASON, "team"]).agg(aggregations)
    return list(effects_pdf.reset_index().itertuples(index=False))


def test_driver_team_effects(spark, data_dir):
    assert_same_rows(
        models.driver_team_effects(spark, data_dir).collect(),
        solve_dense_effects(compute_centered_log_paces(data_dir)),
    )


def test_estimate_effects_with_oversized_series(spark, odd_dir, group_limit):
    paces_pdf = compute_centered_log_paces(odd_dir)
    with group_limit(5):
        actual = estimate_effects(
            spark.createDataFrame(paces_pdf[[*ENTRY, "team", "log_pace"]])
        ).collect()
    assert_same_rows(actual, solve_dense_effects(paces_pdf), tolerance=1e-7)


def test_minimise_raises_on_non_finite_gradient(spark):
    initial_df = spark.range(1).selectExpr("id AS series_id", "0D AS value")
    with pytest.raises(ArithmeticError):
        minimise(
            initial_df,
            initial_df,
            lambda _, params_df: params_df.selectExpr(
                "series_id", "double('NaN') gradient", "1D curvature"
            ),
            1e-9,
        )


def find_connected_components(entries: list[tuple]) -> list[tuple]:
    adjacency = {(series_id, driver): set() for series_id, *_, driver in entries}
    line_ups = defaultdict(set)
    for series_id, year, round_number, team, driver in entries:
        if team is not None:
            line_ups[series_id, year, round_number, team].add((series_id, driver))
    for src, dst in (
        edge for line_up in line_ups.values() for edge in permutations(line_up, 2)
    ):
        adjacency[src].add(dst)
    rows_by_driver = {}
    for root in sorted(adjacency):
        if root not in rows_by_driver:
            hops, queue = {root: 0}, [root]
            for driver in queue:
                queue += adjacency[driver] - set(hops)
                hops = dict.fromkeys(adjacency[driver], hops[driver] + 1) | hops
            rows_by_driver |= {
                driver: (*driver, len(adjacency[driver]), root[1], len(hops), n)
                for driver, n in hops.items()
            }
    return list(rows_by_driver.values())


def test_teammate_networks(spark, data_dir):
    query = "SELECT series_id, year, round, team, driver FROM timing_laps WHERE driver IS NOT NULL"
    entries = run_sql(data_dir, query)[1]
    assert_same_rows(
        models.teammate_networks(spark, data_dir).collect(),
        find_connected_components(entries),
    )


@pytest.mark.parametrize("limit", [5, 1000])
def test_teammate_networks_with_long_chain(spark, group_limit, limit):
    chain = ["b", "É", "C", "a", "A", "Z", "B"]
    laps = [
        make_lap(driver, round=round_number)
        for round_number in range(6)
        for driver in chain[round_number : round_number + 2]
    ]
    laps += [
        make_lap("X", team=None),
        make_lap("Y", team=None),
        make_lap("A", series_id=2),
    ]
    laps += [
        make_lap(driver, team=team)
        for team in ("ZPQRS", "PQT", "QT")
        for driver in team
    ]
    entries = [tuple(row[name] for name in (*RACE, "team", "driver")) for row in laps]
    with group_limit(limit):
        actual = find_teammate_networks(
            build_line_up_members(
                create_dataframe(spark, "timing_laps", [*laps, make_lap(None)])
            )
        ).collect()
    assert_same_rows(actual, find_connected_components(entries))


def compute_bootstrap_cdf(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact CDF of the bootstrap median as (sorted values, cumulative probabilities)."""
    n = len(times)
    half = len(times) // 2
    times = np.sort(times)

    def binomial_tail(min_draws: int, rank: int) -> float:
        return (
            sum(
                comb(n, k) * rank**k * (n - rank) ** (n - k)
                for k in range(min_draws, n + 1)
            )
            / n**n
        )

    probabilities = np.diag(
        np.diff([binomial_tail(half + 1, rank) for rank in range(n + 1)])
    )
    if n % 2 == 0:
        for low, high in combinations(range(n), 2):
            num_outcomes = ((low + 1) ** half - low**half) * (
                (n - high) ** half - (n - high - 1) ** half
            )
            probabilities[low, high] = comb(n, half) * num_outcomes / n**n
            probabilities[high, high] -= probabilities[low, high]
    medians = np.add.outer(times, times).ravel() / 2
    order = np.argsort(medians)
    return medians[order], np.cumsum(probabilities.ravel()[order])


def assert_within_percentiles(
    value: float, cdf: tuple[np.ndarray, np.ndarray], low: float, high: float
) -> None:
    lower_bound, upper_bound = cdf[0][np.searchsorted(cdf[1], [low, high])]
    assert lower_bound - 1e-9 <= value <= upper_bound + 1e-9


def test_clean_median_bootstrap_approximates_exact_distribution(spark, data_dir):
    clean_air_pdf = run_sql_definition(data_dir, "annotated_laps").query(
        "is_clean_air and lap_time_s > 0"
    )
    samples = {
        key: times.to_numpy()
        for key, times in clean_air_pdf.groupby(ENTRY)["lap_time_s"]
        if len(times) >= 5
    }
    intervals = models.clean_median_bootstrap(spark, data_dir).collect()
    assert len(intervals) == len(samples) > 0
    for row in intervals:
        times = samples[row[:4]]
        assert (
            times.min()
            <= row.low_s
            <= row.pace_s
            == np.median(times)
            <= row.high_s
            <= times.max()
        )
        assert_within_percentiles(row.low_s, compute_bootstrap_cdf(times), 0.005, 0.06)
        assert_within_percentiles(row.high_s, compute_bootstrap_cdf(times), 0.94, 0.995)


def test_bootstrap_low_rank_handles_skewed_samples_of_varying_size(spark):
    for size, rank in (
        spark.range(5, 70).select("id", bootstrap_low_rank(F.col("id"))).collect()
    ):
        indices = np.arange(size)
        for times in (indices * 1.0, 3.0**indices, -(3.0 ** indices[::-1])):
            assert_within_percentiles(
                np.interp(rank, indices, times),
                compute_bootstrap_cdf(times),
                0.005,
                0.06,
            )
