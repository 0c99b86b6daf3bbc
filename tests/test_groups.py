"""Tests for data skew handling: oversized groups are split across tasks without changing the results."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.cli import JOBS
from stintwise.functions.order_statistics import median, median_of_smallest, quantile
from stintwise.operators.groups import (
    GroupOps,
    SkewedGroupOps,
    order_statistics,
    split_by_size,
)
from stintwise.operators.sequences import with_rank, with_trailing_means
from stintwise.workspace import checkpoint
from tests.builders import make_laps, make_lap, write_tables
from tests.compare import assert_matches_sql_definition, assert_same_rows

KEYS, ORDER = ["key"], ["id"]


@pytest.fixture(scope="module")
def by_key() -> dict:
    """Map each key to its (id, value) rows, ordered by id. Includes a hot key, a null key and null values."""
    rng = random.Random(3)
    rows_by_key = defaultdict(list, {"empty": [(-1, None)]})
    for row_id in range(600):
        value = rng.choice([None, 1.0, rng.random(), rng.random()])
        rows_by_key[rng.choice(["hot"] * 6 + [None, f"small {row_id % 25}"])].append(
            (row_id, value)
        )
    return rows_by_key


@pytest.fixture(scope="module")
def rows(spark, by_key):
    records = [(key, *row) for key, group in by_key.items() for row in group]
    return checkpoint(
        spark.createDataFrame(records, "key string, id int, value double")
    )


@pytest.fixture(params=[GroupOps, SkewedGroupOps])
def groups(request, group_limit):
    with group_limit(50):
        yield request.param()


def get_sorted_values(group) -> list[float]:
    return sorted(value for _, value in group if value is not None)


def test_previous_returns_lagged_value(rows, by_key, groups):
    expected = [
        (row_id, previous_value)
        for group in by_key.values()
        for (row_id, _), previous_value in zip(
            group, [None, *(value for _, value in group)]
        )
    ]
    result_df = groups.previous(rows, KEYS, ORDER, before=F.col("value"))
    assert_same_rows(result_df.select("id", "before").collect(), expected)


def test_running_sum_and_max(rows, by_key, groups):
    def null_safe_max(*values):
        return max((value for value in values if value is not None), default=None)

    expected = []
    for group in by_key.values():
        ids, values = zip(*group)
        expected += zip(ids, accumulate(ids), accumulate(values, null_safe_max))
    result_df = groups.running_max(
        groups.running_sum(rows, KEYS, ORDER, sum=F.col("id")),
        KEYS,
        ORDER,
        max=F.col("value"),
    )
    assert_same_rows(result_df.select("id", "sum", "max").collect(), expected)


def test_summarise(rows, by_key, groups):
    def compute_summary(values):
        quartiles = (
            [float(value) for value in np.percentile(values, [25, 50])]
            if values
            else [None, None]
        )
        return len(values), *quartiles, values[2] if len(values) >= 5 else None

    aggregations = {
        "p25": quantile("value", 0.25),
        "p50": median("value"),
        "best": median_of_smallest("value", 5),
    }
    result_df = groups.summarise(rows, KEYS, n=F.count("value"), **aggregations)
    assert_same_rows(
        result_df.collect(),
        [
            (key, *compute_summary(get_sorted_values(group)))
            for key, group in by_key.items()
        ],
    )


def test_with_rank_assigns_same_rank_to_ties(rows, by_key, groups):
    expected = [
        (row_id, 1 + get_sorted_values(group).index(value))
        for group in by_key.values()
        for row_id, value in group
        if value
    ]
    result_df = with_rank(
        rows.dropna(subset="value"), groups, KEYS, F.col("value"), "id", "rank"
    )
    assert_same_rows(result_df.select("id", "rank").collect(), expected)


def test_trailing_means_span_block_boundaries(rows, by_key, groups):
    def mean(ids):
        return sum(ids) / len(ids) if ids else None

    id_lists = [[row_id for row_id, _ in group] for group in by_key.values()]
    expected = [
        (ids[n], n, mean(ids[:n]), mean(ids[:n][-5:]))
        for ids in id_lists
        for n in range(len(ids))
    ]
    result_df = with_trailing_means(
        rows, groups, KEYS, ORDER, "id", recent=5, block_rows=7
    )
    assert_same_rows(
        result_df.select("id", "earlier_n", "earlier_mean", "recent_mean").collect(),
        expected,
    )


def test_order_statistics_with_regular_and_oversized_groups(rows, by_key, group_limit):
    samples = {key: get_sorted_values(group) for key, group in by_key.items()}
    with group_limit(50):
        actual = order_statistics(rows, KEYS, middle=median("value")).collect()
    expected = [
        (key, len(values), float(np.median(values)))
        for key, values in samples.items()
        if values
    ]
    assert_same_rows(actual, expected)


def test_split_by_size_isolates_only_oversized_groups(rows, group_limit):
    assert split_by_size(rows, KEYS)[1] is None
    with group_limit(50):
        regular_df, oversized_df = split_by_size(rows, KEYS)
        assert {row.key for row in oversized_df.collect()} == {"hot", None}
        assert regular_df.count() + oversized_df.count() == rows.count()


def test_hot_key_is_distributed_across_partitions(rows, by_key, group_limit):
    with group_limit(50):
        hot_key_df = (
            SkewedGroupOps().numbered(rows, KEYS, ORDER, "place").where("key = 'hot'")
        )
        partition_counts = (
            hot_key_df.groupBy(F.spark_partition_id())
            .agg(F.count("place").alias("rows_n"))
            .collect()
        )
    assert max(row.rows_n for row in partition_counts) < 0.6 * len(by_key["hot"])


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        ("clean_air_features", 120),
        ("pace_only_features", 4000),
        ("on_track_gap", 120),
        ("on_track_passes", 120),
        ("recover_stints", 120),
        ("pit_stop_losses", 120),
        ("neutralised_periods", 2),
        ("driver_form", 4),
    ],
)
def test_jobs_match_sql_definitions_with_oversized_races(
    spark, odd_dir, group_limit, job, limit
):
    with group_limit(limit):
        assert_matches_sql_definition(JOBS[job](spark, odd_dir), odd_dir, job)


def test_jobs_handle_skew_from_heavily_duplicated_lap(spark, tmp_path, group_limit):
    times_s = [90 + i % 40 / 100 for i in range(300)] + [91.0] * 20 + [200] * 100
    duplicates = [
        make_lap("AAA", 5, time_s, time_ms=450_000 + n % 7 * 500, position=2)
        for n, time_s in enumerate(times_s)
    ]
    data_dir = write_tables(
        tmp_path,
        timing_laps=make_laps("BBB", [90] * 9)
        + duplicates
        + make_laps("AAA", [90] * 9, round=2),
    )

    baseline = JOBS["repeated_outlier_filter"](spark, data_dir).collect()
    assert any(stint.extra_passes_n for stint in baseline)
    with group_limit(100):
        assert_matches_sql_definition(
            JOBS["clean_air_features"](spark, data_dir), data_dir, "clean_air_features"
        )
        assert_same_rows(
            JOBS["repeated_outlier_filter"](spark, data_dir).collect(), baseline
        )


def test_on_track_passes_handles_race_too_large_for_pairwise_comparison(
    spark, tmp_path
):
    num_cars = 50_000
    laps = [make_lap(f"car {n}", 1, position=n + 1) for n in range(num_cars)]
    laps += [make_lap(f"car {n}", 2, position=n or num_cars) for n in range(num_cars)]
    passes_df = JOBS["on_track_passes"](spark, write_tables(tmp_path, timing_laps=laps))
    assert_same_rows(
        passes_df.groupBy("passed_driver").count().collect(), [("car 0", num_cars - 1)]
    )
