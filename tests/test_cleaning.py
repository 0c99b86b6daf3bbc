"""Tests for gap calculation, lap filtering, stint trimming, outlier removal and clean-air features."""

import random

import pytest

from stintwise import CleanAirOptions, plans
from stintwise.keys import RACE
from stintwise.operators.gaps import with_gap_ahead
from stintwise.operators.timing_feed import TimingFeed
from tests.builders import make_laps, export, feed, make_lap, write_tables
from tests.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql_definition,
)
from tests.odd_tables import generate_edge_case_tables

UNTRIMMED_OPTIONS = CleanAirOptions(drop_first_lap_in_stint=False)


def kept(spark, laps, column, exports=(), options=UNTRIMMED_OPTIONS) -> list:
    return sorted(
        row[column] for row in feed(spark, laps, exports).kept_laps(options).collect()
    )


def test_features_for_two_car_race(spark):
    leader = make_laps("AAA", [95, 90, 90.25, 90.5, 90.75, 91, 91.25, 99])
    follower = make_laps(
        "BBB", [96, 90.5, 90.75, 91, 91.25, 91.5, 91.75, 97], position=2
    )
    follower[-1]["pit_in_time_ms"] = 739_000

    assert sorted(map(tuple, feed(spark, leader + follower).features().collect())) == [
        (1, 2021, 1, "AAA", "Alder", 6, 6, 90.625, 90.625, 90.3125, 90.5, 2.0),
        (1, 2021, 1, "BBB", "Alder", 6, 4, 91.125, 91.375, 91.1875, None, 2.0),
    ]


def test_gap_follows_position_order_and_null_gap_is_clean_air(spark):
    cases = [
        (1, 100_000, None, True),
        (2, 102_000, 2.0, False),
        (4, 105_000, 3.0, True),
        (5, None, None, True),
        (6, 110_000, None, True),
        (7, 109_000, -1.0, False),
        (None, 120_000, 11.0, True),
    ]
    laps = [
        make_lap(position=position, time_ms=time_ms)
        for position, time_ms, *_ in reversed(cases)
    ]
    gaps_df = feed(spark, laps).over_all_laps(with_gap_ahead)
    assert_same_rows(
        gaps_df.select("position", "time_ms", "gap_ahead_s", "is_clean_air").collect(),
        cases,
    )


def test_ahead_driver_requires_position_column_but_not_time_column(spark):
    laps_without_time = [make_lap("AAA"), make_lap("BBB", position=2)]
    laps_without_position = [
        make_lap(driver, round=2, position=None, time_ms=100_000)
        for driver in ("AAA", "BBB")
    ]
    timing_feed = feed(
        spark,
        laps_without_time + laps_without_position,
        [export("time_ms"), export("position", round=2)],
    )
    followers_df = timing_feed.over_all_laps(with_gap_ahead).where("driver = 'BBB'")
    expected = [(1, "AAA", None), (2, None, None)]
    assert_same_rows(
        followers_df.select("round", "ahead_driver", "gap_ahead_s").collect(), expected
    )


def test_gap_uses_floating_point_subtraction(spark):
    laps = [
        make_lap(position=1, time_ms=126_002),
        make_lap(position=2, time_ms=128_002),
    ]
    follower = (
        feed(spark, laps).over_all_laps(with_gap_ahead).where("position = 2").first()
    )
    assert follower.gap_ahead_s == 128.002 - 126.002 > 2
    assert follower.is_clean_air


def test_filtered_out_lap_still_counts_as_car_ahead(spark):
    laps = [
        make_lap("AAA", time_ms=100_000, pit_in_time_ms=99_000),
        make_lap("BBB", position=2, time_ms=101_000),
    ]
    assert kept(spark, laps, "is_clean_air") == [False]


def test_only_timed_accurate_green_flag_non_pit_laps_are_valid(spark):
    invalid_overrides = [
        {"time_s": None},
        {"is_accurate": False},
        {"is_accurate": None},
        {"pit_in_time_ms": 0},
    ]
    invalid_overrides += [
        {"pit_out_time_ms": 0},
        *({"track_status": status} for status in ("4", "12", "1.0", " 1", "", None)),
    ]
    assert kept(
        spark,
        [make_lap("GOOD"), *(make_lap(**overrides) for overrides in invalid_overrides)],
        "driver",
    ) == ["GOOD"]


@pytest.mark.parametrize(
    ("first", "last", "left"),
    [
        (False, False, [11, 12, 13, 14]),
        (True, False, [12, 13, 14]),
        (False, True, [11, 12, 13]),
        (True, True, [12, 13]),
    ],
)
def test_trimming_counts_valid_laps_only(spark, first, last, left):
    laps = make_laps("AAA", [90] * 5, first_lap=10)
    laps[0]["pit_out_time_ms"] = 0
    assert (
        kept(spark, laps, "lap_number", options=CleanAirOptions(2.0, first, last))
        == left
    )


def test_removes_outliers_per_stint(spark):
    outliers_by_stint = {
        (90, 91, 92, 93, 120): [120],
        (60, 90, 91, 92, 93): [60],
        (90, 91, 92, 93, 98.67): [],
        (90, 91, 92, 93, 98.68): [98.68],
        (90, 90, 90, 200): [],
        (90, 200): [],
    }
    laps = [
        row
        for stint, times in enumerate(outliers_by_stint)
        for row in make_laps("AAA", times, stint=stint)
    ]
    expected = [
        time
        for times, outliers in outliers_by_stint.items()
        for time in times
        if time not in outliers
    ]
    assert kept(spark, laps, "lap_time_s") == sorted(expected)


def test_race_without_stint_column_is_one_untrimmed_group(spark):
    times_s = {"A": 90, "B": 91, "C": 92, None: 93, "E": 120}
    laps = [
        make_lap(driver, 1, time_s, stint=None) for driver, time_s in times_s.items()
    ]
    options = CleanAirOptions(drop_last_lap_in_stint=True)
    assert kept(spark, laps, "lap_time_s", [export("stint")], options) == [
        90,
        91,
        92,
        93,
    ]


def test_missing_column_passes_validation_but_null_value_fails(spark):
    laps = [
        make_lap(round=round_number, is_accurate=None, track_status=None)
        for round_number in (1, 2, 3)
    ]
    exports = [export("is_accurate", "track_status"), export("is_accurate", round=2)]
    assert kept(spark, laps, "round", exports) == [1]


@pytest.mark.parametrize("missing", ["driver", "stint", "lap_number"])
def test_valid_lap_with_null_stint_key_fails_only_its_race(spark, missing):
    null_key_lap = make_lap(round=1, **{missing: None})
    laps = [
        make_lap(round=1),
        null_key_lap,
        make_lap(round=2),
        make_lap(round=2, is_accurate=False, **{missing: None}),
    ]
    assert kept(spark, laps, "round") == [2]
    assert_same_rows(
        feed(spark, laps).faults().collect(),
        [(1, 2021, 1, 1, null_key_lap["row_id"]), (1, 2021, 2, 0, None)],
    )


def test_features_include_driver_without_clean_laps(spark):
    laps = make_laps("AAA", [90] * 3) + make_laps(
        "BBB", [90] * 3, start_s=1, position=2, team=None
    )
    row = feed(spark, laps).features().where("driver = 'BBB'").first()
    assert row[4:] == (None, 2, 0, 90.0, None, None, None, 2.0)


def test_recovered_races_match_manually_repaired_races(spark, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    data_dir = write_tables(tmp_path / "delivered", **tables)
    failed_races = set(
        run_sql_definition(data_dir, "laps_with_gaps")
        .query("is_valid and lacks_key")[RACE]
        .itertuples(index=False)
    )
    stints_by_row_id = (
        run_sql_definition(data_dir, "recover_stints")
        .set_index("row_id")["derived_stint"]
        .to_dict()
    )
    repaired_laps = [
        row
        | (
            {"stint": stints_by_row_id[row["row_id"]]}
            if row["row_id"] in stints_by_row_id
            else {"lap_time_ms": None}
        )
        for row in tables["timing_laps"]
        if tuple(row[name] for name in RACE) in failed_races
    ]
    repaired_dir = write_tables(
        tmp_path / "repaired",
        timing_laps=repaired_laps,
        lap_exports=tables["lap_exports"],
    )
    assert_matches_sql_definition(
        plans.salvage_failed_races(spark, data_dir), repaired_dir, "clean_air_features"
    )


def test_features_are_independent_of_row_order_partitioning_and_other_races(spark):
    tables = generate_edge_case_tables(seed=11)
    laps = tables["timing_laps"]
    exports = tables["lap_exports"]
    expected = feed(spark, laps, exports).features().where("round = 2").collect()

    subset_laps = [row for row in laps if row["round"] == 2]
    random.Random(0).shuffle(subset_laps)
    subset_feed = feed(spark, subset_laps, exports)
    assert_same_rows(
        TimingFeed(subset_feed.laps.repartition(13), subset_feed.exports)
        .features()
        .collect(),
        expected,
        tolerance=0,
    )


def test_features_satisfy_order_statistic_invariants(spark, small_dir):
    for row in plans.clean_air_features(spark, small_dir).collect():
        clean_lap_count, median = row.clean_air_laps_n, row.clean_air_lap_time_median_s
        p25, best5 = row.clean_air_lap_time_p25_s, row.clean_air_best5_median_s
        assert 0 <= clean_lap_count <= row.valid_laps_n
        assert (median is None) == (p25 is None) == (clean_lap_count == 0)
        assert (best5 is None) == (clean_lap_count < 5)
        assert all(metric <= median for metric in (p25, best5) if metric is not None)
        assert {5: median, 9: p25}.get(clean_lap_count, best5) == best5
        assert clean_lap_count < row.valid_laps_n or median == row.lap_time_median_s


def test_raising_gap_threshold_never_adds_clean_laps(spark, tiny_dir):
    sweep_pdf = (
        plans.clean_gap_sweep(spark, tiny_dir).toPandas().sort_values("clean_gap_s")
    )
    for _, group in sweep_pdf.groupby(
        ["series_id", "year", "round", "driver", "team"], dropna=False
    ):
        assert group["clean_air_laps_n"].is_monotonic_decreasing
        assert group["valid_laps_n"].nunique() == 1
