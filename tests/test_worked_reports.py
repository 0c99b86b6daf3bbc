"""Test the reports on small synthetic datasets against hand-calculated results."""

import json

import pytest

from stintwise import plans, reports
from stintwise.options import TIMING_FEED
from stintwise.reports.stability import STATISTICS
from tests.builders import (
    NOON,
    SEASON_2021,
    make_correction,
    make_laps,
    make_lap,
    write_tables,
)
from tests.compare import assert_same_rows, assert_season_rows

TEAMS = {"AAA": "Alder", "BBB": "Alder", "CCC": " Cedar"}


def build_spaced_laps(*paces_s: float, **race_fields) -> list[dict]:
    """Build six constant-pace laps (five valid) for each driver in `TEAMS`, with drivers starting a minute apart."""
    cars = enumerate(zip(TEAMS.items(), paces_s), start=1)
    return [
        row
        for position, ((driver, team), pace_s) in cars
        for row in make_laps(
            driver,
            [pace_s] * 6,
            start_s=60 * position,
            position=position,
            team=team,
            **race_fields,
        )
    ]


@pytest.fixture(scope="module")
def standings_dir(tmp_path_factory) -> str:
    laps = (
        build_spaced_laps(100, 100, 98)
        + build_spaced_laps(99, 100, 102, round=3)
        + build_spaced_laps(100, 101, 100, year=2022)
    )
    return write_tables(tmp_path_factory.mktemp("standings"), timing_laps=laps)


@pytest.fixture(scope="module")
def traffic_dir(tmp_path_factory) -> str:
    """AAA leads. BBB is in traffic through lap 4 and then drops back. CCC is close behind BBB on laps 1 and 2 only."""
    gaps_ms = [1000, 499, 500, 2000, 2001, 5000, 9000]
    times_s = [92, 91, 92, 93, 90, 90.5, 91]
    laps = [
        make_lap("AAA", lap_number, 89, time_ms=100_000 * lap_number)
        for lap_number in range(1, 8)
    ]
    for lap_number, (gap_ms, time_s) in enumerate(zip(gaps_ms, times_s), start=1):
        laps.append(
            make_lap(
                "BBB",
                lap_number,
                time_s,
                time_ms=100_000 * lap_number + gap_ms,
                position=2,
                team="Birch",
            )
        )
    laps += [
        make_lap(
            "CCC",
            lap_number,
            95,
            time_ms=100_000 * lap_number + 2000,
            position=3,
            team=None,
        )
        for lap_number in (1, 2)
    ]
    laps += make_laps("AAA", [80, 81], round=2)
    races = [
        {"round": "1", "Circuit": {"circuitId": circuit}}
        for circuit in ("ring", "oval")
    ]
    body = json.dumps({"MRData": {"RaceTable": {"Races": races}}})
    race_lists = [{**SEASON_2021, "list_id": 1, "fetched_at": NOON, "body": body}]
    return write_tables(
        tmp_path_factory.mktemp("traffic"), timing_laps=laps, race_lists=race_lists
    )


@pytest.fixture(scope="module")
def stints_dir(tmp_path_factory) -> str:
    """AAA slows by 0.1 seconds per lap, pits after lap 7 under the safety car, and pits again without rejoining."""
    laps = [
        make_lap(
            "AAA",
            lap_number,
            90 + lap_number / 10,
            tyre_life=lap_number,
            compound=" soft",
        )
        for lap_number in range(1, 7)
    ]
    laps += [
        make_lap(
            "AAA", 7, 100, pit_in_time_ms=640_000, compound="SOFT", track_status="14"
        ),
        make_lap("AAA", 8, 110, pit_out_time_ms=662_500, compound="HARD", stint=2),
        make_lap("AAA", 10, None, pit_in_time_ms=900_000, stint=None, track_status="6"),
        make_lap("BBB", 7, track_status="4", compound="WET"),
        make_lap("BBB", 8, track_status="5", compound="HARD", pit_out_time_ms=1),
    ]
    return write_tables(tmp_path_factory.mktemp("stints"), timing_laps=laps)


def test_race_pace_ranking(spark, standings_dir):
    assert_season_rows(
        reports.race_pace_ranking(spark, standings_dir).where(
            "year = 2021 AND round = 1"
        ),
        [
            (1, "AAA", 100.0, 2, 2.0, 1, 1),
            (1, "BBB", 100.0, 2, 2.0, 2, 0),
            (1, "CCC", 98.0, 1, 0.0, 3, -2),
        ],
    )


def test_season_driver_pace(spark, standings_dir):
    assert_season_rows(
        reports.season_driver_pace(spark, standings_dir).where("year = 2021"),
        [
            ("AAA", 2, 10, 0.995, 0.99, 1),
            ("BBB", 2, 10, 1.0, 1.0, 2),
            ("CCC", 2, 10, 1.0, 0.98, 2),
        ],
    )


def test_teammate_head_to_head(spark, standings_dir):
    assert_same_rows(
        reports.teammate_head_to_head(spark, standings_dir).collect(),
        [
            (1, 2021, "Alder", "AAA", "BBB", 2, 1, 0, -0.5),
            (1, 2022, "Alder", "AAA", "BBB", 1, 1, 0, -1.0),
        ],
    )


def test_team_pace_trend(spark, standings_dir):
    alder_pace = (100 / 98 + 1) / 2
    cedar_pace = (1 + 102 / 99.5) / 2
    assert_same_rows(
        reports.team_pace_trend(spark, standings_dir).drop("series_id").collect(),
        [
            (2021, "alder", 2, alder_pace, None),
            (2021, "cedar", 2, cedar_pace, None),
            (2022, "alder", 1, 1.005, alder_pace),
            (2022, "cedar", 1, 1.0, cedar_pace),
        ],
    )


def test_pace_statistic_stability(spark, standings_dir):
    # Correlate round 1 ranks (2.5, 2.5, 1) with round 3 ranks (1, 2, 3). 2022 has only one race, so it has no pairs.
    expected = [
        (1, TIMING_FEED, statistic, 1, -(0.75**0.5))
        for statistic in STATISTICS[TIMING_FEED]
    ]
    assert_same_rows(
        reports.pace_statistic_stability(spark, standings_dir).collect(), expected
    )


def test_traffic_cost(spark, traffic_dir):
    assert_season_rows(
        reports.traffic_cost(spark, traffic_dir), [("BBB", 1, 3, 3, 1.5)]
    )


def test_pace_loss_by_gap(spark, traffic_dir):
    assert_season_rows(
        reports.pace_loss_by_gap(spark, traffic_dir),
        [
            (0, 1, 0.5, 0.5, 0.5),
            (500, 1, 1.5, 1.5, 1.5),
            (2000, 2, 0.25, 1.0, 1.75),
            (5000, 2, 0.125, 0.25, 0.375),
        ],
    )


def test_traffic_spells(spark, traffic_dir):
    assert_season_rows(
        reports.traffic_spells(spark, traffic_dir),
        [(1, "BBB", 1, 4, "AAA", 4, 0.499, 2.0)],
    )


def test_traffic_trains(spark, traffic_dir):
    expected = [
        (1, lap_number, "AAA", 1, 3, ["AAA", "BBB", "CCC"], 2000)
        for lap_number in (1, 2)
    ]
    assert_season_rows(reports.traffic_trains(spark, traffic_dir), expected)


def test_frequent_battles(spark, traffic_dir):
    expected = [("BBB", "AAA", 4, 6), ("CCC", "BBB", 2, 6)]
    assert_season_rows(reports.approx_frequent_battles(spark, traffic_dir), expected)


def test_fastest_clean_laps(spark, traffic_dir):
    expected = [("oval", rank, 1, "AAA", rank + 1, 89.0) for rank in range(1, 6)]
    assert_season_rows(
        reports.fastest_clean_laps(spark, traffic_dir).drop("row_id"), expected
    )


def test_circuit_traffic_profile(spark, traffic_dir):
    expected = [("oval", 1, 13, 4 / 13, 2.0), (None, 1, 1, 0.0, None)]
    assert_same_rows(
        reports.circuit_traffic_profile(spark, traffic_dir).collect(), expected
    )


def test_recover_stints(spark, stints_dir):
    assert_season_rows(
        reports.recover_stints(spark, stints_dir)
        .where("lap_number > 6")
        .drop("row_id", "round"),
        [
            ("AAA", 7, 1, 1, True),
            ("AAA", 8, 2, 2, True),
            ("AAA", 10, None, 2, None),
            ("BBB", 7, 1, 1, True),
            ("BBB", 8, 1, 2, False),
        ],
    )


def test_stint_summary(spark, stints_dir):
    assert_season_rows(
        reports.stint_summary(spark, stints_dir),
        [
            (1, "AAA", 1, 1, 7, 7, "SOFT", 6, 90.35, 0.15),
            (1, "AAA", 2, 8, 8, 1, "HARD", 0, None, None),
            (1, "BBB", 1, 7, 8, 2, "HARD", 0, None, None),
        ],
    )


def test_tyre_degradation(spark, stints_dir):
    assert_season_rows(
        reports.tyre_degradation(spark, stints_dir),
        [(1, "AAA", 1, "SOFT", 5, 0.1, 90.0)],
    )


def test_pit_stop_losses(spark, stints_dir):
    expected = [(1, "AAA", 7, 22_500, "SOFT", "HARD", 90.35, 29.3, False)]
    assert_season_rows(reports.pit_stop_losses(spark, stints_dir), expected)


def test_neutralised_periods(spark, stints_dir):
    expected = [(1, 7, 8, "red_flag", 2, 1), (1, 10, 10, "virtual", 1, 1)]
    assert_season_rows(reports.neutralised_periods(spark, stints_dir), expected)


def test_on_track_gap_counts_lapped_car_as_traffic_for_leader(spark, tmp_path):
    laps = [
        *make_laps("AAA", [90, 91, 92]),
        make_lap("BBB", 1, 179, time_ms=179_000, position=2),
        make_lap("CCC"),
    ]
    data_dir = write_tables(tmp_path, timing_laps=laps)
    assert_season_rows(
        plans.on_track_gap(spark, data_dir).drop("row_id", "round"),
        [
            ("AAA", 1, None, None, None, True),
            ("BBB", 1, "AAA", 89_000, 0, True),
            ("AAA", 2, "BBB", 2000, -1, False),
            ("AAA", 3, "BBB", 94_000, -2, True),
        ],
    )
    expected = [(1, "AAA", "Alder", 2, 1, 91.5, 92.0, 92.0, None, 2.0)]
    assert_season_rows(plans.on_track_clean_air_features(spark, data_dir), expected)


def test_correction_impact(spark, tmp_path):
    laps = (
        make_laps("AAA", [90, 91])
        + make_laps("BBB", [90, 91])
        + make_laps("CCC", [90])
        + make_laps("DDD", [90, 90])
    )
    changes = [
        ("upsert", "AAA"),
        ("delete", "BBB"),
        ("upsert", "CCC"),
        ("upsert", "DDD"),
    ]
    corrections = [
        make_correction(operation, driver=driver, lap_number=2)
        for operation, driver in changes
    ]
    assert_season_rows(
        plans.correction_impact(
            spark, write_tables(tmp_path, timing_laps=laps, lap_corrections=corrections)
        ),
        [
            (1, "AAA", "Alder", "changed", 1, 1, 1, 1, 91.0, 90.0),
            (1, "BBB", "Alder", "removed", 1, None, 1, None, 91.0, None),
            (1, "CCC", "Alder", "added", None, 1, None, 1, None, 90.0),
        ],
    )
