"""Test the season, cleaning and streaming jobs on small synthetic datasets against hand-calculated results."""

from datetime import timedelta

import pytest

from stintwise import SeasonOptions, plans, reports, streaming
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED
from tests.builders import (
    NOON,
    RACE_1,
    make_laps,
    build_event,
    make_lap,
    build_page,
    make_page_body,
    build_timed_laps,
    write_tables,
)
from tests.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    assert_season_rows,
)

NULL_KEY_LAPS = [make_lap(None, round=2), make_lap(stint=None, round=2)]
BAD_PAGES = [build_page("{", round=2), build_page(None, round=2)]


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory) -> str:
    """In round 1, BBB runs 1.7 seconds behind AAA. Round 2 fails on both feeds, and round 4 has timing laps only."""
    laps = make_laps("AAA", [90, 91, 92]) + make_laps(
        "BBB", [90, 91, 92], start_s=1.7, position=2
    )
    return write_tables(
        tmp_path_factory.mktemp("season"),
        fresh_schedules=[build_event(1), build_event(2), build_event(4, "Birch Cup")],
        timing_laps=laps + NULL_KEY_LAPS + make_laps("AAA", [90, 91], round=4),
        lap_pages=[
            build_page(
                make_page_body(build_timed_laps(alder=["1:30", "1:31", "1:32"]))
            ),
            *BAD_PAGES,
        ],
    )


def test_season_features_selected(spark, season_dir):
    columns = [
        "round",
        "driver",
        "clean_air_laps_n",
        "clean_air_lap_time_p25_s",
        "clean_gap_s",
        "error",
    ]
    assert_same_rows(
        plans.season_features_selected(spark, season_dir).select(*columns).collect(),
        [
            (1, "AAA", 2, 91.25, 1.5, None),
            (1, "BBB", 2, 91.25, 1.5, None),
            (2, None, None, None, None, "bad_key"),
        ],
    )


def test_write_season_features(spark, season_dir):
    summary_df = plans.write_season_features(
        spark, season_dir, options=SeasonOptions(2021, 2022)
    ).drop("header")
    rows_2021 = [
        (TIMING_FEED, 2021, 4, 1, 3, 2, 5),
        (PACE_ONLY_FEED, 2021, 3, 2, 3, 2, 3),
    ]
    assert_same_rows(
        summary_df.collect(),
        [*rows_2021, *((dataset, 2022, 0, 0, 0, 0, 0) for dataset, *_ in rows_2021)],
    )


def test_race_error_rows(spark, season_dir):
    assert_season_rows(
        plans.race_error_rows(spark, season_dir),
        [
            (2, "Alder Cup", TIMING_FEED, "bad_key", 2, NULL_KEY_LAPS[0]["row_id"]),
            (2, "Alder Cup", PACE_ONLY_FEED, "bad_page", 2, BAD_PAGES[0]["page_id"]),
            (4, "Birch Cup", PACE_ONLY_FEED, "no_input", 0, None),
        ],
    )


def test_lap_exclusion_funnel_counts_each_lap_under_its_first_reason(spark, tmp_path):
    invalid_fields = {
        "time_s": None,
        "is_accurate": None,
        "pit_in_time_ms": 1,
        "track_status": "12",
    }
    excluded_laps = [
        make_lap("CCC", 20, **dict(list(invalid_fields.items())[start:]))
        for start in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3)
    ]
    racing_laps = make_laps("AAA", [99, 90, 90.1, 90.2, 90.3, 120]) + make_laps(
        "BBB", [99, 90, 90.1], start_s=1, position=2
    )
    data_dir = write_tables(
        tmp_path, timing_laps=excluded_laps + racing_laps + NULL_KEY_LAPS
    )
    expected = [(1, 19, 1, 2, 3, 4, 0, 2, 1, 2, 4), (2, 2, 0, 0, 0, 0, 2, 0, 0, 0, 0)]
    assert_season_rows(plans.lap_exclusion_funnel(spark, data_dir), expected)


def test_stint_trim_variants(spark, tmp_path):
    laps = make_laps("AAA", [93, 90, 91, 92]) + make_laps("BBB", [80, 82])
    variants_df = plans.stint_trim_variants(
        spark, write_tables(tmp_path, timing_laps=laps)
    )
    assert_same_rows(
        variants_df.select(
            "driver", "drop_first", "drop_last", "valid_laps_n", "lap_time_median_s"
        ).collect(),
        [
            ("AAA", False, False, 4, 91.5),
            ("AAA", True, False, 3, 91.0),
            ("AAA", False, True, 3, 91.0),
            ("AAA", True, True, 2, 90.5),
            ("BBB", False, False, 2, 81.0),
            ("BBB", True, False, 1, 82.0),
            ("BBB", False, True, 1, 80.0),
        ],
    )


def test_text_lap_features(spark, tmp_path):
    times = ["1:30", "1:30", "0:01:31", " 1:32.5 ", "1:75", "59.1", None]
    laps = [
        {**RACE_1, "lap": "1", "driver_id": "alder", "position": "", "lap_time": time}
        for time in times
    ]
    data_dir = write_tables(
        tmp_path,
        text_laps=[*laps, laps[0] | {"round": 2}, laps[0] | {"round": 2, "lap": "1.0"}],
    )
    expected = [
        (1, "alder", 5, 91.0, 90.0, 91.0, None),
        (2, None, None, None, None, None, "bad_row"),
    ]
    assert_season_rows(plans.text_lap_features(spark, data_dir), expected)


def test_driver_form_looks_back_five_races_across_seasons(spark, tmp_path):
    races = [(2021, 9), *((2022, round_number) for round_number in (1, 2, 4, 5, 6, 8))]
    laps = []
    for (year, round_number), pace_s in zip(races, (94, 101, 102, 103, 104, 105, 99)):
        for driver, lap_time_s in (("AAA", pace_s), ("BBB", 100), ("CCC", 100)):
            laps += make_laps(driver, [lap_time_s] * 6, year=year, round=round_number)
    form_df = reports.driver_form(spark, write_tables(tmp_path, timing_laps=laps))
    assert_season_rows(
        form_df.where("driver = 'AAA' AND round IN (9, 2, 8)").drop("driver"),
        [
            (9, 0.94, 0, None, None),
            (2, 1.02, 2, 0.975, 0.975),
            (8, 0.99, 6, 1.03, 1.015),
        ],
    )


def test_live_gaps(spark, tmp_path):
    def make_lap_event(
        driver: str, position: int, time_ms: int, offset_s: float = 0
    ) -> dict:
        return make_lap(
            driver,
            position=position,
            time_ms=time_ms,
            lap_end_at=NOON + timedelta(seconds=offset_s),
        )

    cars = [
        ("AAA", 1, 1000),
        ("BBB", 2, 3000),
        ("CCC", 2, 3001),
        ("DDD", 3, 2500, 600),
        ("EEE", 4, 9000, 1200.001),
    ]
    data_dir = write_tables(
        tmp_path,
        timing_laps=[
            *(make_lap_event(*car) for car in cars),
            make_lap_event("GGG", 6, 9500, 1200),
        ],
    )
    gaps_df = streaming.stream_live_gaps(spark, data_dir).select(
        "driver", "ahead_driver", "gap_ms", "is_clean_air"
    )
    gaps_to_leader = [("BBB", "AAA", 2000, False), ("CCC", "AAA", 2001, True)]
    assert_same_rows(
        gaps_df.collect(),
        [*gaps_to_leader, ("DDD", "BBB", -500, False), ("DDD", "CCC", -501, False)],
    )


def test_rolling_pace(spark, tmp_path):
    def make_timestamp(minutes: int):
        return NOON + timedelta(minutes=minutes)

    laps = [
        make_lap(time_s=90, lap_end_at=make_timestamp(0)),
        make_lap(time_s=93, lap_end_at=make_timestamp(5)),
        make_lap(time_s=50),
    ]
    data_dir = write_tables(
        tmp_path,
        timing_laps=[
            *laps,
            make_lap(time_s=60, lap_end_at=make_timestamp(1), track_status="4"),
        ],
    )
    expected = [
        (1, make_timestamp(-5), 1, 90.0, 90.0),
        (1, make_timestamp(0), 2, 91.5, 90.0),
        (1, make_timestamp(5), 1, 93.0, 93.0),
    ]
    assert_season_rows(streaming.stream_rolling_pace(spark, data_dir), expected)


def build_pit_stop_laps(
    driver: str,
    start_s: float,
    in_lap: int,
    post_stop_pace_s: float = 90,
    laps_n: int = 12,
) -> list[dict]:
    """Build 90-second laps through `in_lap`, a 110-second out-lap, and the remaining laps at `post_stop_pace_s`."""
    laps = make_laps(
        driver,
        [90] * in_lap + [110] + [post_stop_pace_s] * (laps_n - in_lap - 1),
        start_s=start_s,
    )
    laps[in_lap - 1]["pit_in_time_ms"], laps[in_lap]["pit_out_time_ms"] = 1, 2
    return laps


def test_undercut_outcomes(spark, tmp_path):
    overtaken_laps = build_pit_stop_laps("BEA", 9, 5)
    defended_laps = build_pit_stop_laps("HEL", 8, 4)
    untimed_laps = build_pit_stop_laps("UNT", 8, 8)
    defended_laps[3]["track_status"], untimed_laps[8]["time_ms"] = "4", None
    non_rival_laps = (
        build_pit_stop_laps("FAR", 7.999, 4)
        + build_pit_stop_laps("LAT", 9.9, 9)
        + build_pit_stop_laps("TIE", 10, 8)
    )
    data_dir = write_tables(
        tmp_path,
        timing_laps=build_pit_stop_laps("AAA", 10, 3, 88)
        + overtaken_laps
        + defended_laps
        + untimed_laps
        + non_rival_laps,
    )
    assert_season_rows(
        reports.undercut_outcomes(spark, data_dir).drop("round"),
        [
            ("AAA", 3, "BEA", 5, 1000, -3000, True, True),
            ("AAA", 3, "HEL", 4, 2000, 0, False, False),
            ("AAA", 3, "UNT", 8, 2000, None, None, True),
            ("BEA", 5, "UNT", 8, 1000, None, None, True),
            ("TIE", 8, "LAT", 9, 100, 100, False, True),
        ],
    )


def test_undercut_outcomes_match_sql_for_oversized_races(spark, tiny_dir, group_limit):
    with group_limit(200):
        assert_matches_sql_definition(
            reports.undercut_outcomes(spark, tiny_dir), tiny_dir, "undercut_outcomes"
        )
