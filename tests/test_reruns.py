"""Rerunning a job on changed input with the same output directory gives the same result as a fresh run."""

from dataclasses import replace
from pathlib import Path

import pytest

from stintwise import CleanAirOptions, SeasonOptions, plans, streaming
from stintwise.options import TIMING_FEED
from stintwise.plans.refresh import refresh_seasons
from stintwise.plans.season import SeasonRun, results_table
from stintwise.sinks.csv_export import season_folder
from tests.builders import (
    make_correction,
    make_laps,
    build_event,
    make_lap,
    write_tables,
)
from tests.compare import assert_matches_sql_definition, assert_same_rows
from tests.test_season_run import read_csv_records

TIMING_ONLY_OPTIONS = SeasonOptions(2021, 2021, skip_pace_only=True)


@pytest.fixture(scope="module")
def versions(tmp_path_factory) -> list[str]:
    """Write three successive versions of the input and return their directories.

    In the second, round 1 is unchanged, 2 is cancelled, 3 gets late laps, 4 is renamed and 5 is new.
    The third also retracts a correction.
    """
    laps_by_round = {
        round_number: make_laps("AAA", [90, 91, 92], round=round_number)
        for round_number in range(1, 6)
    }
    late_laps = [make_lap("AAA", 4, 93, round=3), make_lap("AAA", 2, 99, round=3)]
    corrections = [
        make_correction("delete", round=3, lap_number=2),
        make_correction("upsert", lap_number=3, lap_time_ms=95_000),
    ]
    initial_tables = {
        "fresh_schedules": [build_event(round_number) for round_number in (1, 2, 3, 4)],
        "timing_laps": laps_by_round[1]
        + laps_by_round[2]
        + laps_by_round[3]
        + laps_by_round[4],
        "lap_corrections": corrections,
    }
    updated_tables = initial_tables | {
        "fresh_schedules": [
            build_event(1),
            build_event(3),
            build_event(4, "Birch Cup"),
            build_event(5),
        ],
        "timing_laps": laps_by_round[1]
        + laps_by_round[3]
        + late_laps
        + laps_by_round[4]
        + laps_by_round[5],
    }
    snapshots = (
        initial_tables,
        updated_tables,
        updated_tables | {"lap_corrections": corrections[:1]},
    )
    return [
        write_tables(tmp_path_factory.mktemp("version"), **snapshot)
        for snapshot in snapshots
    ]


def test_season_run_drops_cancelled_race_from_all_outputs(spark, versions, output_dir):
    for data_dir in versions[:2]:
        result_df = plans.season_features(
            spark, data_dir, output_dir, SeasonOptions(2021, 2021)
        )
    assert_matches_sql_definition(result_df, versions[1], "season_features")
    assert_matches_sql_definition(
        results_table(spark, output_dir).read().drop("attempt"),
        versions[1],
        "season_features",
    )
    season_records = read_csv_records(season_folder(output_dir, TIMING_FEED, 2021))
    assert [row["round"] + ":" + row["valid_laps_n"] for row in season_records] == [
        "1:2",
        "3:4",
        "4:2",
        "5:2",
    ]


@pytest.mark.parametrize(
    "job, definition, runs",
    [
        (plans.merge_lap_corrections, "merge_lap_corrections", (0, 2)),
        (plans.recompute_corrected_races, "recompute_corrected_races", (0, 2)),
        (streaming.stream_lap_corrections, "merge_lap_corrections", (0, 1)),
    ],
)
def test_corrected_tables_reflect_input_changes(
    spark, versions, output_dir, job, definition, runs
):
    for version in runs:
        assert_matches_sql_definition(
            job(spark, versions[version], output_dir), versions[version], definition
        )


def test_refresh_recomputes_only_changed_races(spark, versions, output_dir):
    def run_refresh(data_dir: str) -> list:
        report_df = refresh_seasons(
            SeasonRun(spark, data_dir, TIMING_ONLY_OPTIONS), output_dir
        )
        return report_df.select(
            "round", "action", "old_valid_laps_n", "new_valid_laps_n"
        ).collect()

    assert {row.action for row in run_refresh(versions[0])} == {"added"}
    assert_same_rows(
        run_refresh(versions[1]),
        [
            (1, "kept", 2, 2),
            (2, "removed", 2, 0),
            (3, "refreshed", 2, 4),
            (4, "refreshed", 2, 2),
            (5, "added", 0, 2),
        ],
    )
    comparison = read_csv_records(f"{output_dir}/comparison")
    assert [row.action for row in run_refresh(versions[1])] == ["kept"] * 4
    assert read_csv_records(f"{output_dir}/comparison") == comparison
    attempts_df = results_table(spark, output_dir).read().select("round", "attempt")
    assert_same_rows(attempts_df.collect(), [(1, 1), (3, 2), (4, 2), (5, 2)])


def test_interleaved_full_resume_and_refresh_runs_match_fresh_run(
    spark, versions, output_dir
):
    runs = [
        ("refresh", 0, 2.0),
        ("plain", 0, 1.5),
        ("refresh", 0, 2.0),
        ("resume", 0, 1.5),
        ("resume", 1, 1.5),
    ]
    for mode, version, gap_s in [
        *runs,
        ("plain", 0, 2.0),
        ("resume", 1, 2.0),
        ("refresh", 1, 2.0),
    ]:
        run = SeasonRun(
            spark,
            versions[version],
            replace(TIMING_ONLY_OPTIONS, clean_air=CleanAirOptions(gap_s)),
        )
        if mode == "refresh":
            report_df = refresh_seasons(run, output_dir)
        else:
            plans.season_features(
                spark, run.data_dir, output_dir, run.options, resume=mode == "resume"
            )
        expected = sorted(run.results().collect(), key=lambda row: row["round"])
        assert_same_rows(
            results_table(spark, output_dir).read().drop("attempt").collect(), expected
        )
        exported = [
            (row["valid_laps_n"], row["clean_gap_s"])
            for row in read_csv_records(f"{output_dir}/comparison")
        ]
        assert exported == [(str(row.valid_laps_n), str(gap_s)) for row in expected]
    assert {row.action for row in report_df.collect()} == {"kept"}


def test_corrected_features_track_options_and_skip_redundant_writes(
    spark, versions, output_dir
):
    for gap_s in (2.0, 1.5, 1.5):
        segments_before = set(Path(output_dir).glob("*/segment=*"))
        features_df = plans.recompute_corrected_races(
            spark, versions[0], output_dir, CleanAirOptions(gap_s)
        )
        assert [row.clean_gap_s for row in features_df.collect()] == [gap_s] * 4
    assert set(Path(output_dir).glob("*/segment=*")) == segments_before


def test_single_year_is_saved_in_multiple_batches(spark, tmp_path, output_dir):
    rounds = range(1, 13)
    laps = [
        row
        for round_number in rounds
        for row in make_laps("AAA", [90, 91], round=round_number)
    ]
    data_dir = write_tables(
        tmp_path, fresh_schedules=map(build_event, rounds), timing_laps=laps
    )
    run = SeasonRun(spark, data_dir, TIMING_ONLY_OPTIONS, races_per_save=4)
    table = results_table(spark, output_dir)

    batches = run.save_in_parts(table, run.work)
    next(batches)
    assert 0 < table.read().count() < len(rounds)
    # Clear the source laps, so the remaining batches would find none if they rescanned the input.
    write_tables(Path(data_dir), fresh_schedules=map(build_event, rounds))
    assert len(list(batches)) == 2
    assert_same_rows(
        table.read().select("round", "valid_laps_n").collect(),
        [(round_number, 1) for round_number in rounds],
    )


def test_incremental_run_stores_and_recomputes_only_changed_races(
    spark, versions, output_dir
):
    options = SeasonOptions(2021, 2021)
    plans.stored_season_features(spark, versions[0], output_dir, options)
    report_df = plans.store_input_tables(
        spark, versions[1], f"{output_dir}/tables"
    ).drop("year")
    expected = [
        ("timing_laps", 14, 4, 2),
        ("lap_corrections", 2, 2, 0),
        ("fresh_schedules", 4, 1, 1),
    ]
    assert_same_rows(report_df.collect(), expected)

    result_df = plans.stored_season_features(spark, versions[1], output_dir, options)
    assert_matches_sql_definition(result_df, versions[1], "season_features")
    attempts_df = (
        results_table(spark, output_dir)
        .read()
        .where(f"dataset = '{TIMING_FEED}'")
        .select("round", "attempt")
    )
    assert_same_rows(attempts_df.collect(), [(1, 1), (3, 2), (4, 2), (5, 2)])
