"""End-to-end tests for the season run: error rows, exports, resuming interrupted runs, and publishing."""

import csv
from pathlib import Path

import pytest

from stintwise import SeasonOptions, plans
from stintwise.operators.calendar import MissingScheduleError
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED, parse_rounds
from stintwise.plans.rebuild import rebuild_from_exports
from stintwise.plans.season import SeasonRun, results_table
from stintwise.sinks.csv_export import season_folder
from stintwise.sinks.segments import MANIFEST_FILE
from stintwise.sql_definitions import sql_definition
from tests.builders import (
    make_correction,
    make_laps,
    build_event,
    make_lap,
    build_page,
    make_page_body,
    build_saved_file,
    build_timed_laps,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql

SPECIAL_CHARS_NAME = ' Two\r\nlines\n, a lone\rreturn, "quoted" \\ 杯 '
SINGLE_YEAR_OPTIONS = SeasonOptions(2021, 2021)


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory) -> str:
    """Write the season's input tables and return their directory.

    Round 1 succeeds on both feeds, 2 fails on both, 3 has no input, 4 has no valid laps, and 5 is unscheduled.
    """
    saved_csv = "year,round,dataset,Driver,error\n" + "".join(
        f"2021,{n},{TIMING_FEED},OLD,\n" for n in (2, 4, 5)
    )
    return write_tables(
        tmp_path_factory.mktemp("season"),
        fresh_schedules=[
            build_event(1, SPECIAL_CHARS_NAME),
            build_event(2, "a\rb"),
            build_event(3),
            build_event(4),
            build_event(1, year=2022),
        ],
        saved_schedules=[build_event(5), build_event(1, year=2019)],
        timing_laps=[
            *make_laps("BBB", [90, 91, 92]),
            *make_laps("AAA", [90, 91, 92]),
            make_lap(None, round=2),
            make_lap(round=4),
            *make_laps("AAA", [90, 91], round=5),
            *make_laps("AAA", [90, 91], year=2022),
        ],
        # The truncated page is synthetic test data.
        lap_pages=[
            build_page(make_page_body(build_timed_laps(alder=["1:30"]))),
            build_page('{"MRData', round=2),
            build_page(make_page_body(build_timed_laps(alder=["none"])), round=4),
        ],
        lap_corrections=[
            make_correction("delete", round=4),
            make_correction("review"),
            make_correction("upsert", driver=None),
        ],
        feature_files=[
            build_saved_file(
                TIMING_FEED, saved_csv + f"2021,1,{TIMING_FEED},,timed out\n"
            )
        ],
    )


def read_csv_records(folder: str) -> list[dict]:
    """Read an export's part files with the standard library CSV reader, checking each header."""
    records = []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames[:6] == [
                "series_id",
                "year",
                "event",
                "round",
                "dataset",
                "Driver",
            ]
            records += reader
    assert any(Path(folder).glob("part-*.csv"))
    return records


def test_exports_are_sorted_and_rerun_replaces_only_selected_races(
    spark, season_dir, output_dir
):
    plans.season_features(spark, season_dir, output_dir)

    comparison = read_csv_records(f"{output_dir}/comparison")
    assert [
        (row["year"], row["dataset"], row["round"], row["Driver"], row["error"])
        for row in comparison
    ] == [
        ("2021", TIMING_FEED, "1", "AAA", ""),
        ("2021", TIMING_FEED, "1", "BBB", ""),
        ("2021", TIMING_FEED, "2", "", "bad_key"),
        ("2021", TIMING_FEED, "3", "", "no_input"),
        ("2021", PACE_ONLY_FEED, "1", "alder", ""),
        ("2021", PACE_ONLY_FEED, "2", "", "bad_page"),
        ("2021", PACE_ONLY_FEED, "3", "", "no_input"),
        ("2022", TIMING_FEED, "1", "AAA", ""),
        ("2022", PACE_ONLY_FEED, "1", "", "no_input"),
    ]
    assert [row["event"] for row in comparison[1:3]] == [SPECIAL_CHARS_NAME, "a\rb"]
    assert read_csv_records(season_folder(output_dir, PACE_ONLY_FEED, 2025)) == []

    export_dirs = [
        season_folder(output_dir, dataset, year)
        for dataset in SINGLE_YEAR_OPTIONS.datasets
        for year in (2021, 2022)
    ]
    exports_before = list(map(read_csv_records, export_dirs))
    plans.season_features(
        spark,
        season_dir,
        output_dir,
        SeasonOptions(2021, 2021, (2,), skip_pace_only=True),
    )
    assert list(map(read_csv_records, export_dirs)) == exports_before
    assert [row["error"] for row in read_csv_records(f"{output_dir}/comparison")] == [
        "bad_key"
    ]

    rebuild_from_exports(spark, output_dir)
    assert read_csv_records(f"{output_dir}/comparison") == comparison


def test_rebuild_without_exports_writes_header(spark, output_dir):
    rebuild_from_exports(spark, output_dir)
    assert read_csv_records(f"{output_dir}/comparison") == []


def test_run_without_races_still_writes_headers(spark, tmp_path, output_dir):
    assert plans.season_features(
        spark, write_tables(tmp_path), output_dir, SINGLE_YEAR_OPTIONS
    ).isEmpty()
    assert (
        read_csv_records(f"{output_dir}/comparison")
        == read_csv_records(season_folder(output_dir, TIMING_FEED, 2021))
        == []
    )


def test_empty_year_range_produces_empty_comparison(spark, season_dir, output_dir):
    assert plans.season_features(
        spark, season_dir, output_dir, SeasonOptions(2022, 2021)
    ).isEmpty()
    assert read_csv_records(f"{output_dir}/comparison") == []


def test_skipped_feed_is_not_read(spark, season_dir):
    results_df = SeasonRun(
        spark, season_dir, SeasonOptions(skip_pace_only=True)
    ).results()
    assert {Path(path).name for path in results_df.inputFiles()} == {
        "timing_laps.parquet",
        "lap_exports.parquet",
    }


def test_resume_computes_only_missing_results(spark, season_dir, output_dir):
    table = results_table(spark, output_dir)
    run = SeasonRun(spark, season_dir)
    SeasonRun(spark, season_dir, races_per_save=4).save(table, resume=True, max_saves=2)
    # Delete the second save's manifest to simulate a crash just before its commit.
    max(Path(table.path).glob(f"*/{MANIFEST_FILE}")).unlink()
    run.save(table, resume=True)

    attempts = {(row.dataset, row.year, row.attempt) for row in table.read().collect()}
    second_attempts = {
        (TIMING_FEED, 2022, 2),
        (PACE_ONLY_FEED, 2021, 2),
        (PACE_ONLY_FEED, 2022, 2),
    }
    assert attempts == {(TIMING_FEED, 2021, 1), *second_attempts}
    assert table.read().count() == 9

    paths_before = sorted(Path(table.path).iterdir())
    run.save(table, resume=True)
    assert sorted(Path(table.path).iterdir()) == paths_before


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir):
    rows = plans.resume_season_run(spark, odd_dir).collect()
    assert {row.attempt for row in rows} == {1, 2}
    assert_same_rows(
        [row[:-1] for row in rows],
        run_sql(odd_dir, sql_definition("season_features"))[1],
    )


def test_publish_removes_stale_rows_and_is_idempotent(spark, season_dir, output_dir):
    first_run_rows = plans.publish_races(spark, season_dir, output_dir).collect()
    assert [
        (row["round"], row.driver) for row in first_run_rows if row.origin == "saved"
    ] == [(5, "OLD")]
    assert not [row for row in first_run_rows if row["round"] == 4]
    assert_same_rows(
        plans.publish_races(spark, season_dir, output_dir).collect(), first_run_rows
    )


def test_retry_saves_recovered_races(spark, season_dir, output_dir):
    options = SeasonOptions(2021, 2021, skip_pace_only=True)

    def run_retry() -> list:
        report_df = plans.retry_failed_races(spark, season_dir, output_dir, options)
        return report_df.select("round", "reason", "outcome").collect()

    assert_same_rows(
        run_retry(), [(1, "failed", "recovered"), (3, "missing", "no_input")]
    )
    assert_same_rows(run_retry(), [(3, "failed", "no_input")])


@pytest.mark.parametrize(
    "job",
    [
        plans.conform_timing_laps,
        plans.refresh_saved_schedules,
        plans.merge_lap_corrections,
        plans.recompute_corrected_races,
    ],
)
def test_job_is_idempotent(spark, season_dir, output_dir, job):
    first_run_rows = job(spark, season_dir, output_dir).collect()
    assert_same_rows(job(spark, season_dir, output_dir).collect(), first_run_rows)


def test_invalid_input_is_quarantined_with_reason(spark, season_dir, output_dir):
    plans.flatten_lap_pages(spark, season_dir, output_dir)
    plans.merge_lap_corrections(spark, season_dir, output_dir)

    def read_quarantine_reasons(table: str) -> list[str]:
        return sorted(
            row.fault for row in spark.read.parquet(f"{output_dir}/{table}").collect()
        )

    assert read_quarantine_reasons("page_laps/quarantined=1") == ["not_json"]
    assert read_quarantine_reasons("quarantined_corrections") == [
        "no_driver",
        "unknown_change_kind",
    ]


def test_typed_and_quarantined_text_laps_sum_to_input_count(spark, odd_dir, output_dir):
    typed_df = plans.conform_text_laps(spark, odd_dir, output_dir)
    quarantined_df = spark.read.parquet(
        f"{output_dir}/typed_text_laps/quarantined=1"
    ).dropna(subset=["fault", "as_written"])
    assert [(typed_df.count() + quarantined_df.count(),)] == run_sql(
        odd_dir, "SELECT count(*) FROM text_laps"
    )[1]


def test_rebuild_orders_by_series_folder_file_and_record(spark, tmp_path, output_dir):
    files = [
        build_saved_file(TIMING_FEED, "Driver\n6\n", series_id=2),
        build_saved_file(PACE_ONLY_FEED, "Driver\n5\n"),
        build_saved_file(TIMING_FEED, "Driver,round\n3,9\n4,1\n", "2022.csv"),
        build_saved_file(TIMING_FEED, "Driver\n1\n2\n", "2021.csv"),
    ]
    plans.rebuild_comparison(
        spark, write_tables(tmp_path, feature_files=files), output_dir
    )
    assert (
        "".join(row["Driver"] for row in read_csv_records(f"{output_dir}/comparison"))
        == "123456"
    )


def test_calendar_is_exported_in_order(spark, odd_dir, output_dir):
    files = sorted(plans.race_calendar(spark, odd_dir, output_dir).inputFiles())
    race_keys = [
        row[:3] for path in files for row in spark.read.parquet(path).collect()
    ]
    assert race_keys == sorted(race_keys)


def test_required_season_without_schedule_raises(spark, season_dir):
    plans.scan_schedule(spark, season_dir, required_seasons=[(1, 2021), (1, 2019)])
    with pytest.raises(MissingScheduleError, match="series 1 in 2023"):
        plans.race_calendar(spark, season_dir, required_seasons=[(1, 2021), (1, 2023)])


def test_rounds_option():
    assert parse_rounds("3, 1,,2,1 ") == (1, 2, 3)
    assert parse_rounds(" ") == ()
    with pytest.raises(ValueError, match="integers"):
        parse_rounds("1,2.0")
