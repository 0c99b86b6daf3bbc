"""A stream resumed after its input is replaced gives the same result as a fresh stream."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stintwise import CleanAirOptions, SeasonOptions, plans, streaming
from stintwise.cli import JOBS, main
from stintwise.keys import RACE
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED
from stintwise.plans.importing import create_missing_tables, import_laps, import_pages
from stintwise.plans.season import SeasonRun
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.sources.tables import table_path
from stintwise.streaming.features import follow_clean_air_features
from stintwise.streaming.live_timing import stream_standings
from stintwise.streaming.runtime import StreamTarget, read_feed
from stintwise.streaming.season import stream_season_results
from tests.builders import (
    NOON,
    RACE_1,
    get_arrow_schema,
    make_laps,
    build_event,
    export,
    create_dataframe,
    make_lap,
    build_page,
    make_page_body,
    build_timed_laps,
    write_rows,
    write_tables,
)
from tests.compare import assert_matches_sql_definition, assert_same_rows
from tests.test_importing import (
    SEASON_PARTITION,
    write_file,
    write_export,
    build_duration_array,
)
from tests.test_sql_definitions import STREAM_DEFINITIONS

pytestmark = pytest.mark.usefixtures("two_partitions")

UPDATES_BY_TABLE = {
    "timing_laps": {
        "lap_time_ms": 77_000,
        "time_ms": 5,
        "lap_end_at": NOON - timedelta(days=400),
    },
    "lap_pages": {"body": make_page_body(build_timed_laps(elm=["1:17"]))},
    "lap_corrections": {"change_kind": "review"},
}


def write_delivery(
    inbox_dir: Path, table: str, rows: list[dict], version: int | None = None
) -> None:
    inbox_dir.mkdir(exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, get_arrow_schema(table))
    version_column = pa.array([version] * len(rows), pa.int64())
    pq.write_table(
        arrow_table.append_column("version", version_column),
        inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("job", STREAM_DEFINITIONS)
def test_stream_handles_races_with_unchanged_updated_and_deleted_rows(
    spark, tmp_path, odd_dir, output_dir, job
):
    source_table_by_job = {
        "stream_pace_only_features": "lap_pages",
        "stream_lap_corrections": "lap_corrections",
    }
    table = source_table_by_job.get(job, "timing_laps")
    for other_table in TABLE_SCHEMAS.keys() - {table}:
        (tmp_path / f"{other_table}.parquet").symlink_to(
            table_path(odd_dir, other_table)
        )
    rows = pq.read_table(table_path(odd_dir, table)).to_pylist()
    write_rows(tmp_path / f"{table}.parquet", table, rows)
    first_run_rows = JOBS[job](spark, str(tmp_path), output_dir).collect()

    race_keys = sorted({tuple(row[name] for name in RACE) for row in rows})
    rng = random.Random(4)

    def make_replacement_rows(row: dict) -> list[dict]:
        unchanged = [row]
        updated = [row | UPDATES_BY_TABLE[table]]
        sampled = [row] * rng.randrange(2)
        return (unchanged, updated, sampled, [])[
            race_keys.index(tuple(row[name] for name in RACE)) % 4
        ]

    write_rows(
        tmp_path / f"{table}.parquet",
        table,
        [new_row for row in reversed(rows) for new_row in make_replacement_rows(row)],
    )
    result_df = JOBS[job](spark, str(tmp_path), output_dir)
    assert_matches_sql_definition(result_df, str(tmp_path), STREAM_DEFINITIONS[job])
    assert set(first_run_rows) - set(result_df.collect())
    redelivered_df = (
        spark.read.parquet(f"{output_dir}/deliveries/{table}")
        .where("version > 1")
        .select(*RACE)
    )
    assert set(map(tuple, redelivered_df.collect())).isdisjoint(race_keys[::4])


def test_streams_match_batch_jobs_after_reimport(spark, tmp_path, output_dir):
    data_dir = str(tmp_path / "data")
    valid_body = make_page_body(build_timed_laps(alder=["1:30"]))
    create_missing_tables(spark, data_dir)
    for body, expected_error in ((valid_body[:30], "bad_page"), (valid_body, None)):
        write_export(tmp_path / "laps", 1, build_duration_array(90, 91))
        write_file(tmp_path / "pages" / SEASON_PARTITION / "round=1/0.json", body)
        import_laps(spark, data_dir, str(tmp_path / "laps"))
        import_pages(spark, data_dir, str(tmp_path / "pages"))
        features = streaming.stream_clean_air_features(
            spark, data_dir, output_dir
        ).collect()
        assert (
            features == plans.clean_air_features(spark, data_dir).collect()
            and features[0].valid_laps_n == 1
        )
        assert [
            row.error
            for row in streaming.stream_pace_only_features(
                spark, data_dir, output_dir
            ).collect()
        ] == [expected_error]


def test_late_rows_from_superseded_version_are_ignored(spark, tmp_path, output_dir):
    def deliver_and_get_drivers(rows: list[dict], version: int | None) -> list[str]:
        write_delivery(tmp_path / "inbox", "timing_laps", rows, version)
        laps_df = read_feed(
            spark, str(tmp_path / "inbox"), "timing_laps", files_per_batch=1
        )
        return sorted(
            row.driver
            for row in stream_standings(laps_df, StreamTarget(output_dir))
            .finish()
            .collect()
        )

    assert deliver_and_get_drivers(
        [make_lap("AAA"), make_lap("ZZZ", round=2)], None
    ) == ["AAA", "ZZZ"]
    assert deliver_and_get_drivers([RACE_1], 3) == ["ZZZ"]
    assert deliver_and_get_drivers([make_lap("BBB")], 2) == ["ZZZ"]
    assert deliver_and_get_drivers([make_lap("CCC")], 3) == ["CCC", "ZZZ"]


def test_restart_with_new_options_or_export_metadata_recomputes_features(
    spark, tmp_path, output_dir
):
    def run_and_count_valid_laps(
        exports: list[dict], options: CleanAirOptions = CleanAirOptions()
    ) -> list[int]:
        laps_df = read_feed(
            spark, str(tmp_path / "inbox"), "timing_laps", files_per_batch=1
        )
        live_table = follow_clean_air_features(
            laps_df,
            StreamTarget(output_dir),
            create_dataframe(spark, "lap_exports", exports),
            options,
        )
        return [row.valid_laps_n for row in live_table.finish().collect()]

    write_delivery(
        tmp_path / "inbox",
        "timing_laps",
        make_laps("AAA", [90, 91, 92], is_accurate=None),
    )
    assert run_and_count_valid_laps([]) == []
    assert run_and_count_valid_laps([export("is_accurate")]) == [2]
    assert run_and_count_valid_laps(
        [export("is_accurate")], CleanAirOptions(drop_first_lap_in_stint=False)
    ) == [3]


class SeasonStreamHarness:
    """Test harness for restarting the streaming season job on lap and page input directories."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.laps = folder / "laps"
        self.pages = folder / "pages"
        self.output = folder / "output"
        self.data = write_tables(
            folder / "data",
            fresh_schedules=[build_event(1), build_event(2), build_event(1, year=2019)],
        )
        self.laps.mkdir()
        self.pages.mkdir()

    def catch_up(self, options: SeasonOptions = SeasonOptions()) -> list:
        laps_df = read_feed(
            self.spark, str(self.laps), "timing_laps", files_per_batch=2
        )
        pages_df = read_feed(
            self.spark, str(self.pages), "lap_pages", files_per_batch=2
        )
        run = SeasonRun(self.spark, self.data, options)
        return (
            stream_season_results(
                laps_df, pages_df, StreamTarget(str(self.output)), run
            )
            .finish()
            .collect()
        )

    def summary(self) -> dict[tuple, list[str]]:
        results_by_key = {}
        for row in self.catch_up():
            results_by_key.setdefault((row.dataset, row["round"]), []).append(
                row.error or f"{row.driver} {row.valid_laps_n}"
            )
        return {
            key: sorted(results)
            for key, results in results_by_key.items()
            if results != ["no_input"]
        }


def test_season_table_retracts_replaced_races_and_pages(spark, tmp_path):
    harness = SeasonStreamHarness(spark, tmp_path)
    valid_body = make_page_body(build_timed_laps(alder=["1:30"]))
    refetched_at = NOON + timedelta(hours=1)
    assert [row.error for row in harness.catch_up()] == ["no_input"] * 4

    first_laps = [
        *make_laps("AAA", [90, 91, 92]),
        *make_laps("BBB", [90, 91]),
        make_lap(None, round=2),
    ]
    first_pages = [build_page(valid_body), build_page("{", round=2)]
    write_delivery(harness.laps, "timing_laps", first_laps)
    write_delivery(harness.pages, "lap_pages", first_pages)
    assert harness.summary() == {
        (TIMING_FEED, 1): ["AAA 2", "BBB 1"],
        (TIMING_FEED, 2): ["bad_key"],
        (PACE_ONLY_FEED, 1): ["alder 1"],
        (PACE_ONLY_FEED, 2): ["bad_page"],
    }

    second_laps = [
        *make_laps("AAA", [90, 91]),
        *make_laps("CCC", [90, 91], round=2),
        make_lap("CCC", 2, 91, round=2),
    ]
    second_pages = [
        build_page(None, fetched_at=refetched_at),
        build_page(valid_body, round=2, fetched_at=refetched_at),
    ]
    write_delivery(harness.laps, "timing_laps", second_laps, 2)
    write_delivery(harness.pages, "lap_pages", second_pages * 2)
    expected = {
        (TIMING_FEED, 1): ["AAA 1"],
        (TIMING_FEED, 2): ["CCC 2"],
        (PACE_ONLY_FEED, 1): ["bad_page"],
        (PACE_ONLY_FEED, 2): ["alder 1"],
    }
    assert harness.summary() == expected

    # Simulate a crash between a batch's writes and its commit, then redeliver earlier input.
    for commit_file in harness.output.glob("progress/*/commits/*1*"):
        commit_file.unlink()
    write_delivery(harness.laps, "timing_laps", first_laps)
    write_delivery(harness.laps, "timing_laps", second_laps * 2, 2)
    write_delivery(harness.pages, "lap_pages", first_pages)
    assert harness.summary() == expected

    write_delivery(harness.laps, "timing_laps", [RACE_1], 3)
    assert harness.summary() == {
        key: results for key, results in expected.items() if key != (TIMING_FEED, 1)
    }


def test_season_table_reflects_options_of_latest_run(spark, tmp_path):
    harness = SeasonStreamHarness(spark, tmp_path)
    laps = [
        *make_laps("AAA", [90, 91]),
        *make_laps("BBB", [90, 91], start_s=1.7, position=2),
        *make_laps("OLD", [9, 9], year=2019),
    ]
    write_delivery(harness.laps, "timing_laps", laps)
    main(
        [
            "follow-season",
            str(harness.laps),
            str(harness.pages),
            "--data",
            harness.data,
            "--output",
            str(harness.output),
        ]
    )
    default_rows = (
        KeyedTable.stored_at(spark, str(harness.output / "season_results"))
        .read()
        .collect()
    )

    custom_options = SeasonOptions(
        2019, 2021, (1,), skip_pace_only=True, clean_air=CleanAirOptions(1.5)
    )
    features = [
        (row.year, row.driver, row.clean_air_laps_n, row.clean_gap_s)
        for row in harness.catch_up(custom_options)
    ]
    assert_same_rows(
        features, [(2019, "OLD", 1, 1.5), (2021, "AAA", 1, 1.5), (2021, "BBB", 1, 1.5)]
    )
    assert_same_rows(harness.catch_up(), default_rows)
    assert [row.clean_air_laps_n for row in default_rows if row.driver == "BBB"] == [0]
