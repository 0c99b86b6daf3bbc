"""Streaming jobs deduplicate redelivered rows and remove retracted rows from quarantine."""

import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from stintwise.cli import LIVE_JOBS, build_parser
from stintwise.sources.tables import read_table, table_path
from stintwise.streaming.feed_health import follow_feed_delay
from stintwise.streaming.runtime import LiveTable, StreamTarget, read_feed
from tests.builders import (
    NOON,
    RACE_1,
    make_correction,
    create_dataframe,
    make_lap,
    build_page,
    make_page_body,
    build_timed_laps,
)
from tests.compare import assert_matches_sql_definition
from tests.test_retractions import write_delivery
from tests.test_streaming import DEFINITIONS, FileStreamHarness

pytestmark = pytest.mark.usefixtures("two_partitions")

# For each job with a quarantine: a factory for a valid row, and the overrides that make it invalid.
CORRUPT_RECORD_CASES = {
    "pace-only-features": (
        lambda: build_page(make_page_body(build_timed_laps(alder=["1:30"]))),
        {"body": "{"},
    ),
    "current-laps": (make_lap, {"driver": None}),
    "lap-corrections": (lambda: make_correction("upsert"), {"change_kind": "review"}),
}


@pytest.mark.parametrize("job", LIVE_JOBS)
def test_deduplicates_within_batch_and_after_crash(spark, tmp_path, odd_dir, job):
    start_stream, table, *static_tables = LIVE_JOBS[job]
    rows = pq.read_table(table_path(odd_dir, table)).to_pylist()
    harness = FileStreamHarness(
        spark,
        tmp_path,
        table,
        start_stream,
        *(read_table(spark, odd_dir, name) for name in static_tables)
    )
    harness.deliver(rows[::2] + rows[::6])
    harness.forget_that_the_first_batch_ended()
    assert_matches_sql_definition(
        harness.deliver(rows + rows[::3]), odd_dir, DEFINITIONS[job]
    )


def test_dedup_state_expires_without_dropping_late_rows(spark, tmp_path, output_dir):
    def deliver_and_count(row: dict) -> int:
        write_delivery(tmp_path / "inbox", "timing_laps", [row])
        time.sleep(0.01)
        laps_df = read_feed(
            spark, str(tmp_path / "inbox"), "timing_laps", files_per_batch=1
        )
        daily_delay_df = follow_feed_delay(
            laps_df, StreamTarget(output_dir, repeats_within="1 millisecond")
        ).finish()
        return sum(day.rows_n for day in daily_delay_df.collect())

    timestamps = (NOON - timedelta(days=400 * i) for i in range(3))
    laps_newest_first = [make_lap(lap_end_at=ts, received_at=ts) for ts in timestamps]
    assert [
        deliver_and_count(row) for row in [*laps_newest_first, laps_newest_first[0]]
    ] == [1, 2, 3, 4]


@pytest.mark.parametrize("job", CORRUPT_RECORD_CASES)
def test_quarantine_drops_duplicate_and_superseded_rows(
    spark, tmp_path, output_dir, job
):
    (start_stream, table, *static_tables), (make_valid_row, invalid_fields) = (
        LIVE_JOBS[job],
        CORRUPT_RECORD_CASES[job],
    )

    def run_stream() -> LiveTable:
        stream_df = read_feed(spark, str(tmp_path / "inbox"), table, files_per_batch=9)
        live_table = start_stream(
            stream_df,
            StreamTarget(output_dir),
            *(create_dataframe(spark, name, []) for name in static_tables)
        )
        live_table.finish()
        return live_table

    def deliver_and_read_quarantine(*deliveries: tuple[list[dict], int]) -> list[tuple]:
        for rows, version in deliveries:
            write_delivery(tmp_path / "inbox", table, rows, version)
        return sorted(run_stream().quarantined().select("round", "version").collect())

    invalid_rows = [
        make_valid_row() | invalid_fields | {"round": round_number}
        for round_number in (1, 2, 3, 4)
    ]
    assert deliver_and_read_quarantine((invalid_rows * 2, 1)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    tombstone = RACE_1
    corrected_row = make_valid_row() | {"round": 2}
    still_invalid_row = invalid_rows[2]
    assert deliver_and_read_quarantine(
        ([tombstone, corrected_row, still_invalid_row], 2), (invalid_rows, 1)
    ) == [(3, 2), (4, 1)]


def test_cli_parses_dedup_window():
    def parse_dedup_window(*extra_args: str) -> str | None:
        command = [
            "follow",
            "gaps",
            "inbox",
            "--data",
            "data",
            "--output",
            "out",
            *extra_args,
        ]
        return build_parser().parse_args(command).repeats_within

    assert parse_dedup_window() == "7 days"
    assert [
        parse_dedup_window("--repeats-within", value) for value in ("2 hours", "never")
    ] == ["2 hours", None]
