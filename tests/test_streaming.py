"""Streaming results match batch results despite out-of-order arrival, restarts and reprocessed micro-batches."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stintwise.cli import JOBS, LIVE_JOBS
from stintwise.session import override_settings
from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.sources.tables import read_table, table_path
from stintwise.streaming import stream_feed_delay
from stintwise.streaming.arrivals import start_batch_query
from stintwise.streaming.features import (
    follow_clean_air_features,
    follow_pace_only_features,
)
from stintwise.streaming.feed_health import stream_delivery_bursts
from stintwise.streaming.ingest import stream_current_laps, follow_lap_corrections
from stintwise.streaming.live_timing import stream_standings
from stintwise.streaming.runtime import MAX_BATCH_BYTES_SETTING, StreamTarget, read_feed
from tests.builders import (
    NOON,
    make_correction,
    make_laps,
    create_dataframe,
    make_lap,
    build_page,
    write_rows,
)
from tests.compare import assert_matches_sql_definition
from tests.odd_tables import generate_edge_case_tables
from tests.test_sql_definitions import STREAM_DEFINITIONS

DEFINITIONS = {
    "clean-air-features": "clean_air_features",
    "pace-only-features": "pace_only_features_with_errors",
    "current-laps": "current_laps",
    "lap-corrections": "merge_lap_corrections",
    "standings": "live_standings",
    "gaps": "live_gaps",
    "rolling-pace": "rolling_pace",
    "feed-delay": "feed_delay",
    "delivery-bursts": "delivery_bursts",
}


class FileStreamHarness:
    """Writes input files to a streaming source directory and restarts the job after each one."""

    def __init__(self, spark, folder: Path, table: str, start_job, *static_dfs):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.follow = start_job
        self.fixed_tables = static_dfs
        self.output = folder / "output"
        self.deliveries = 0

    def deliver(self, rows):
        self.deliveries += 1
        write_rows(
            self.folder / "inbox" / f"{self.deliveries}.parquet", self.table, rows
        )
        stream_df = read_feed(
            self.spark, str(self.folder / "inbox"), self.table, files_per_batch=1
        )
        return self.follow(
            stream_df, StreamTarget(str(self.output)), *self.fixed_tables
        ).finish()

    def forget_that_the_first_batch_ended(self):
        """Delete batch 0's checkpoint commit to simulate a crash between its writes and its commit."""
        for commit_file in [
            *self.output.glob("progress/*/commits/0"),
            *self.output.glob("progress/*/commits/.0.crc"),
        ]:
            commit_file.unlink()


@pytest.mark.parametrize("job", LIVE_JOBS)
def test_out_of_order_input_matches_sql_after_crash_recovery(
    spark, tmp_path, odd_dir, job
):
    start_job, table, *static_tables = LIVE_JOBS[job]
    rows = pq.read_table(table_path(odd_dir, table)).to_pylist()
    random.Random(5).shuffle(rows)
    harness = FileStreamHarness(
        spark,
        tmp_path,
        table,
        start_job,
        *(read_table(spark, odd_dir, name) for name in static_tables),
    )

    with override_settings(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        harness.deliver(rows[::2])
        harness.forget_that_the_first_batch_ended()
        assert_matches_sql_definition(
            harness.deliver(rows[1::2]), odd_dir, DEFINITIONS[job]
        )


def test_late_invalid_lap_retracts_only_its_own_race(spark, tmp_path):
    harness = FileStreamHarness(
        spark,
        tmp_path,
        "timing_laps",
        follow_clean_air_features,
        create_dataframe(spark, "lap_exports", []),
    )
    assert (
        harness.deliver(
            make_laps("AAA", [90, 91]) + make_laps("AAA", [90, 91], round=2)
        ).count()
        == 2
    )
    assert [row["round"] for row in harness.deliver([make_lap(None)]).collect()] == [2]


def test_stale_upsert_does_not_restore_deleted_lap(spark, tmp_path):
    archive_df = create_dataframe(spark, "timing_laps", make_laps("AAA", [90, 91]))
    harness = FileStreamHarness(
        spark, tmp_path, "lap_corrections", follow_lap_corrections, archive_df
    )
    harness.deliver([make_correction("delete")])
    merged_df = harness.deliver(
        [
            make_correction("upsert", issued_at=NOON - timedelta(days=9)),
            make_correction("review"),
        ]
    )

    assert [row.lap_number for row in merged_df.collect()] == [2]
    assert (
        spark.read.parquet(str(harness.output / "quarantined_live_corrections"))
        .first()
        .fault
        == "unknown_change_kind"
    )


def test_late_row_merges_two_bursts_at_exact_session_gap(spark, tmp_path):
    def make_received_laps(*offsets_s: float) -> list[dict]:
        return [
            make_lap(received_at=NOON + timedelta(seconds=seconds))
            for seconds in offsets_s
        ]

    harness = FileStreamHarness(spark, tmp_path, "timing_laps", stream_delivery_bursts)
    assert harness.deliver(make_received_laps(0, 360, 540.000001)).count() == 3
    assert sorted(
        row.rows_n for row in harness.deliver(make_received_laps(180)).collect()
    ) == [1, 3]


def test_delivered_and_quarantined_counts_sum_to_input_count(spark, tmp_path):
    laps = generate_edge_case_tables(seed=2)["timing_laps"]
    harness = FileStreamHarness(spark, tmp_path, "timing_laps", stream_current_laps)
    delivered_count = sum(row.deliveries_n for row in harness.deliver(laps).collect())
    assert (
        0
        < len(laps) - delivered_count
        == spark.read.parquet(str(harness.output / "quarantined_laps")).count()
    )


def test_bad_page_is_quarantined_with_its_reason(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "lap_pages", follow_pace_only_features)
    null_body_page = build_page(None)
    assert [row.error for row in harness.deliver([null_body_page]).collect()] == [
        "bad_page"
    ]
    quarantined_df = spark.read.parquet(str(harness.output / "quarantined_pages"))
    assert quarantined_df.select("page_id", "fault").collect() == [
        (null_body_page["page_id"], "no_body")
    ]


@pytest.mark.parametrize("job", STREAM_DEFINITIONS)
def test_replay_picks_up_appended_files(spark, tmp_path, odd_dir, output_dir, job):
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
    random.Random(3).shuffle(rows)

    with override_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for part in range(3):
            write_rows(
                tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
            )
            result_df = JOBS[job](spark, str(tmp_path), output_dir)
            assert_matches_sql_definition(
                result_df, str(tmp_path), STREAM_DEFINITIONS[job]
            )


def test_replay_splits_single_file_into_batches_based_on_size_limit(spark, tmp_path):
    write_rows(
        tmp_path / "timing_laps.parquet",
        "timing_laps",
        [make_lap(lap_end_at=NOON) for _ in range(6)],
    )

    def run_and_count_batches(output_path: Path) -> int:
        assert (
            stream_feed_delay(spark, str(tmp_path), str(output_path)).first().rows_n
            == 6
        )
        return len(list(output_path.glob("progress/*/commits/[0-9]")))

    assert (
        run_and_count_batches(tmp_path / "roomy")
        == run_and_count_batches(tmp_path / "roomy")
        == 3
    )
    with override_settings(
        spark, {MAX_BATCH_BYTES_SETTING: "1000", "spark.sql.shuffle.partitions": "1"}
    ):
        assert run_and_count_batches(tmp_path / "tight") == 6


def test_write_amplification_and_file_count_stay_bounded_over_thirty_batches(
    spark, tmp_path, output_dir
):
    for batch_index in range(30):
        batch_laps = [
            make_lap("AAA", batch_index, round=round_number)
            for round_number in range(10)
        ]
        write_rows(
            tmp_path / "inbox" / f"{batch_index}.parquet", "timing_laps", batch_laps
        )
    stream_df = read_feed(
        spark, str(tmp_path / "inbox"), "timing_laps", files_per_batch=1
    )
    history_dfs = []
    rows_per_file = {}

    def record_batch(batch) -> None:
        history_dfs.append(batch.history)
        rows_per_file.update(
            {
                file: pq.read_metadata(file).num_rows
                for file in Path(output_dir).rglob("*.parquet")
            }
        )

    start_batch_query(
        stream_df.select("series_id", "year", "round"),
        StreamTarget(output_dir),
        "laps",
        record_batch,
    ).awaitTermination()
    assert history_dfs[29].count() == 300 and sum(rows_per_file.values()) <= 4 * 300
    assert max(len(history_df.inputFiles()) for history_df in history_dfs) <= 7
    assert len(list(Path(output_dir, "arrivals", "laps").iterdir())) <= 12


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path, output_dir):
    write_rows(
        tmp_path / "inbox" / "1.parquet", "timing_laps", make_laps("AAA", [90, 91])
    )
    stream_df = read_feed(
        spark, str(tmp_path / "inbox"), "timing_laps", files_per_batch=1
    )
    standings_job = stream_standings(
        stream_df, StreamTarget(output_dir, interval="100 milliseconds")
    )
    try:
        standings_job.queries[0].processAllAvailable()
        assert (
            standings_job.queries[0].isActive
            and standings_job.read().first().last_lap == 2
        )
    finally:
        standings_job.stop()
