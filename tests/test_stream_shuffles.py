"""Streams that store laps shuffle them once per micro-batch, with no extra shuffle on write or read."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from stintwise.cli import LIVE_JOBS
from stintwise.session import override_settings
from tests.builders import NOON, make_laps, create_dataframe
from tests.compare import get_shuffle_columns
from tests.test_retractions import SeasonStreamHarness, write_delivery
from tests.test_streaming import FileStreamHarness

# Output row count of each job for two cars with three laps each.
EXPECTED_ROW_COUNTS = {
    "gaps": 3,
    "current-laps": 6,
    "clean-air-features": 2,
}


def filter_lap_shuffles(shuffles: list[str]) -> list[str]:
    return [columns for columns in shuffles if re.search("time_ms|gap_ms", columns)]


@pytest.fixture
def shuffles(spark, monkeypatch, two_partitions) -> Iterator[list[str]]:
    """Record the shuffles in each Parquet write, with auto-broadcast disabled to mimic a large input."""
    recorded_shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        recorded_shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield recorded_shuffles


def test_season_stream_shuffles_laps_once_per_batch(spark, tmp_path, shuffles):
    harness = SeasonStreamHarness(spark, tmp_path)
    write_delivery(harness.laps, "timing_laps", make_laps("AAA", [90, 91, 92]))
    assert [row.valid_laps_n for row in harness.catch_up() if row.driver] == [2]
    # One shuffle at startup, before any laps arrive, and one for the batch.
    assert len(filter_lap_shuffles(shuffles)) <= 2


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_live_job_shuffles_laps_once_per_batch(spark, tmp_path, shuffles, job):
    start_job, table, *static_tables = LIVE_JOBS[job]
    harness = FileStreamHarness(
        spark,
        tmp_path,
        table,
        start_job,
        *(create_dataframe(spark, name, []) for name in static_tables)
    )
    harness.deliver(
        make_laps("BBB", [90, 91, 92], start_s=1, position=2, lap_end_at=NOON)
    )
    result_df = harness.deliver(make_laps("AAA", [90, 91, 92], lap_end_at=NOON))
    assert result_df.count() == EXPECTED_ROW_COUNTS[job]
    lap_shuffles = filter_lap_shuffles(shuffles + get_shuffle_columns(result_df))
    # The few quarantined rows are shuffled separately when written to their own table.
    quarantine_shuffles = [
        columns
        for columns in lap_shuffles
        if "fault" in columns and "bucket" in columns
    ]
    assert (len(lap_shuffles) - len(quarantine_shuffles), len(quarantine_shuffles)) == (
        2,
        2 if job == "current-laps" else 0,
    )
