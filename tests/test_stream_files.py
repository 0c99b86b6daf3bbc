"""A stateful stream's state store and file counts scale with input size, not the session's shuffle partitions."""

from collections import Counter
from pathlib import Path

import pytest

from stintwise.cli import JOBS
from stintwise.session import override_settings
from tests.builders import NOON, make_laps, write_tables
from tests.compare import assert_matches_sql_definition
from tests.test_sql_definitions import STREAM_DEFINITIONS

STATEFUL_JOBS = [
    "stream_feed_delay",
    "stream_delivery_sessions",
    "stream_rolling_pace",
    "stream_live_standings",
]


@pytest.mark.parametrize("job", STATEFUL_JOBS)
def test_small_feed_uses_one_state_store_per_core_and_one_file_per_year_per_write(
    spark, tmp_path, output_dir, job
):
    laps = [
        lap
        for round_number in range(24)
        for lap in make_laps("AAA", [90, 91], round=round_number, lap_end_at=NOON)
    ]
    data_dir = write_tables(tmp_path / "data", timing_laps=laps)
    num_cores = spark.sparkContext.defaultParallelism
    with override_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_cores + 16)}
    ):
        assert_matches_sql_definition(
            JOBS[job](spark, data_dir, output_dir), data_dir, STREAM_DEFINITIONS[job]
        )

    files_per_year = Counter(
        file.parent.parent for file in Path(output_dir).rglob("bucket=*/*.parquet")
    )
    assert set(files_per_year.values()) == {1}
    assert len(list(Path(output_dir).glob("progress/*/state/0/[0-9]*"))) == num_cores
