"""A replay copies only the columns its job reads, and other jobs can still reuse the same output directory."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stintwise.cli import JOBS
from tests.builders import NOON, make_laps, write_tables
from tests.compare import assert_matches_sql_definition
from tests.test_sql_definitions import STREAM_DEFINITIONS

pytestmark = pytest.mark.usefixtures("two_partitions")

SUCCESSOR_JOBS = {
    "stream_rolling_pace": "stream_live_standings",
    "stream_live_standings": "stream_rolling_pace",
}


@pytest.mark.parametrize(("job", "successor"), SUCCESSOR_JOBS.items())
def test_replay_prunes_columns_until_a_job_needs_them(
    spark, tmp_path, output_dir, job, successor
):
    data_dir = write_tables(
        tmp_path / "data", timing_laps=make_laps("AAA", [90], lap_end_at=NOON)
    )
    assert_matches_sql_definition(
        JOBS[job](spark, data_dir, output_dir), data_dir, STREAM_DEFINITIONS[job]
    )
    (delivery_file,) = Path(output_dir).glob("deliveries/timing_laps/*.parquet")
    assert {"team", "tyre_life", "compound", "received_at"}.isdisjoint(
        pq.read_schema(delivery_file).names
    )
    assert_matches_sql_definition(
        JOBS[successor](spark, data_dir, output_dir),
        data_dir,
        STREAM_DEFINITIONS[successor],
    )
