"""Every job with a SQL definition matches that query's output on both sample and edge-case data."""

import pytest

from stintwise.cli import JOBS
from stintwise.sql_definitions import DEFINITION_NAMES
from tests.compare import assert_matches_sql_definition

STREAM_DEFINITIONS = {
    "stream_clean_air_features": "clean_air_features",
    "stream_delivery_sessions": "delivery_bursts",
    "stream_feed_delay": "feed_delay",
    "stream_lap_corrections": "merge_lap_corrections",
    "stream_lap_dedupe": "current_laps",
    "stream_live_gaps": "live_gaps",
    "stream_live_standings": "live_standings",
    "stream_pace_only_features": "pace_only_features_with_errors",
    "stream_rolling_pace": "rolling_pace",
}
DEFINITIONS = {job: job for job in JOBS if job in DEFINITION_NAMES} | STREAM_DEFINITIONS


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_sql_definition(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql_definition(
        JOBS[job](spark, data_dir), data_dir, DEFINITIONS[job]
    )
