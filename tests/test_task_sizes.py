"""Per-race jobs scale to more laps by increasing task count rather than task size."""

import pytest

from stintwise.cli import JOBS
from stintwise.keys import RACE
from stintwise.operators.groups import TASK_ROWS_SETTING
from stintwise.session import override_settings
from stintwise.sources.tables import writable_table
from tests.builders import make_laps, write_rows, write_tables

PER_RACE_JOBS = [
    "undercut_outcomes",
    "stint_trim_variants",
    "lap_sequence_audit",
    "recover_stints",
    "stint_summary",
    "traffic_trains",
    "traffic_spells",
    "next_lap_time_model",
    "on_track_passes",
    "lap_accuracy_model",
]
STORED_LAP_JOBS = [
    "stint_trim_variants",
    "lap_sequence_audit",
    "recover_stints",
    "stint_summary",
    "traffic_trains",
    "traffic_spells",
    "next_lap_time_model",
    "on_track_passes",
    "lap_accuracy_model",
]


@pytest.mark.parametrize("job", PER_RACE_JOBS)
def test_task_count_scales_beyond_session_shuffle_partitions(spark, tmp_path, job):
    laps = [
        lap
        for round_number in range(30)
        for lap in make_laps("AAA", [90, 91, 92, 93], round=round_number)
    ]
    data_dir = write_tables(tmp_path, timing_laps=laps)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(f"sizing {job}", "")
    with override_settings(
        spark, {TASK_ROWS_SETTING: "8", "spark.sql.shuffle.partitions": "2"}
    ):
        JOBS[job](spark, data_dir).collect()

    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"sizing {job}"))
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= len(laps) / 8


@pytest.fixture(scope="module")
def outgrown_dir(spark, tmp_path_factory) -> str:
    """Return a data directory with 120 laps stored in two buckets."""
    data_dir = tmp_path_factory.mktemp("outgrown")
    laps = [
        lap
        for round_number in range(30)
        for lap in make_laps("AAA", [90, 91, 92, 93], round=round_number)
    ]
    write_rows(data_dir / "timing_laps.parquet" / "laps.parquet", "timing_laps", laps)
    write_rows(data_dir / "lap_exports.parquet", "lap_exports", [])
    with override_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        writable_table(spark, str(data_dir), "timing_laps", RACE)
    return str(data_dir)


@pytest.mark.parametrize("job", STORED_LAP_JOBS)
def test_task_count_scales_beyond_stored_bucket_count(spark, outgrown_dir, job):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(f"sizing stored {job}", "")
    with override_settings(
        spark, {TASK_ROWS_SETTING: "8", "spark.sql.shuffle.partitions": "2"}
    ):
        JOBS[job](spark, outgrown_dir).collect()

    job_infos = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(f"sizing stored {job}")
    )
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 120 / 8
