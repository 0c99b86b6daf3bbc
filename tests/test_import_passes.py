"""Tests that imports validate files, then load laps directly into the archive. The corrupt file is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stintwise.keys import RACE
from stintwise.plans.importing import import_laps
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sinks.tables import save_table
from stintwise.sources import timing_export
from stintwise.sources.listing import list_files
from stintwise.sources.tables import read_table
from tests.test_importing import (
    SEASON_PARTITION,
    truncate_file,
    write_file,
    write_export,
    build_duration_array,
)


def test_import_loads_laps_without_staging_copy(
    spark, tmp_path, output_dir, monkeypatch
):
    def save_table_spy(*args):
        saved_df = save_table(*args)
        row_counts.append(saved_df.count())
        return saved_df

    race_keys = {"series_id": [1] * 60, "year": [2021] * 60, "round": [1, 2, 3] * 20}
    times = pa.array([90_000_000, 90_000_500, -90_000_500] * 20, pa.duration("us"))
    row_counts = []
    pq.write_table(
        pa.table({**race_keys, "LapTime": times}),
        write_file(tmp_path / "laps" / "all.parquet"),
    )
    monkeypatch.setattr(timing_export, "save_table", save_table_spy)
    import_laps(spark, output_dir, str(tmp_path / "laps"))

    lap_counts_df = (
        read_table(spark, output_dir, "timing_laps")
        .groupBy("round", "lap_time_ms")
        .count()
    )
    assert sorted(lap_counts_df.collect()) == [
        (1, 90_000, 20),
        (2, 90_001, 20),
        (3, -90_001, 20),
    ]
    assert max(row_counts) == read_table(spark, output_dir, "lap_exports").count() == 3


def test_read_fails_if_file_is_corrupted_after_validation(spark, tmp_path, output_dir):
    write_export(tmp_path / "laps", 1, build_duration_array(90, 91))
    exports, _ = timing_export.open_lap_exports(
        list_files(spark, str(tmp_path / "laps")), output_dir
    )
    assert exports.rows.count() == 2
    truncate_file(tmp_path / "laps" / SEASON_PARTITION / "round=1/laps.parquet")
    with pytest.raises(Exception, match="an export changed while it was read"):
        exports.rows.collect()


def test_listing_many_buckets_uses_one_task_per_core(spark, output_dir):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_buckets = sc.defaultParallelism + 40
    races_df = spark.range(20 * num_buckets).selectExpr(
        "1L series_id", "2021 year", "int(id) round"
    )
    table = KeyedTable(spark, output_dir, RACE, races_df.schema, buckets_n=num_buckets)
    table.load(races_df)
    sc.setJobGroup("listing buckets", "")
    table.read()

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing buckets"))
    task_counts = {
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    }
    assert task_counts == {sc.defaultParallelism}
