"""Tests for keyed tables and shared storage."""

import math
import random
import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintwise import plans
from stintwise.keys import RACE
from stintwise.plans.archive import LapArchive
from stintwise.plans.upkeep import compact_table, storage_report
from stintwise.session import override_settings
from stintwise.sinks.keyed_table import BUCKETS_SETTING, KeyedTable
from stintwise.sinks.segments import (
    MERGE_THRESHOLD,
    SegmentStore,
    count_segments_to_merge,
)
from stintwise.sources.tables import read_table
from stintwise.workspace import CHECKPOINT_SETTING, output_folder, shared_folder
from tests.compare import assert_matches_sql_definition, assert_same_rows

SCHEMA = "race int, note string"
INITIAL_ROWS = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "no key")]


@pytest.fixture
def table(spark, output_dir) -> KeyedTable:
    table = KeyedTable(spark, output_dir, ["race"], SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.load(spark.createDataFrame(INITIAL_ROWS, SCHEMA))
    return table


def test_replace_upserts_and_deletes_idempotently(spark, table):
    for _ in range(2):
        table.replace(
            spark.createDataFrame([(2, "new"), (4, "d")], SCHEMA),
            spark.createDataFrame([(3,)], "race int"),
        )
        assert_same_rows(
            table.read().collect(),
            [(1, "a"), (1, "a"), (2, "new"), (4, "d"), (None, "no key")],
        )


def test_failed_write_leaves_table_unchanged_and_writable(spark, table):
    updates_df = spark.createDataFrame([(2, "new")], SCHEMA)
    with pytest.raises(Exception, match="power cut"):
        table.replace(
            updates_df.withColumn("note", F.raise_error("power cut").cast("string"))
        )
    assert_same_rows(table.read().collect(), INITIAL_ROWS)

    table.replace(updates_df)
    assert table.read().where("race = 2").first().note == "new"


def count_records_written(table: KeyedTable, counts_by_file: dict[str, int]) -> int:
    """Return the cumulative number of records written to the table's Parquet files.

    Updates `counts_by_file` in place, so files seen by earlier calls still count after they are deleted.
    """
    counts_by_file.update(
        {
            str(file): pq.read_metadata(file).num_rows
            for file in Path(table.path).rglob("*.parquet")
        }
    )
    return sum(counts_by_file.values())


def races(spark, num_rounds: int = 200):
    return spark.range(num_rounds).selectExpr(
        "1L series_id", "int(2020 + id % 2) year", "int(id) round", "'old' note"
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_updates_use_bounded_storage_and_preserve_rows_and_empty_keys(
    spark, table
):
    table.replace(spark.createDataFrame([], SCHEMA), spark.range(8, 10).toDF("race"))
    for note in "abcdefghijklmnoy":
        snapshot_df = table.read()
        table.replace(
            spark.range(2, 3).select(
                F.col("id").alias("race"), F.lit(note).alias("note")
            )
        )
        assert snapshot_df.count() == 5 and len(list(Path(table.path).iterdir())) <= 10
    table.remove(spark.range(3, 9).toDF("race"))

    for _ in ("as written", "compacted"):
        assert_same_rows(
            table.read().collect(), [(1, "a"), (1, "a"), (2, "y"), (None, "no key")]
        )
        assert_same_rows(table.written_keys().collect(), [(1,), (2,), (9,), (None,)])
        assert compact_table(spark, table.path) == []
    assert storage_report(spark, table.path).select(
        "files_n", "stored_n"
    ).collect() == [(1, 5)]


def test_write_amplification_is_bounded(spark, output_dir):
    table = KeyedTable(spark, output_dir, RACE, races(spark).schema)
    counts_by_file = {}
    rng = random.Random(6)
    with override_settings(spark, {BUCKETS_SETTING: "2"}):
        table.load(races(spark, 5000))
    initial_count = count_records_written(table, counts_by_file)
    expected = dict.fromkeys(range(5000), "old")
    for batch_id in range(30):
        updated_rounds = rng.sample(range(5000), 20)
        table.replace(
            races(spark, 5000)
            .where(F.col("round").isin(updated_rounds))
            .withColumn("note", F.lit(str(batch_id)))
        )
        expected |= dict.fromkeys(updated_rounds, str(batch_id))
        written_count = count_records_written(table, counts_by_file) - initial_count

    assert 600 < written_count <= 4 * 600
    assert dict(table.read().select("round", "note").collect()) == expected
    assert len(table.read().inputFiles()) <= 2 * 2 * 8


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=300))
def test_merging_keeps_segment_count_and_write_amplification_logarithmic(write_sizes):
    segment_sizes, rewritten_size = [], 0
    for size in write_sizes:
        segment_sizes.append(size)
        if merge_count := count_segments_to_merge(segment_sizes):
            rewritten_size += sum(segment_sizes[-merge_count:])
            segment_sizes[-merge_count:] = [sum(segment_sizes[-merge_count:])]
        assert len(segment_sizes) <= MERGE_THRESHOLD * (
            1 + math.log2(sum(segment_sizes))
        )
    assert rewritten_size <= sum(
        size * math.log2(sum(write_sizes) / size) for size in write_sizes
    )


def test_update_adds_one_file_and_compacted_read_has_no_shuffle_or_join(
    spark, output_dir
):
    table = KeyedTable(spark, output_dir, RACE, races(spark).schema)
    with override_settings(spark, {BUCKETS_SETTING: "4"}):
        table.load(races(spark))
    files_before = set(table.read().inputFiles())
    updates_df = races(spark).where("round = 7").withColumn("note", F.lit("new"))
    table.replace(updates_df)

    assert (
        len(files_before) == 8
        and len(set(table.read().inputFiles()) - files_before) == 1
    )
    assert (
        1 <= table.near(updates_df).read().count() < 50
        and table.near(updates_df).read().where("note = 'new'").count() == 1
    )
    table.compact()
    assert_same_rows(
        table.read().groupBy("note").count().collect(), [("old", 199), ("new", 1)]
    )
    assert not re.search("Exchange|Join", get_physical_plan(table.read()))


@pytest.mark.parametrize("by_race", [False, True])
def test_year_filter_prunes_partitions(spark, tmp_path, by_race):
    table = KeyedTable(
        spark, str(tmp_path / "it's 100% here"), RACE, races(spark).schema, by_race
    )
    table.load(races(spark))
    table.replace(races(spark, 10).withColumn("note", F.lit("new")))
    # Deliberately corrupt the 2020 partition so that any read that opens its files fails.
    for file in Path(table.path).glob("*/season=2020/*/*.parquet"):
        file.write_text("no Parquet")

    for predicate in (
        "year = 2021",
        "year BETWEEN 2021 AND 2025",
        "year IN (2021, 2022)",
    ):
        assert_same_rows(
            table.read().where(predicate).groupBy("note").count().collect(),
            [("old", 95), ("new", 5)],
        )
    assert spark.catalog.listTables() == []


def test_null_year_is_preserved_through_upsert_and_compaction(spark, output_dir):
    races_df = races(spark, 4).withColumn("year", F.nullif("year", F.lit(2020)))
    table = KeyedTable(spark, output_dir, RACE, races_df.schema)
    table.load(races_df.where("round < 2"))
    table.replace(races_df.where("round > 0"))
    table.compact()
    assert_same_rows(table.read().collect(), races_df.collect())


def test_upserts_use_key_columns_from_write_time(spark, table):
    table.replace(spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA))
    KeyedTable(spark, table.path, ["race", "note"], SCHEMA).replace(
        spark.createDataFrame([(1, "z")], SCHEMA)
    )
    assert sorted(row.note for row in table.read().where("race = 1").collect()) == [
        "x",
        "y",
        "z",
    ]


def test_stamp_is_committed_with_its_rows(spark, table):
    stamps_df = spark.createDataFrame([(1, 11), (2, 22)], "race int, stamp long")
    table.replace(spark.createDataFrame([(1, "new")], SCHEMA), stamps_df)
    assert table.outdated(stamps_df).isEmpty()
    table.replace(spark.createDataFrame([(1, "by hand")], SCHEMA))
    assert table.outdated(stamps_df).collect() == [(1, 11)]


def test_compaction_failure_before_commit_leaves_table_unchanged(
    spark, table, monkeypatch
):
    table.remove(spark.range(1, 2).toDF("race"))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(SegmentStore, "commit", lambda *_: 1 / 0)
        table.compact()
    assert_same_rows(table.read().collect(), INITIAL_ROWS[2:])
    assert [
        Path(segment_dir).name for segment_dir in compact_table(spark, table.path)
    ] == ["segment=000000003"]
    assert_same_rows(table.read().collect(), INITIAL_ROWS[2:])


def test_compaction_lists_but_does_not_delete_segments_from_other_runs(
    spark, table, tmp_path
):
    table.remove(spark.range(1, 2).toDF("race"))
    copied_table_dir = shutil.copytree(table.path, tmp_path / "inherited")
    superseded_dirs = compact_table(spark, str(copied_table_dir))
    assert len(superseded_dirs) == 2 and all(
        Path(segment_dir).exists() for segment_dir in superseded_dirs
    )

    for segment_dir in superseded_dirs:
        shutil.rmtree(segment_dir)
    assert_same_rows(
        KeyedTable.stored_at(spark, str(copied_table_dir)).read().collect(),
        INITIAL_ROWS[2:],
    )


def test_out_of_order_corrections_match_single_merge_and_replay_writes_nothing(
    spark, odd_dir, output_dir
):
    archive = LapArchive(spark, output_dir)
    corrections_df = read_table(spark, odd_dir, "lap_corrections")
    archive.set_laps(read_table(spark, odd_dir, "timing_laps"))
    initial_count = count_records_written(archive.table, counts_by_file := {})
    for batch_id in (3, 0, 4, 1, 2):
        archive.add_corrections(
            corrections_df.where(F.col("correction_id") % 5 == batch_id)
        )
        assert (
            count_records_written(archive.table, counts_by_file) - initial_count
            <= 3 * corrections_df.count()
        )
    assert_matches_sql_definition(archive.read(), odd_dir, "merge_lap_corrections")

    compact_table(spark, archive.table.path)
    written_count = count_records_written(archive.table, counts_by_file)
    archive.add_corrections(corrections_df)
    plans.merge_lap_corrections(spark, odd_dir, output_dir)
    assert count_records_written(archive.table, counts_by_file) == written_count
    assert_matches_sql_definition(archive.read(), odd_dir, "merge_lap_corrections")


def build_stub_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(build_stub_session(master, {}))


def test_default_output_is_unique_dir_in_shared_storage():
    cluster_session = build_stub_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    first_dir, second_dir = (
        output_folder(cluster_session, None, "job") for _ in range(2)
    )
    assert first_dir.startswith("hdfs:///shared/job-") and first_dir != second_dir


def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, odd_dir, group_limit
):
    with group_limit(120):
        gaps_df = plans.on_track_gap(spark, odd_dir)
        expected = gaps_df.collect()

        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert_same_rows(gaps_df.collect(), expected)
