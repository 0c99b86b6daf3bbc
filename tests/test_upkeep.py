"""Compaction of selected years and whole directories, and rebucketing of tables with oversized buckets."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stintwise.cli import main
from stintwise.keys import RACE
from stintwise.plans.upkeep import compact_table, compact_tables, list_stored_tables
from stintwise.session import override_settings
from stintwise.sinks.keyed_table import BUCKETS_SETTING, KeyedTable
from stintwise.sinks.segments import SegmentStore
from tests.compare import assert_same_rows, get_shuffle_columns
from tests.test_storage import races


def build_revised_table(spark, path: str, by_race: bool = False) -> KeyedTable:
    """Build two years with one bucket and two segments each. The second segment updates ten races and deletes ten more."""
    table = KeyedTable(spark, path, RACE, races(spark).schema, by_race)
    with override_settings(spark, {BUCKETS_SETTING: "1"}):
        table.load(races(spark))
    table.replace(
        races(spark, 10).withColumn("note", F.lit("new")),
        races(spark, 20).withColumn("stamp", F.lit(7)),
    )
    return table


def collect_table_state(table: KeyedTable) -> list[list]:
    return [
        sorted(df.collect()) for df in (table.read(), table.stamps(), table.origins())
    ]


def buckets_n(table: KeyedTable) -> int:
    return SegmentStore(table.spark, table.path).contents().buckets_n


@pytest.mark.parametrize("by_race", [False, True])
def test_rebucket_preserves_rows_and_metadata_and_supports_later_upserts(
    spark, output_dir, by_race
):
    table = build_revised_table(spark, output_dir, by_race)
    state_before = collect_table_state(table)
    table.rebucket(8)
    assert (
        collect_table_state(table) == state_before
        and len(table.read().inputFiles()) == 16
    )
    assert (
        table.layout().together
        == by_race
        == (not get_shuffle_columns(table.read().groupBy(*RACE).count()))
    )

    update_df = races(spark).where("round = 77").withColumn("note", F.lit("later"))
    table.replace(update_df)
    pruned_df = table.near(update_df).read()
    assert (
        pruned_df.count() < 30
        and pruned_df.where("round = 77").collect() == update_df.collect()
    )


def test_rebucket_failure_before_commit_leaves_table_unchanged(
    spark, output_dir, monkeypatch
):
    table = build_revised_table(spark, output_dir, by_race=True)
    state_before = collect_table_state(table)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SegmentStore, "commit", lambda *_: 1 / 0)
        table.rebucket(4)
    assert buckets_n(table) == 1 and collect_table_state(table) == state_before


def test_compaction_rebuckets_only_when_bucket_size_exceeds_limit(spark, output_dir):
    table = build_revised_table(spark, output_dir)
    compact_table(spark, output_dir)
    files_before = table.read().inputFiles()
    max_season_bytes = max(SegmentStore(spark, output_dir).season_bytes().values())
    compact_table(spark, output_dir, bucket_bytes=max_season_bytes)
    assert buckets_n(table) == 1 and table.read().inputFiles() == files_before
    compact_table(spark, output_dir, bucket_bytes=max_season_bytes - 1)
    assert buckets_n(table) == 2


def test_single_year_compaction_prunes_other_year_partitions(spark, output_dir):
    table = build_revised_table(spark, output_dir)
    expected = table.read().where("year = 2021").collect()
    # Deliberately corrupt the 2020 files so that any attempt to read them fails.
    for file in (
        other_year_files := list(Path(output_dir).glob("*/season=2020/*/*.parquet"))
    ):
        file.write_text("no Parquet")
    main(["compact", output_dir, "--years", "2021", "1999", "--bucket-bytes", "1"])

    assert_same_rows(table.read().where("year = 2021").collect(), expected)
    assert len(list(Path(output_dir).glob("*/season=2021/*/*.parquet"))) == 1 and all(
        map(Path.exists, other_year_files)
    )


def test_directory_compaction_covers_all_stored_tables_and_skips_plain_parquet(
    spark, output_dir
):
    tables = [
        build_revised_table(spark, f"{output_dir}/{name}")
        for name in ("arrivals/laps", "results")
    ]
    races(spark).write.parquet(f"{output_dir}/plain")
    assert [Path(path).name for path in list_stored_tables(spark, output_dir)] == [
        "laps",
        "results",
    ]

    assert compact_tables(spark, output_dir) == []
    assert [
        (len(table.read().inputFiles()), table.read().count()) for table in tables
    ] == [(2, 190)] * 2
    assert spark.read.parquet(f"{output_dir}/plain").count() == 200
    with pytest.raises(FileNotFoundError):
        compact_tables(spark, f"{output_dir}/plain")
