"""Iterative algorithms shuffle their static inputs once and write only incremental updates."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stintwise.keys import CAREER
from stintwise.models.networks import find_teammate_networks
from stintwise.models.ratings import game_derivatives
from stintwise.models.resident import StaticJoinSide, AppendOnlyTable
from stintwise.session import override_settings
from tests.compare import assert_same_rows, get_shuffle_columns


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("limit", [20, 1000])
def test_static_side_matches_regular_join_without_reshuffling(
    spark, group_limit, limit
):
    static_df = spark.range(900).selectExpr(
        "nullif(IF(id < 450, 0, id % 50), 7) AS key", "id DIV 2 AS payload"
    )
    other_df = spark.range(80).selectExpr("nullif(id DIV 2, 7) AS key", "id AS value")
    with group_limit(limit):
        joined_df = StaticJoinSide(static_df, ["key"]).join(other_df, ["key"])
        assert get_shuffle_columns(joined_df) and not any(
            "payload" in exchange for exchange in get_shuffle_columns(joined_df)
        )
        assert_same_rows(joined_df.collect(), static_df.join(other_df, "key").collect())
        hot_key_partition_count = (
            joined_df.select("key", F.spark_partition_id())
            .distinct()
            .where("key = 0")
            .count()
        )
        assert (
            hot_key_partition_count > 4 if limit == 20 else hot_key_partition_count == 1
        )


def test_static_side_allows_empty_input_and_rejects_mismatched_join_keys(spark):
    static_side = StaticJoinSide(
        spark.range(0).selectExpr("id", "id AS payload"), ["id"]
    )
    assert static_side.join(spark.range(3), ["id"]).collect() == []
    with pytest.raises(ValueError):
        static_side.join(spark.range(3).toDF("payload"), ["payload"])


def test_append_only_table_compacts_steps_without_losing_rows(spark):
    table = AppendOnlyTable(spark, ["id"])
    for step in range(8):
        added_df = table.add(spark.range(step, step + 2))
        assert sorted(row.id for row in added_df.collect()) == [step, step + 1]
    assert table.add(table.read().where("id < 0")) is None

    counts_df = table.read().groupBy("id").count()
    assert not get_shuffle_columns(counts_df)
    assert dict(counts_df.collect()) == {0: 1, 8: 1} | dict.fromkeys(range(1, 8), 2)
    assert (
        len({re.search(r"step=\d+", file)[0] for file in table.read().inputFiles()})
        <= 3
    )


def test_alphabetical_teammate_chain_writes_each_driver_once(
    spark, group_limit, monkeypatch
):
    written_counts = []
    original_add = AppendOnlyTable.add

    def counting_add(table, df):
        added_df = original_add(table, df)
        written_counts.append(0 if added_df is None else added_df.count())
        return added_df

    monkeypatch.setattr(AppendOnlyTable, "add", counting_add)
    seats = [
        (1, pair, 2, driver) for pair in ("AB", "BC", "CD", "DE") for driver in pair
    ]
    with group_limit(5):
        networks_df = find_teammate_networks(
            spark.createDataFrame(
                seats, "series_id long, line_up string, seats_n long, driver string"
            )
        )
    assert [row[3:] for row in sorted(networks_df.collect())] == [
        ("A", 5, hops) for hops in range(5)
    ]
    assert written_counts == [1, 1, 1, 1, 1, 0]


def test_game_derivatives_shuffle_by_race_once_when_fields_fit(spark):
    rng = np.random.default_rng(3)
    entries = [
        (1, 2021, race, int(driver), 2.0)
        for race in range(30)
        for driver in rng.permutation(40)[: race + 1]
    ]
    scores_df = spark.createDataFrame(
        entries, "series_id long, year int, round int, driver long, wins double"
    )
    ratings_df = pd.DataFrame(
        {"series_id": 1, "driver": range(40), "value": rng.normal(0, 0.02, 40)}
    )
    ratings_df = spark.createDataFrame(ratings_df)

    single_shuffle_df = game_derivatives(
        StaticJoinSide(scores_df, CAREER), ratings_df, fields_fit=True
    )
    assert (
        sum("round" in exchange for exchange in get_shuffle_columns(single_shuffle_df))
        == 1
    )
    assert_same_rows(
        single_shuffle_df.collect(), game_derivatives(scores_df, ratings_df).collect()
    )
