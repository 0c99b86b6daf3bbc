import math
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from stintwise.llm.queries import SHARDS, document_shards
from stintwise.llm.sharding import Shard, ShardTree, assign_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    get_physical_plan,
    table,
    add_conflicting_columns,
)

NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    shard_columns = old_tree.shard_of(F.col("id")).alias("old"), new_tree.shard_of(
        F.col("id")
    ).alias("new")
    return Counter(map(tuple, spark.range(NUM_KEYS).select(*shard_columns).collect()))


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    move_counts = {
        move: count
        for move, count in count_shard_moves(spark, SHARDS, SHARDS.grown()).items()
        if move[0] != move[1]
    }
    assert set(move_counts) == {(old, 16) for old in range(16)}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 17, rel=0.06)


def test_shard_sizes_follow_weights_and_rows_move_only_to_upweighted_subtrees(spark):
    reweighted_tree = ShardTree(
        (*reversed(SHARDS.shards[1:]), replace(SHARDS.shards[0], weight=3))
    )
    paths = {
        shard.number: (shard.region, shard.rack, shard.number)
        for shard in SHARDS.shards
    }
    shard_sizes = Counter()
    for (old, new), count in count_shard_moves(spark, SHARDS, reweighted_tree).items():
        shard_sizes[new] += count
        if old != new:
            divergence_depth = next(
                depth for depth in (1, 2, 3) if paths[old][:depth] != paths[new][:depth]
            )
            assert paths[new][:divergence_depth] == paths[0][:divergence_depth]
    assert shard_sizes == pytest.approx(
        {
            shard.number: NUM_KEYS * shard.weight / 18
            for shard in reweighted_tree.shards
        },
        rel=0.06,
    )


def test_null_and_duplicate_keys_get_unique_slots(spark):
    rows = (
        [(7, "hot")] * 200
        + [(7, "other"), (None, "a"), (None, None)]
        + [(i, "x") for i in range(100, 300)]
    )
    assigned_df = assign_shards(
        add_conflicting_columns(table(spark, rows), "shard", "slot", "part"),
        ShardTree.even(1, 1, 2),
    )
    actual = assigned_df.collect()
    assert len(actual) == len(rows) and {row.part for row in actual} == {"mine"}
    assert len({(row.doc_id, row.shard) for row in actual}) == 202
    assert_contiguous_slots(actual)
    assert not re.search("Python|Arrow", get_physical_plan(assigned_df))


def test_job_computes_size_and_checksum_of_full_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 2_000_000] + ["copy"] * 100
    rows = sorted(
        document_shards(spark, write_data_dir(tmp_path, enumerate(texts))).collect()
    )
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(data) + 1, zlib.crc32(data), "key") for data in encoded
    ]
    assert all(
        0 <= row.shard < 16 and row.grown_shard in (row.shard, 16) for row in rows
    )
    assert_contiguous_slots(rows)


def test_empty_input(spark):
    assert assign_shards(table(spark, []), SHARDS).collect() == []


@pytest.mark.parametrize(
    "shards",
    [(), (Shard(0, "a", "b", weight=0),), (Shard(0, "a", "b"), Shard(0, "a", "c"))],
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def assign_reference_shard(shards: list[Shard], key: int) -> int:
    """Pick a shard with straw2: at each level, take the child with the highest weighted hash of the key and its name."""
    seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), seed=42)
    for depth in (1, 2, 3):
        children, scores = defaultdict(list), {}
        for shard in shards:
            children[repr((shard.region, shard.rack, shard.number)[:depth])].append(
                shard
            )
        for name, subtree_shards in children.items():
            normalized_hash = (
                (xxhash.xxh64_intdigest(name.encode(), seed) >> 12) + 0.5
            ) / 2**52
            scores[name] = math.log(normalized_hash) / sum(
                shard.weight for shard in subtree_shards
            )
        shards = children[max(scores, key=scores.get)]
    return shards[0].number


def test_shards_and_slots_match_reference_implementation(spark):
    weighted_tree = ShardTree(
        tuple(
            replace(shard, weight=1 + shard.number % 3)
            for shard in SHARDS.grown().shards
        )
    )
    expected, shard_sizes = [], Counter()
    for key in range(-500, 2500):
        shard = assign_reference_shard(list(weighted_tree.shards), key)
        expected.append((key, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert (
        sorted(
            assign_shards(
                spark.range(-500, 2500).toDF("doc_id"), weighted_tree
            ).collect()
        )
        == expected
    )
