"""Sharding by a weighted hash tree of regions, racks and shards, in built-in functions only.

At each level every child draws a straw, the logarithm of a hash of the row's key and the child's name divided by the
child's weight, and the row descends to the longest (the "straw2" buckets of CRUSH, after Weil et al., 2006). A child
wins in proportion to its weight, which is the sum of its shards' weights. No straw depends on another child, so after
a change a row can only leave a subtree that got lighter or enter one that got heavier.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.columns import let, temp_column_name, hash_uniform
from stintwise.llm.running import with_running_totals

_LEVELS = 3


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """Where the shards are and how much each should hold. Their order makes no difference."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if not self.shards or not all(shard.weight > 0 for shard in self.shards):
            raise ValueError("a tree needs shards, all of positive weight")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")

    @classmethod
    def even(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Shards of equal weight, numbered from 0."""
        places = product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            tuple(
                Shard(n, f"region-{region}", f"rack-{rack}")
                for n, (region, rack, _) in enumerate(places)
            )
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """One more shard, in a region of its own, so that it takes its share of rows and no other row moves.

        A shard added to an existing rack makes that rack heavier too, which also draws some rows to its neighbours.
        """
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(number, f"region-of-shard-{number}", "rack-0", weight))
        )

    def shard_of(self, key: Column) -> Column:
        """The number of the shard that holds `key`. Null is a key like any other."""
        below = _subtrees(self.shards, level=0)
        for _ in range(_LEVELS):
            below = let(
                below, lambda children: _select_child_by_straw(children, key)["below"]
            )
        return below


def assign_shards(rows: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard`, and its `slot` there, counted from 0 without gaps in the order of `key`.

    Rows with the same key, null included, share a shard and get a slot each, in an order fixed by their content.
    Slots are counted range by range, so a shard may be far larger than a task. Other columns, such as texts of any
    length, are carried along, but ones named `shard` or `slot` are replaced. No rows give no rows.
    """
    rows = rows.drop("shard", "slot")
    content = temp_column_name("content")
    added = {
        "shard": tree.shard_of(F.col(key)),
        content: F.xxhash64(F.to_json(F.struct(rows["*"]))),
    }
    order = [F.col(key), F.col(content)]
    return with_running_totals(
        rows.withColumns(added), ["shard"], order, slot=F.lit(1)
    ).drop(content)


def _subtrees(shards: Sequence[Shard], level: int) -> Column:
    """The tree from `level` down as one constant: an array of (name, weight, below), ending in shard numbers."""
    if level == _LEVELS:
        return F.lit(shards[0].number)
    children = defaultdict(list)
    for shard in sorted(shards, key=lambda shard: shard.number):
        children[repr((shard.region, shard.rack, shard.number)[: level + 1])].append(
            shard
        )

    def node(name: str, members: Sequence[Shard]) -> Column:
        weight = F.lit(float(sum(shard.weight for shard in members)))
        return F.struct(
            F.lit(name).alias("name"),
            weight.alias("weight"),
            _subtrees(members, level + 1).alias("below"),
        )

    return F.array(*map(node, children, children.values()))


def _select_child_by_straw(children: Column, key: Column) -> Column:
    def straw(child: Column, index: Column) -> Column:
        return F.struct(
            (F.log(hash_uniform(key, child["name"])) / child["weight"]).alias("length"),
            index.alias("index"),
        )

    return F.get(children, F.array_max(F.transform(children, straw))["index"])
