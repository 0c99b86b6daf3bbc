"""Connected components of the team-mate graph, which determine the drivers that can be compared.

The graph is stored as a bipartite graph of drivers and line-ups, so the edge count is linear rather than quadratic in
team size. Series that fit in a single task are processed in memory, in parallel, and larger ones use iterative joins.
Both propagate the minimum driver ID one hop per iteration until convergence, so they give the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import CAREER, RACE, SERIES
from stintwise.models.resident import StaticJoinSide, AppendOnlyTable
from stintwise.models.series_solvers import search_network
from stintwise.operators.groups import (
    GroupOps,
    apply_by_group_size,
    join_many_to_many,
    split_by_size,
)
from stintwise.sources.tables import read_table
from stintwise.workspace import checkpoint

_SCHEMA = "series_id bigint, driver string, teammates_n bigint, anchor_driver string, network_size bigint, hops int"


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team-mate network: its anchor (minimum driver ID), its size and the hops to the anchor."""
    return find_teammate_networks(
        build_line_up_members(read_table(spark, data_dir, "timing_laps"))
    )


def build_line_up_members(laps: DataFrame) -> DataFrame:
    """Return one row per driver in each distinct team line-up. A driver with a null team forms their own line-up."""
    entries = laps.dropna(subset="driver").select(*RACE, "team", "driver").distinct()
    entries = checkpoint(
        entries.withColumn("alone", F.when(F.col("team").isNull(), F.col("driver")))
    )
    line_up_keys = [*RACE, "team", "alone"]

    def assign_line_up_ids(df: DataFrame, groups: GroupOps) -> DataFrame:
        # Identify each line-up by an order-independent 128-bit hash of its drivers to avoid collecting them in a list.
        hash_parts = {
            part: F.bit_xor(F.xxhash64(F.lit(part), *CAREER))
            for part in ("high", "low")
        }
        hashed = groups.totals(df, line_up_keys, seats_n=F.count("*"), **hash_parts)
        return hashed.select(
            *SERIES, F.concat_ws(":", *hash_parts).alias("line_up"), "seats_n", "driver"
        )

    return checkpoint(
        apply_by_group_size(entries, line_up_keys, assign_line_up_ids).distinct()
    )


def find_teammate_networks(members: DataFrame) -> DataFrame:
    """Find connected components, with each driver's distance from the anchor and their number of team-mates."""
    regular, oversized = split_by_size(members, SERIES, weight=F.col("seats_n"))
    components = regular.groupBy(*SERIES).applyInPandas(search_network, _SCHEMA)
    if oversized is None:
        return components
    anchors = _propagate_anchors(oversized)
    sizes = anchors.groupBy(*SERIES, "anchor_driver").agg(
        F.count("*").alias("network_size")
    )
    return components.unionByName(
        anchors.join(_teammate_counts(oversized), CAREER).join(
            sizes, [*SERIES, "anchor_driver"]
        )
    )


def _propagate_anchors(members: DataFrame) -> DataFrame:
    """Find each driver's anchor and hop count by minimum-label propagation.

    Each iteration writes and propagates only the frontier: the drivers whose anchor just decreased. The initial
    frontier is the drivers with no smaller team-mate ID. The minimum label is never blocked, so its hop count is the
    shortest-path distance.
    """
    by_driver, by_line_up = (
        StaticJoinSide(members.select(*CAREER, "line_up"), keys)
        for keys in (CAREER, ["line_up"])
    )
    min_anchor = F.min("anchor_driver").alias("anchor_driver")

    def propose_anchors(messages: DataFrame, distance: int) -> DataFrame:
        received = by_line_up.join(
            messages.groupBy("line_up").agg(min_anchor), ["line_up"]
        )
        return received.groupBy(*CAREER).agg(min_anchor, F.lit(distance).alias("hops"))

    same_driver = " AND ".join(f"known.{name} = offer.{name}" for name in CAREER)
    no_improvement = F.expr(
        f"{same_driver} AND known.anchor_driver <= offer.anchor_driver"
    )
    known_anchors, distance = AppendOnlyTable(members.sparkSession, CAREER), 0
    frontier = known_anchors.add(
        propose_anchors(members.withColumn("anchor_driver", F.col("driver")), 0).where(
            "anchor_driver = driver"
        )
    )
    while frontier is not None:
        distance += 1
        candidates = propose_anchors(by_driver.join(frontier, CAREER), distance).alias(
            "offer"
        )
        frontier = known_anchors.add(
            candidates.join(
                known_anchors.read().alias("known"), no_improvement, "left_anti"
            )
        )
    best = F.min(F.struct("anchor_driver", "hops")).alias("best")
    return known_anchors.read().groupBy(*CAREER).agg(best).select(*CAREER, "best.*")


def _teammate_counts(members: DataFrame) -> DataFrame:
    """Count each driver's distinct team-mates.

    The driver's largest line-up is counted from its size. Only their other line-ups are expanded into driver pairs to
    find additional team-mates.
    """
    largest = members.groupBy(*CAREER).agg(
        F.max(F.struct("seats_n", "line_up")).alias("largest")
    )
    largest = largest.select(
        *CAREER, "largest.seats_n", F.col("largest.line_up").alias("main")
    )
    teammates = members.select("line_up", F.col("driver").alias("mate"))
    other_line_ups = (
        members.select(*CAREER, "line_up")
        .join(largest, CAREER)
        .where(F.col("line_up") != F.col("main"))
    )
    extra_counts = (
        join_many_to_many(checkpoint(other_line_ups), teammates, ["line_up"])
        .join(
            teammates.withColumnRenamed("line_up", "main"),
            ["main", "mate"],
            "left_anti",
        )
        .groupBy(*CAREER)
        .agg(F.count_distinct("mate").alias("added_n"))
    )
    teammates_n = F.col("seats_n") - 1 + F.coalesce("added_n", F.lit(0))
    return largest.join(extra_counts, CAREER, "left").select(
        *CAREER, teammates_n.alias("teammates_n")
    )
