"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.scratch import ScratchSpace
from stintwise.workspace import distribute_library

MAX_BLOCK_EDGES = 1 << 20


def connected_components(
    edge_list: DataFrame, scratch: ScratchSpace, block_links: int = MAX_BLOCK_EDGES
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its component. Roots are omitted.

    Each iteration first contracts every block of at most `block_links` edges into stars, so even a high-degree node has
    only one parent per block. Each node and its other parents are then linked to its smallest parent's smallest parent,
    which both merges trees and halves their depth (Liu and Tarjan, 2019). The graph never grows, and converges to one
    star per component in a logarithmic number of iterations. Edges with a null endpoint are ignored.
    """
    distribute_library(edge_list.sparkSession)
    # Build blocks only from materialised tables, so that a retried task produces the same blocks.
    edges = scratch.save(edge_list.toDF("one", "other").dropna())
    while True:
        stars = edges.mapInArrow(
            partial(_contract_blocks, block_links), "node long, parent long"
        )
        grouped = stars.groupBy("node").agg(
            F.min("parent").alias("parent"), F.collect_set("parent").alias("parents")
        )
        parents = scratch.save(grouped)
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        ancestors = scratch.save(parents.join(grandparents, "parent", "left"))
        if ancestors.where("size(parents) > 1 OR grandparent IS NOT NULL").isEmpty():
            return ancestors.select("node", F.col("parent").alias("root"))
        to_relink = F.array_append(
            F.array_remove("parents", F.col("parent")), F.col("node")
        )
        edges = ancestors.select(
            F.explode(to_relink).alias("one"),
            F.coalesce("grandparent", "parent").alias("other"),
        )


def _contract_blocks(
    block_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["one"].to_numpy(), batch["other"].to_numpy()]]
        )
        while buffer.shape[1] >= block_links:
            yield _contract_to_stars(buffer[:, :block_links])
            buffer = buffer[:, block_links:]
    yield _contract_to_stars(buffer)


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node of a (2, n) edge array to the smallest id in its local component, omitting roots."""
    ids, inverse = np.unique(edges.ravel(), return_inverse=True)
    endpoints = inverse.reshape(edges.shape)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = ids[parents] != ids
    return pa.record_batch({"node": ids[is_child], "parent": ids[parents[is_child]]})
