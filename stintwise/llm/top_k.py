"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is scored within one task, so
neither side is broadcast or has to fit in memory. The task builds an inverted index of its candidates, with one posting
list per term (dimension). Each non-zero query term then scatter-adds its weighted postings into a dense score array.
Only each query's top k hits per tile are emitted for the final merge.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stintwise.llm.batches import flatten_lists, lengths_to_offsets
from stintwise.llm.scratch import save_durable
from stintwise.workspace import distribute_library

_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "exact": pa.binary(),
    }
)
_EXACT_BYTES = 24


def quantize(embedding: Column, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or contains null, NaN or infinity."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query: `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by ascending id.
    With `exclude_self`, a query does not match the candidate with the same id. Each block holds about `block_values`
    vector components.

    Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping the maximum vector.
    Shorter vectors, including empty ones, are zero-padded. Ranking uses exact scores, but reported scores are clamped
    to the int64 range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_library(queries.sparkSession)
    queries = save_durable(_clean_vectors(queries))
    candidates = save_durable(_clean_vectors(candidates))
    num_query_blocks = _block_count(queries, block_values)
    num_candidate_blocks = _block_count(candidates, block_values)
    queries = _replicate_to_tiles(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidates = _replicate_to_tiles(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )

    tile_keys = ["query_block", "candidate_block"]
    search = partial(_search_tile, k, exclude_self)
    hits = queries.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
    hits = hits.applyInArrow(
        lambda left, right: search(left, right), from_arrow_schema(_HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.desc("exact"), "vec_id"
        )
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _block_count(df: DataFrame, block_values: int) -> int:
    return math.ceil(
        (df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) / block_values
    )


def _replicate_to_tiles(
    df: DataFrame, block_col: str, num_blocks: int, other_col: str, num_replicas: int
) -> DataFrame:
    """Hash-partition the vectors into blocks and replicate each vector once per block of the other input."""
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    return df.select(
        "*",
        block_id.alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(other_col),
    )


def _non_zeros(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term index and weight of each non-zero component, in row-major order."""
    lengths = pc.list_value_length(vectors).to_numpy()
    weights = flatten_lists(vectors)
    nonzero_indices = np.flatnonzero(weights)
    rows = np.repeat(np.arange(len(lengths)), lengths)[nonzero_indices]
    return (
        rows,
        nonzero_indices - lengths_to_offsets(lengths)[rows],
        weights[nonzero_indices],
    )


def _search_tile(
    k: int, exclude_self: bool, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    if not (len(queries) and len(candidates)):
        return _HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_rows, query_terms, query_weights = _non_zeros(queries["vector"])
    rows, terms, weights = _non_zeros(candidates["vector"])

    max_query_l1_norm = np.bincount(
        query_rows, np.abs(query_weights.astype(float))
    ).max(initial=0)
    fits_int64 = (
        max_query_l1_norm * np.abs(weights.astype(float)).max(initial=0) < 2.0**62
    )
    dtype = np.int64 if fits_int64 else object

    term_order = np.argsort(terms, kind="stable")
    term_ends = np.bincount(terms, minlength=query_terms.max(initial=0) + 1).cumsum()
    postings = list(
        zip(
            np.split(rows[term_order], term_ends),
            np.split(weights[term_order].astype(dtype), term_ends),
        )
    )

    hits = []
    query_offsets = lengths_to_offsets(np.bincount(query_rows, minlength=len(queries)))
    for query_id, start, end in zip(
        queries["vec_id"].to_pylist(), query_offsets, query_offsets[1:]
    ):
        scores = np.zeros(len(candidate_ids), dtype)
        for term, weight in zip(
            query_terms[start:end].tolist(), query_weights[start:end].tolist()
        ):
            posting_rows, posting_weights = postings[term]
            np.add.at(scores, posting_rows, posting_weights * weight)
        eligible = candidate_ids != query_id if exclude_self else slice(None)
        top_ids, top_scores = _select_top_k(
            candidate_ids[eligible], scores[eligible], k
        )
        hits.append((np.full(len(top_ids), query_id), top_ids, top_scores))
    query_ids, vec_ids, scores = map(np.concatenate, zip(*hits))
    clamped = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
    return pa.table(
        [query_ids, vec_ids, clamped, list(map(_exact_sort_key, scores.tolist()))],
        schema=_HITS_SCHEMA,
    )


def _exact_sort_key(score: int) -> bytes | None:
    """Return an order-preserving binary sort key for a score at or beyond the int64 limits, otherwise None."""
    if _LONG.min < score < _LONG.max:
        return None
    return (score + (1 << 8 * _EXACT_BYTES - 1)).to_bytes(_EXACT_BYTES, "big")


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top `k` without sorting. `ids` must be ascending so ties at the k-th score go to the smallest ids."""
    if len(scores) <= k:
        return ids, scores
    kth_score = np.partition(scores, -k)[-k]
    top_indices = np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
    return ids[top_indices], scores[top_indices]
