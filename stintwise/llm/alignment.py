"""Byte-level token alignment between two tokenizers, for cross-tokenizer distillation.

Each task concatenates a batch of texts and builds a token-by-byte incidence matrix per tokenizer. Multiplying one by
the transpose of the other links overlapping tokens. Overlaps that end on the same byte mark the group boundaries, and
the product of the two token-group incidence matrices links the tokens in the same group.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.llm.batches import (
    get_or_build,
    flatten_lists,
    lengths_to_offsets,
    slice_batches,
)
from stintwise.llm.columns import select_id_and_text, temp_column_name
from stintwise.llm.scratch import save_durable
from stintwise.llm.sparse import Csr
from stintwise.llm.token_bytes import PairedEncoder
from stintwise.operators.joins import MAX_BROADCAST_ROWS
from stintwise.workspace import distribute_library

LINK_KINDS = ("overlap", "end", "group")
OUTPUTS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "array<struct<a_end: int, b_end: int>>",
    "links": "array<struct<a: int, b: int, weight: int>>",
    "id_pairs": "array<long>",
    "notation": "string",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
}
# Small enough for a batch's matrices to fit in the CPU cache.
_TOKEN_BATCH_SIZE = 1 << 14
# Prefix of an id in `notation`: within one side, or at the start of a group's B side, of a group, or of a text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    link: str = "overlap",
    outputs: Sequence[str] = tuple(OUTPUTS),
) -> DataFrame:
    """Encode each space-prefixed `text` with tokenizers A and B, align the tokens, and return `doc_id` and `outputs`.

    Args:
        docs: DataFrame with `doc_id` and `text`. Other columns are ignored.
        byte_level_path: Path to tokenizer A, a byte-level BPE from the `tokenizers` library.
        sentencepiece_path: Path to tokenizer B, a SentencePiece model.
        link: Which token pairs to link: those that `overlap`, those that `end` on the same byte, or all pairs in a
            `group`. A group ends at each shared token boundary; its links are the cross product of its two sides.
        outputs: Any of `a_ids` and `b_ids`; `groups`, the exclusive end token index of each group on both sides;
            `links`, the two token indices and their overlap in bytes (1 for group links); `id_pairs`, each link's
            packed ids (see `unpack_ids`); `notation`, the grouped ids as `a1,a2|b1;a3|b2,b3`; and the four counts.

    Null or empty texts, and texts that either tokenizer cannot round-trip byte for byte, yield no tokens. Special
    tokens are treated as plain text, and long texts are not truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """
    if link not in LINK_KINDS:
        raise ValueError(f"link must be one of {LINK_KINDS}")
    schema = ", ".join(
        ["doc_id long", *(f"{name} {OUTPUTS[name]}" for name in outputs)]
    )
    distribute_library(docs.sparkSession)
    definitions = tuple(
        Path(path).read_bytes() for path in (byte_level_path, sentencepiece_path)
    )
    align = partial(
        _align_batches,
        docs.sparkSession.sparkContext.broadcast(definitions),
        link,
        outputs,
    )
    return select_id_and_text(docs).mapInArrow(align, schema)


def unpack_ids(id_pair: Column) -> tuple[Column, Column]:
    """Unpack an element of `id_pairs` into `a_id` and `b_id` columns."""
    return F.shiftright(id_pair, 32).cast("int").alias("a_id"), (
        id_pair % (1 << 32)
    ).cast("int").alias("b_id")


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Count links per id pair to build a vocabulary mapping: `id_pair`, `a_id`, `b_id`, `count` and `is_best`.

    `is_best` marks the pairs with the highest count for their B id. Counts are aggregated before the shuffle, so
    downstream data volume is bounded by the vocabulary sizes regardless of token skew.
    """
    counts = (
        aligned.select(F.explode("id_pairs").alias("id_pair"))
        .groupBy("id_pair")
        .count()
    )
    counts = counts.select("id_pair", *unpack_ids(F.col("id_pair")), "count")
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Replace `id_pairs` with scores based on the corpus-wide frequency of each row's links.

    `n_best` counts the links whose pair has `is_best` set, and `count_sum` sums the pair counts of all the row's links.
    Both are 0 for rows without links and overwrite existing columns of the same name. Duplicate rows are counted
    separately. The alignment is materialised first, so texts are encoded only once.

    The `max_broadcast_pairs` most frequent pairs use a broadcast join. Only links of the remaining pairs are shuffled,
    which keeps hot keys out of the shuffle. The threshold does not affect the result.
    """
    row_id = temp_column_name("row")
    saved = save_durable(aligned.withColumn(row_id, F.monotonically_increasing_id()))
    pairs = save_durable(count_id_pairs(saved).select("id_pair", "count", "is_best"))
    links = _join_pair_counts(
        saved.select(row_id, F.explode("id_pairs").alias("id_pair")),
        pairs,
        max_broadcast_pairs,
    )
    scores = links.groupBy(row_id).agg(
        F.count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    scored = (
        saved.drop("id_pairs", "n_best", "count_sum")
        .join(scores, row_id, "left")
        .drop(row_id)
    )
    return scored.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}
    )


def _join_pair_counts(
    links: DataFrame, pairs: DataFrame, max_broadcast_pairs: int
) -> DataFrame:
    if pairs.count() <= max_broadcast_pairs:
        return links.join(F.broadcast(pairs), "id_pair")
    hot_pairs = F.broadcast(
        save_durable(
            pairs.orderBy(F.desc("count"), "id_pair").limit(max_broadcast_pairs)
        )
    )
    rare_links = links.join(hot_pairs, "id_pair", "left_anti").join(pairs, "id_pair")
    return links.join(hot_pairs, "id_pair").unionByName(rare_links)


def _align_batches(
    definitions: Broadcast,
    link: str,
    outputs: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "text"):
        encoder = get_or_build(definitions, PairedEncoder)
        encoded = pa.record_batch(
            [docs["doc_id"], *encoder.encode(docs["text"])],
            ["doc_id", "a_ids", "b_ids"],
        )
        for batch in slice_batches([encoded], "a_ids", _TOKEN_BATCH_SIZE):
            aligned = _Alignment(batch["a_ids"], batch["b_ids"], encoder, link)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | {name: getattr(aligned, name) for name in outputs}
            )


class _Alignment:
    """Token alignment for a batch of concatenated texts.

    Both sides encode the same bytes, so no link or group crosses a text boundary. Each output is exposed as an
    attribute and computed on demand.
    """

    def __init__(
        self,
        a_ids: pa.ListArray,
        b_ids: pa.ListArray,
        encoder: PairedEncoder,
        link: str,
    ) -> None:
        self.a_ids, self.b_ids = a_ids, b_ids
        self.n_a, self.n_b = (
            ids.value_lengths().to_numpy().astype(np.int64) for ids in (a_ids, b_ids)
        )
        self._a = flatten_lists(a_ids)
        self._b = flatten_lists(b_ids)
        self._a_texts, self._b_texts = lengths_to_offsets(self.n_a), lengths_to_offsets(
            self.n_b
        )
        self._ids_n = max(len(encoder.a_lengths), len(encoder.b_lengths))

        a_offsets = lengths_to_offsets(encoder.a_lengths[self._a])
        b_offsets = lengths_to_offsets(encoder.b_lengths[self._b])
        overlaps = _entries(
            Csr.of_ranges(a_offsets) @ Csr.of_ranges(b_offsets).transposed()
        )
        end_indices = np.flatnonzero(
            a_offsets[overlaps[0] + 1] == b_offsets[overlaps[1] + 1]
        )
        end_links = [column[end_indices] for column in overlaps]
        self._a_groups, self._b_groups = (
            np.concatenate([[0], indices + 1]) for indices in end_links[:2]
        )
        if link == "group":
            self._links = _entries(
                Csr.of_ranges(self._a_groups).transposed()
                @ Csr.of_ranges(self._b_groups)
            )
        else:
            self._links = end_links if link == "end" else overlaps

    @cached_property
    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._a_groups, self._a_texts))

    @cached_property
    def n_links(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._links[0], self._a_texts))

    @property
    def groups(self) -> pa.ListArray:
        return self._by_text(
            self.n_groups, ["a_end", "b_end"], self._a_groups[1:], self._b_groups[1:]
        )

    @property
    def links(self) -> pa.ListArray:
        return self._by_text(self.n_links, ["a", "b", "weight"], *self._links)

    @property
    def id_pairs(self) -> pa.ListArray:
        a, b, _ = self._links
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.n_links),
            self._a[a].astype(np.int64) << 32 | self._b[b],
        )

    @property
    def notation(self) -> pa.Array:
        a_starts = self._a_groups[:-1]
        b_starts = self._b_groups[:-1]
        offsets = self._a_texts + self._b_texts
        token_ids = np.empty(offsets[-1], np.int32)
        token_ids[
            np.arange(len(self._a)) + np.repeat(b_starts, np.diff(self._a_groups))
        ] = self._a
        token_ids[
            np.arange(len(self._b))
            + np.repeat(self._a_groups[1:], np.diff(self._b_groups))
        ] = self._b
        separators = np.zeros(len(token_ids), np.int32)
        separators[self._a_groups[1:] + b_starts] = _SEPARATORS.index("|")
        separators[a_starts + b_starts] = _SEPARATORS.index(";")
        separators[offsets[offsets < len(token_ids)]] = _SEPARATORS.index("")
        id_strings = _build_id_strings(self._ids_n).take(
            separators * self._ids_n + token_ids
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, id_strings), "")

    def _by_text(
        self, counts: np.ndarray, names: list[str], *columns: np.ndarray
    ) -> pa.ListArray:
        """Build a struct list per text, making the first two columns (A and B token indices) relative to that text."""
        a, b, *others = columns
        rebased = [
            a - np.repeat(self._a_texts[:-1], counts),
            b - np.repeat(self._b_texts[:-1], counts),
            *others,
        ]
        structs = pa.StructArray.from_arrays(
            [column.astype(np.int32) for column in rebased], names
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), structs)


def _entries(matrix: Csr) -> list[np.ndarray]:
    return [matrix.rows(), matrix.columns, matrix.values]


@lru_cache(maxsize=1)
def _build_id_strings(ids_n: int) -> pa.Array:
    return pa.array(
        f"{separator}{token_id}"
        for separator in _SEPARATORS
        for token_id in range(ids_n)
    )
