"""Exact substring deduplication across a corpus, with a count-min sketch prefilter.

First pass: each text slice produces a sparse count-min sketch, with a 32-bit address and a count per window. Sketches
are merged and queried per fragment, so the merged sketch scales with the corpus and stays distributed. It can only
overestimate, so there are no false negatives.

Second pass: only the candidate windows are reread and grouped by a 128-bit digest of their words. Singleton groups are
false positives. The texts are shuffled once, and that shuffle is reused for both this pass and span removal.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import flatten_lists, map_slices, utf8_values
from stintwise.llm.columns import (
    select_id_and_text,
    let,
    dedup_by_doc_id,
    temp_column_name,
)
from stintwise.llm.fragments import Entries, collect_per_document, map_fragments
from stintwise.llm.scratch import save_durable
from stintwise.llm.word_arrays import fingerprint_windows, hash_words

WINDOW_WORDS = 35
CELLS_PER_WINDOW = 6.0

# One odd multiplier for each row of the sketch: the first three 64-bit primes of xxHash.
_ROW_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    cells_per_window: float = CELLS_PER_WINDOW,
) -> DataFrame:
    """Return `doc_id` and `spans` (zero-based word ranges [`start`, `end`)) for documents with repeated passages.

    A window is `window_words` consecutive words. It is repeated if the same words occur at any other position in any
    document, ignoring whitespace differences. A span is a maximal run of words covered by repeated windows. All
    occurrences are reported, including the first. Lowering `cells_per_window` narrows the sketch, which saves memory
    and produces more false positives without changing the result.

    Null texts, empty texts and texts shorter than a window have no spans; long texts are not truncated. Null and
    duplicate ids are resolved by `dedup_by_doc_id`, so a duplicate row does not count as a repeated passage. Other
    columns are ignored. Empty input yields an empty result.
    """
    spans_df = _with_spans(
        select_id_and_text(dedup_by_doc_id(docs)),
        window_words,
        cells_per_window,
        "spans",
    )
    return spans_df.select("doc_id", "spans").where(F.size("spans") > 0)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each `text` and add the removed word count as `n_removed`.

    Each span is removed with its trailing whitespace; all other whitespace is preserved. Texts without repeats,
    including nulls, are unchanged. Other columns are preserved, but an existing `n_removed` column is replaced.
    """
    return _remove_spans(docs, window_words, "n_removed")


def drop_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Like `remove_repeated_passages`, but keep only the input columns and drop documents emptied by the removal."""
    removed_col = temp_column_name("removed")
    cleaned_df = _remove_spans(docs, window_words, removed_col)
    return cleaned_df.where((F.col(removed_col) == 0) | (F.col("text") != "")).drop(
        removed_col
    )


def find_candidate_windows(
    texts: DataFrame, window_words: int, cells_per_window: float
) -> DataFrame:
    """Run the first pass: return each `doc_id` with the `starts` of windows whose estimated count is at least 2."""
    candidates_df = map_fragments(
        texts,
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0,
        partial(_sketch_entries, window_words),
        {"address": "int", "doc_id": "long", "start": "int"},
        lambda fragment: _merge_and_estimate(fragment, cells_per_window),
        "doc_id long, start int",
    )
    return collect_per_document(candidates_df, "start", "starts")


def _with_spans(
    docs: DataFrame, window_words: int, cells_per_window: float, output_col: str
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    candidates_col = temp_column_name("suspected")
    false_positives_col = temp_column_name("lone")
    candidates_df = save_durable(
        find_candidate_windows(select_id_and_text(docs), window_words, cells_per_window)
    )
    joined_df = docs.join(
        candidates_df.toDF("doc_id", candidates_col), "doc_id", "left"
    )
    starts = F.coalesce(candidates_col, F.array())

    text = F.when(F.size(starts) > 0, F.col("text").cast("string"))
    digest_input_df = joined_df.select(F.col("doc_id").cast("long"), text, starts).toDF(
        "doc_id", "text", "starts"
    )
    schema = "high long, low long, doc_id long, start int"
    digests_df = map_slices(
        digest_input_df, partial(_digest_windows, window_words), schema
    )
    counts_df = digests_df.groupBy("high", "low").agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )
    false_positives_df = collect_per_document(
        counts_df.where("count = 1"), "start", false_positives_col
    )
    confirmed_starts = F.array_except(
        starts, F.coalesce(false_positives_col, F.array())
    )
    spans = let(
        confirmed_starts,
        lambda window_starts: _merge_windows(window_starts, window_words),
    )
    return joined_df.join(false_positives_df, "doc_id", "left").select(
        docs["*"], spans.alias(output_col)
    )


def _sketch_entries(window_words: int, docs: pa.RecordBatch) -> Entries:
    rows, starts, fingerprints = fingerprint_windows(
        *hash_words(docs["text"]), window_words
    )
    doc_ids = docs["doc_id"].to_numpy()[rows]
    return fingerprints, {
        "address": fingerprints.astype(np.int32),
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
    }


def _merge_and_estimate(sketches: pa.Table, cells_per_window: float) -> pa.Table:
    addresses = flatten_lists(sketches["address"]).astype(np.uint64)
    counts = flatten_lists(sketches["count"]).astype(np.uint32)
    width = np.uint64(len(counts) * cells_per_window + 1)
    estimates = np.full(len(counts), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = (
            (addresses * multiplier >> np.uint64(32)) * width >> np.uint64(32)
        ).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    is_candidate = (estimates > 1) | (counts == 0)
    return pa.table(
        {
            name: flatten_lists(sketches[name])[is_candidate]
            for name in ("doc_id", "start")
        }
    )


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    boundaries = np.flatnonzero(
        np.diff(_IS_WORD_BYTE[np.frombuffer(b" " + text + b" ", np.uint8)])
    )
    return boundaries[::2], boundaries[1::2]


def _digest_windows(window_words: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    digests = []
    for text, candidate_starts in zip(utf8_values(docs["text"]), docs["starts"]):
        if not text:
            continue
        text = b" ".join(text.split())
        starts = candidate_starts.values.to_numpy()
        word_starts, word_ends = _word_bounds(text)
        windows = map(
            slice,
            word_starts[starts].tolist(),
            word_ends[starts + window_words - 1].tolist(),
        )
        digests.append(
            b"".join(map(xxhash.xxh3_128_digest, map(text.__getitem__, windows)))
        )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    doc_ids = np.repeat(
        docs["doc_id"].to_numpy(), docs["starts"].value_lengths().to_numpy()
    )
    return pa.record_batch(
        {"high": high, "low": low, "doc_id": doc_ids, "start": docs["starts"].flatten()}
    )


def _merge_windows(starts: Column, window_words: int) -> Column:
    """Merge overlapping or adjacent windows into spans."""
    default = F.lit(True)
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(
            start - F.get(starts, i - 1) > window_words, default
        ),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(
            F.get(starts, i + 1) - start > window_words, default
        ),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(first, last + window_words),
    ).cast(_SPANS_TYPE)


def _remove_spans(docs: DataFrame, window_words: int, removed_col: str) -> DataFrame:
    spans_col = temp_column_name("spans")
    spans_df = _with_spans(
        dedup_by_doc_id(docs), window_words, CELLS_PER_WINDOW, spans_col
    )
    num_removed = F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    # Mark the UDF nondeterministic so a downstream filter on the text reuses its result instead of re-evaluating it.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts, "binary"
    ).asNondeterministic()
    text = remove_spans_udf(F.col("text").cast("binary"), spans_col).cast("string")
    return spans_df.withColumns({"text": text, removed_col: num_removed}).drop(
        spans_col
    )


def _remove_spans_from_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes | None, spans: list[dict]) -> bytes | None:
        if not spans:
            return text
        word_starts = np.append(_word_bounds(text)[0], len(text))
        boundaries = [
            0,
            *(word_starts[span[field]] for span in spans for field in ("start", "end")),
            len(text),
        ]
        cleaned_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return cleaned_text if cleaned_text.strip() else b""

    return pa.array(
        map(remove_from_text, texts.to_pylist(), span_lists.to_pylist()), pa.binary()
    )
