"""Range partitioning to co-locate equal fingerprints, for corpora with one fingerprint per word.

The 64-bit fingerprint space is split into enough equal ranges (fragments) for each to fit in a task's memory. Entries
are shuffled as arrays, with one row per text slice and fragment, which is much cheaper than one row per entry.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import map_slices

FRAGMENT_TEXT_BYTES = 8 << 20

Entries = tuple[np.ndarray, dict[str, np.ndarray]]


def map_fragments(
    docs: DataFrame,
    text_bytes: int,
    get_entries: Callable[[pa.RecordBatch], Entries],
    entry_types: dict[str, str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Extract entries from (doc_id, text) rows, partition them by fingerprint, and apply `func` to each fragment.

    `text_bytes` is the total size of the texts and determines the number of fragments.

    `get_entries` returns a slice's fingerprints and, for each name in `entry_types`, one value per fingerprint. `func`
    receives those values as list columns, plus a `count` column that pre-aggregates duplicates within each slice:

    1   the fingerprint is unique within its slice
    2   the first of two or more occurrences
    0   a later occurrence, already represented by a 2. These known duplicates are spread evenly over all fragments to
        avoid skew, so a passage found in every document reaches its own fragment only once per slice.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_fragments = max(math.ceil(text_bytes / FRAGMENT_TEXT_BYTES), n_partitions)
    fields = ", ".join(
        f"{name} array<{data_type}>"
        for name, data_type in {**entry_types, "count": "byte"}.items()
    )
    # Sort so that a retried task produces the same slices and routes every entry to the same fragment.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    entries = map_slices(
        sorted_docs,
        lambda batch: _partition_entries(*get_entries(batch), n_fragments),
        f"fragment int, {fields}",
    )
    return (
        entries.repartitionById(n_fragments, "fragment")
        .groupBy("fragment")
        .applyInArrow(func, schema)
    )


def collect_per_document(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Collect the values of each `doc_id` into a sorted array, whose size is bounded by the document's word count."""
    # Each task holds only a few values per document, so map-side aggregation would not help.
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(value_col)).alias(output_col))
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def _partition_entries(
    fingerprints: np.ndarray, values: dict[str, np.ndarray], n_fragments: int
) -> pa.RecordBatch:
    order = np.argsort(fingerprints, kind="stable")
    starts = run_starts(fingerprints[order])
    counts = np.zeros(len(order), np.int8)
    counts[order[starts]] = np.minimum(np.diff(starts, append=len(order)), 2)

    fragments = (
        (fingerprints >> np.uint64(32)) * np.uint64(n_fragments) >> np.uint64(32)
    ).astype(np.int32)
    duplicates = np.flatnonzero(counts == 0)
    salt = int(fingerprints.sum()) % n_fragments
    fragments[duplicates] = (
        salt + np.arange(len(duplicates)) * n_fragments // max(len(duplicates), 1)
    ) % n_fragments

    order = np.argsort(fragments.astype(np.min_scalar_type(n_fragments)), kind="stable")
    starts = run_starts(fragments[order])
    offsets = np.append(starts, len(order))
    columns = {**values, "count": counts}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in columns.items()
    }
    return pa.record_batch({"fragment": fragments[order[starts]], **list_columns})
