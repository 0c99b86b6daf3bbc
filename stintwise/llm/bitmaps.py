"""Bitmap filter (Sandes et al., 2020): an upper bound on the overlap of two sets, using a few bits per element.

Each element flips one bit. Shared elements flip the same bits in both bitmaps, so every differing bit implies an
element in the symmetric difference.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.llm.batches import flatten_lists, lengths_to_offsets

_ELEMENTS_PER_WORD = 48


def build_bitmap(fingerprints: Column | str) -> Column:
    """Build a bitmap of 64-bit words from an array of distinct fingerprints. The word count is a power of two."""
    return F.arrow_udf(_build_bitmaps, "array<long>")(fingerprints)


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the symmetric difference size, XOR-folding the longer bitmap to match the shorter."""
    n_words = F.least(F.size(left), F.size(right))

    def fold_word(words: Column, index: Column) -> Column:
        indices = F.sequence(index, F.size(words) - 1, n_words)
        return F.aggregate(
            indices,
            F.lit(0).cast("long"),
            lambda acc, i: acc.bitwiseXOR(F.get(words, i)),
        )

    def add_hamming_distance(total: Column, index: Column) -> Column:
        return total + F.bit_count(
            fold_word(left, index).bitwiseXOR(fold_word(right, index))
        )

    return F.aggregate(
        F.sequence(F.lit(0), n_words - 1), F.lit(0), add_hamming_distance
    )


def _build_bitmaps(sets: pa.Array) -> pa.Array:
    sizes = sets.value_lengths().to_numpy()
    elements = flatten_lists(sets)
    n_words = 1 << np.ceil(np.log2(sizes // _ELEMENTS_PER_WORD + 1)).astype(np.int64)
    offsets = lengths_to_offsets(n_words)
    bits = elements >> 20
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        np.repeat(offsets[:-1], sizes) + (bits >> 6) % np.repeat(n_words, sizes),
        1 << bits % 64,
    )
    return pa.ListArray.from_arrays(offsets, words)
