"""Vectorised word splitting and 64-bit n-gram fingerprints for batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stintwise.llm.batches import lengths_to_offsets, utf8_values

# 2^64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and the offsets that delimit each text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def split_trailing_punctuation(
    words: pa.Array, offsets: np.ndarray, punctuation: str
) -> tuple[pa.Array, np.ndarray]:
    """Split off each word's last character if it is in `punctuation` and follows an ASCII letter.

    Takes and returns words and offsets in the format of `split_words`. `punctuation` must be ASCII.
    """
    if not (punctuation and len(words)):
        return words, offsets
    words = words.cast(pa.string())
    _, byte_offsets, data = words.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[words.offset :][
        : len(words) + 1
    ]
    chars = np.frombuffer(data, np.uint8)
    last_pos = byte_offsets[1:] - 1
    follows_letter = ((chars[last_pos - 1] | 0x20) - ord("a") < 26) & (
        last_pos > byte_offsets[:-1]
    )
    split_mask = follows_letter & np.isin(
        chars[last_pos], list(punctuation.encode("ascii"))
    )
    byte_offsets = np.insert(
        byte_offsets, np.flatnonzero(split_mask) + 1, last_pos[split_mask]
    )
    tokens = pa.StringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), data
    )
    return tokens, offsets + lengths_to_offsets(split_mask)[offsets]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts with `split_words`, returning a 64-bit hash of each word and the per-text offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, utf8_values(encoded.dictionary)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()], offsets


def fingerprint_runs(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the fingerprint of every n-gram of `ngram_size` words, ignoring text boundaries."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    fingerprints = np.zeros(num_ngrams, np.uint64)
    for shift in range(ngram_size):
        fingerprints += hashes[shift : shift + num_ngrams]
        fingerprints *= _MULTIPLIER
    return fingerprints


def fingerprint_windows(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, starting word position and fingerprint of every n-gram within a single text."""
    ngram_counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    rows = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    starts = np.arange(len(rows)) - lengths_to_offsets(ngram_counts)[rows]
    return rows, starts, fingerprint_runs(hashes, ngram_size)[offsets[rows] + starts]
