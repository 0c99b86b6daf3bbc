"""Sparse TF-IDF text vectors over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import slice_batches, utf8_values
from stintwise.llm.sparse import Csr
from stintwise.workspace import distribute_library

TEXT_BATCH_BYTES = 1 << 18
_CHAR_BATCH_SIZE = 1 << 15
# 2^32 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgrams:
    """Hashes character n-grams (n = 1 to `longest`) of lowercased, space-padded text into `2^hash_bits` features."""

    longest: int = 3
    hash_bits: int = 18

    @property
    def features_n(self) -> int:
        return 1 << self.hash_bits

    def counts(self, texts: pa.Array) -> Csr:
        """Return the feature counts of each text. Requires at least one text."""
        padded = [
            f" {text.decode(errors='replace').lower()} " for text in utf8_values(texts)
        ]
        chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        index_dtype = np.min_scalar_type(len(padded) << self.hash_bits)
        row_offsets = np.repeat(
            np.arange(len(padded), dtype=index_dtype) << self.hash_bits,
            list(map(len, padded)),
        )
        chunks = (
            slice(i, i + _CHAR_BATCH_SIZE + self.longest - 1)
            for i in range(0, len(chars), _CHAR_BATCH_SIZE)
        )
        indices, counts = map(
            np.concatenate,
            zip(*(self._count(chars[chunk], row_offsets[chunk]) for chunk in chunks)),
        )
        return Csr.of_cells(
            indices.astype(np.int64), counts, len(padded), self.features_n
        )

    def vectors(self, texts: pa.Array, idf: np.ndarray) -> Csr:
        """Return L2-normalised `(1 + log count) * idf` vectors. Texts with no known features get a zero vector."""
        counts = self.counts(texts)
        weights = (1 + np.log(counts.values)) * idf[counts.columns]
        norms = np.sqrt(np.add.reduceat(weights * weights, counts.bounds[:-1]))
        return replace(
            counts,
            values=weights
            / np.repeat(np.where(norms > 0, norms, 1), np.diff(counts.bounds)),
        )

    def inverse_frequencies(self, docs: DataFrame) -> np.ndarray:
        """Compute each feature's smoothed inverse document frequency over `text`. Unseen features get 0."""
        distribute_library(docs.sparkSession)
        partial_counts = docs.select("text").mapInArrow(
            self._frequencies, "feature long, docs_n long"
        )
        totals = (
            partial_counts.groupBy("feature")
            .agg(F.sum("docs_n").alias("docs_n"))
            .toArrow()
        )
        features, doc_freqs = (column.to_numpy() for column in totals.columns)
        idf = np.zeros(self.features_n)
        # Every text is padded with a space, so the maximum document frequency equals the document count.
        idf[features] = 1 + np.log((1 + doc_freqs.max(initial=0)) / (1 + doc_freqs))
        return idf

    def _count(
        self, chars: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.zeros(_CHAR_BATCH_SIZE, np.uint32)
        indices = []
        for offset in range(min(self.longest, len(chars))):
            n_starts = min(len(hashes), len(chars) - offset)
            hashes = hashes[:n_starts]
            hashes = (
                (hashes ^ hashes >> 15) + chars[offset : offset + n_starts] + 1
            ) * _MULTIPLIER
            in_same_text = (
                row_offsets[:n_starts] == row_offsets[offset : offset + n_starts]
            )
            indices.append(
                (row_offsets[:n_starts] | hashes >> (32 - self.hash_bits))[in_same_text]
            )
        return np.unique(np.concatenate(indices), return_counts=True)

    def _frequencies(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(self.features_n, np.int64)
        for batch in slice_batches(batches, "text", TEXT_BATCH_BYTES):
            np.add.at(doc_freqs, self.counts(batch["text"]).columns, 1)
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "docs_n": doc_freqs[features]})
