"""Per-worker cache of token ids by word, since a small set of frequent words makes up most of a corpus."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stintwise.llm.batches import utf8_values

ID_LISTS = pa.list_(pa.int32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class PieceCache:
    """Encodes texts that are pre-tokenized into independent pieces, calling `encode_new` only for cache misses.

    Above `max_bytes`, the least frequently used pieces are evicted. Eviction affects speed but not results.
    """

    def __init__(
        self,
        encode_new: Callable[[list[bytes]], pa.ListArray],
        max_bytes: int = 24 << 20,
    ) -> None:
        self._encode_new = encode_new
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)
        self._hits = np.zeros(0, np.int32)

    def encode(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given a flattened array of pieces and each text's offset into it."""
        dict_encoded = pieces.cast(pa.string()).dictionary_encode()
        cache_indices = self._rows_of(dict_encoded.dictionary)
        ids_per_piece = self._ids.take(cache_indices).take(dict_encoded.indices)
        self._shrink()
        # Growing the arrays frees their old buffers, which Arrow's memory pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(offsets), ids_per_piece.values
        )

    def _rows_of(self, unique_pieces: pa.Array) -> np.ndarray:
        # Build the hash table on the input pieces, the much smaller side, and probe it with the cached pieces.
        matches = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = unique_pieces.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
                len(misses)
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_new(utf8_values(misses))]
            )
            self._pieces = pa.concat_arrays([self._pieces, misses])
            self._hits = np.pad(self._hits, (0, len(misses)))
        self._hits[cache_indices] += 1
        return cache_indices

    def _shrink(self) -> None:
        while (
            len(self._hits) and self._pieces.nbytes + self._ids.nbytes > self._max_bytes
        ):
            keep_indices = np.argsort(self._hits, kind="stable")[
                len(self._hits) // 4 + 1 :
            ]
            self._pieces, self._ids, self._hits = (
                self._pieces.take(keep_indices),
                self._ids.take(keep_indices),
                self._hits[keep_indices],
            )
