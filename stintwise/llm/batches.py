"""Running NumPy and Arrow code in tasks, on slices of rows whose size is bounded in bytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stintwise.workspace import distribute_library

SLICE_BYTES = 2 << 20
_Built = TypeVar("_Built")
_worker_cache = WeakKeyDictionary()


def get_or_build(source: Broadcast, build: Callable[..., _Built]) -> _Built:
    """`build(source.value)`, which a worker keeps from task to task and lets go when it turns to other work."""
    if source not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[source] = build(source.value)
    return _worker_cache[source]


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `size` bytes of text, or as many token ids, besides its last row."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[text_column].type)
            else pc.binary_length
        )
        sizes = length(batch[text_column]).fill_null(0).to_numpy().astype(np.int64)
        _, firsts, lengths = np.unique(
            (sizes.cumsum() - sizes) // size, return_index=True, return_counts=True
        )
        yield from map(batch.slice, firsts, lengths)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    text_column: str = "text",
) -> DataFrame:
    """Apply `function` to each slice of `rows`."""
    distribute_library(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: map(function, slice_batches(batches, text_column)), schema
    )


def utf8_values(texts: pa.Array) -> list[bytes]:
    """The texts as bytes, with null as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all the lists, end to end."""
    return pc.list_flatten(lists).to_numpy()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
