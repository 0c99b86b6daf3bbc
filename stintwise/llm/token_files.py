"""Read and write a corpus as binary token id files, ordered by `doc_id`.

    ids/         one file in the `planes` format per range partition of documents
    documents/   Parquet: each document's `file`, `offset` within that file and `n_tokens`
    files/       Parquet: each `file` and its global token offset, `file_start`

Each task attempt writes to a unique file name, and a file is valid only if the committed tables reference it. Executor
loss or speculative execution can therefore leave orphan files but cannot corrupt the corpus. `files` is written last.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stintwise.llm.batches import (
    SLICE_BYTES,
    get_or_build,
    flatten_lists,
    lengths_to_offsets,
    slice_batches,
    utf8_values,
)
from stintwise.llm.columns import select_id_and_text
from stintwise.llm.piece_cache import ID_LISTS, PieceCache
from stintwise.llm.planes import CHUNK_IDS, PlaneReader, PlaneWriter
from stintwise.llm.scratch import STEP_SETTINGS
from stintwise.llm.word_arrays import split_trailing_punctuation, split_words
from stintwise.session import override_settings
from stintwise.workspace import arrow_uri, distribute_library

_DOCUMENTS_SCHEMA = "doc_id long, file string, offset long, n_tokens long"
_FILES_SCHEMA = "file string, file_start long"
_READ_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_WORD_BATCH_SIZE = 2048
_CACHE_BYTES = 64 << 20
_TEXT_BYTES_AT_ONCE = 4 << 20


@dataclass(frozen=True)
class TokenizerConfig:
    """Tokenization settings. The tokenizer itself adds no special tokens.

    Attributes:
        path: Path to a `tokenizers` JSON file.
        end_id: End-of-document token id, appended to every document.
        by_word: Encode each distinct word once. Requires a tokenizer that drops whitespace and never merges across it.
        parted_marks: ASCII punctuation that the tokenizer also splits from a preceding letter. Splitting it off first
            reduces the number of distinct words.
    """

    path: str
    end_id: int
    by_word: bool = False
    parted_marks: str = ""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenization: TokenizerConfig,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Tokenize each row's `text` into `folder`, which must be accessible to all executors and contain no corpus yet.

    Null or empty text produces only the end id, and long text spans as many chunks as needed. Every row is written:
    null ids sort first, and duplicate ids are ordered by text hash. Other columns are ignored. Empty input yields a
    corpus with no token files.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenization.path).read_text(encoding="utf-8")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_range,
        arrow_uri(spark, f"{folder}/ids"),
        definition,
        tokenization,
        chunk_ids,
    )
    with override_settings(spark, STEP_SETTINGS):
        sorted_df.mapInArrow(write_partition, _DOCUMENTS_SCHEMA).write.parquet(
            f"{folder}/documents"
        )

    sizes_df = (
        _table(spark, folder, "documents", _DOCUMENTS_SCHEMA)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("ids_n"))
    )
    file_start = F.sum("ids_n").over(Window.orderBy("file")) - F.col("ids_n")
    sizes_df.select("file", file_start.alias("file_start")).write.parquet(
        f"{folder}/files"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tokenized corpus as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
    """
    distribute_library(spark)
    index_df = _table(spark, folder, "documents", _DOCUMENTS_SCHEMA).join(
        _table(spark, folder, "files", _FILES_SCHEMA), "file"
    )
    index_df = index_df.select(
        "file",
        "offset",
        "n_tokens",
        "doc_id",
        (F.col("file_start") + F.col("offset")).alias("start"),
    )
    # The index is much smaller than the token data it references, so its size must not determine parallelism.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = index_df.repartition(num_partitions, "file").sortWithinPartitions(
        "file", "offset"
    )
    read_partition = partial(_read_ranges, arrow_uri(spark, f"{folder}/ids"))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def _build_text_encoder(
    definition: str, tokenization: TokenizerConfig
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    if tokenization.by_word:
        cache = PieceCache(_WordEncoder(tokenizer).encode, _CACHE_BYTES)
        return lambda texts: cache.encode(
            *split_trailing_punctuation(*split_words(texts), tokenization.parted_marks)
        )
    return lambda texts: pa.array(
        [encode(text.decode(errors="replace")).ids for text in utf8_values(texts)],
        ID_LISTS,
    )


class _WordEncoder:
    """Encodes words in batches, producing one list of token ids per word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._tokenizer = tokenizer
        self._word_ends = [
            idx
            for token, idx in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        self._ends_word = np.isin(
            np.arange(tokenizer.get_vocab_size()), self._word_ends
        )

    def encode(self, pieces: list[bytes]) -> pa.ListArray:
        words = np.array([piece.decode(errors="replace") for piece in pieces], object)
        is_joinable = np.fromiter(map(str.isalpha, words), bool) & bool(self._word_ends)
        encoded_batches = [
            encode(subset[start : start + _WORD_BATCH_SIZE].tolist())
            for subset, encode in (
                (words[~is_joinable], self._apart),
                (words[is_joinable], self._joined),
            )
            for start in range(0, len(subset), _WORD_BATCH_SIZE)
        ]
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.argsort(is_joinable, kind="stable"), kind="stable")
        )

    def _apart(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.int32())
        )

    def _joined(self, words: list[str]) -> pa.ListArray:
        """Encode the words as a single string without offset tracking, which is a third faster.

        Falls back to `_apart` if the number of end-of-word tokens does not match the number of words.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._apart(words)
        )


def _write_range(
    uri: str,
    definition: Broadcast,
    tokenization: TokenizerConfig,
    chunk_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sliced_batches = slice_batches(batches, "text", _TEXT_BYTES_AT_ONCE)
    first_batch = next(sliced_batches, None)
    if first_batch is None:
        return
    encode = get_or_build(
        definition, partial(_build_text_encoder, tokenization=tokenization)
    )
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    filename = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.ids"
    with file_system.open_output_stream(f"{folder}/{filename}") as stream:
        writer = PlaneWriter(stream, chunk_ids)
        for batch in chain([first_batch], sliced_batches):
            encoded = encode(batch["text"])
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            offsets = writer.ids_n + lengths_to_offsets(lengths + 1)[:-1]
            writer.append(
                np.insert(flatten_lists(encoded), lengths.cumsum(), tokenization.end_id)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": [filename] * len(batch),
                    "offset": offsets,
                    "n_tokens": lengths + 1,
                }
            )
        writer.finish()


def _read_ranges(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{folder}/{filename}") as stream:
            reader = PlaneReader(stream)
            for entry in file_entries:
                rows.append(
                    {
                        **entry,
                        "ids": reader.read(
                            entry["offset"], entry["n_tokens"]
                        ).tobytes(),
                    }
                )
                buffered_bytes += len(rows[-1]["ids"])
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
