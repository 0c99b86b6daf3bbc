"""Byte-level BPE encoding and decoding for DataFrames of text.

Rows are independent, so no shuffle is needed. Only the vocabulary is broadcast, and it does not grow with the corpus.
Each worker caches its transducer and previously encoded pieces across tasks, both up to a fixed size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.batches import (
    get_or_build,
    map_slices,
    lengths_to_offsets,
    utf8_values,
)
from stintwise.llm.columns import temp_column_name
from stintwise.llm.piece_cache import ID_LISTS, PieceCache
from stintwise.llm.transducer import MergeTransducer, derive_merges, read_ranks
from stintwise.llm.utf8 import Utf8StreamDecoder

# GPT-2's pre-tokenization pattern. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_BATCH_SIZE = 1 << 14
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class BytePairCodec:
    """Encodes and decodes columns using the vocabulary in a rank file, without special tokens.

    Rows are processed independently and never truncated. Duplicate rows and nulls in other columns are preserved, and
    empty input returns an empty DataFrame. Output columns overwrite input columns of the same name.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        ranks = read_ranks(ranks_path)
        self._vocabulary = spark.sparkContext.broadcast(
            (ranks, derive_merges(ranks), pattern)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace `text` with its token `ids`. Null or empty text yields an empty array."""
        return self._convert(
            df,
            "text string",
            "ids array<int>",
            lambda codec, texts: [codec.encode(texts)],
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace `ids` with the decoded `text`. Null arrays count as empty; unknown ids and bad UTF-8 yield U+FFFD."""
        return self._convert(
            df, "ids array<int>", "text string", lambda codec, ids: [codec.decode(ids)]
        )

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Like `encode`, but also decode the ids into a `decoded` column in the same pass."""

        def encode_and_decode(codec: LocalCodec, texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        return self._convert(
            df, "text string", "ids array<int>, decoded string", encode_and_decode
        )

    def _convert(
        self,
        df: DataFrame,
        input_ddl: str,
        output_ddl: str,
        func: Callable[..., list[pa.Array]],
    ) -> DataFrame:
        (name, data_type), outputs, vocabulary = (
            input_ddl.split(),
            StructType.fromDDL(output_ddl),
            self._vocabulary,
        )
        inputs = df.withColumn(
            temp_column_name(name), F.col(name).try_cast(data_type)
        ).drop(name, *outputs.names)
        renamed = inputs.toDF(*(f"column_{i}" for i in range(len(inputs.columns))))
        schema = StructType(renamed.schema.fields[:-1] + outputs.fields)

        def convert_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
            *passthrough, values = batch.columns
            codec = get_or_build(vocabulary, lambda args: LocalCodec(*args))
            return pa.record_batch([*passthrough, *func(codec, values)], schema.names)

        return map_slices(renamed, convert_slice, schema, renamed.columns[-1]).toDF(
            *inputs.columns[:-1], *outputs.names
        )


class LocalCodec:
    """Worker-side implementation of `BytePairCodec`."""

    def __init__(
        self, ranks: dict[bytes, int], merges: dict[int, tuple[int, int]], pattern: str
    ) -> None:
        self._ranks = ranks
        self._merges = merges
        self._pattern = regex.compile(pattern)

    @cached_property
    def _pieces(self) -> PieceCache:
        transducer = MergeTransducer(self._ranks, self._merges)
        return PieceCache(
            lambda misses: pa.array(map(transducer.encode, misses), ID_LISTS)
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id. The last entry is the fallback for out-of-vocabulary ids."""
        by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_id.get(rank, _REPLACEMENT_BYTES) for rank in range(max(by_id) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        matches = (
            self._pattern.findall(text.decode(errors="replace"), concurrent=False)
            for text in utf8_values(texts)
        )
        pieces = pa.chunked_array(
            [pa.array(text_pieces, pa.string()) for text_pieces in matches], pa.string()
        )
        return self._pieces.encode(
            pieces.combine_chunks(),
            lengths_to_offsets([len(chunk) for chunk in pieces.chunks]),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()

        def decode_range(start: int, end: int) -> str:
            chunks = (
                ids[i : min(i + _DECODE_BATCH_SIZE, end)]
                for i in range(start, end, _DECODE_BATCH_SIZE)
            )
            return "".join(self.decode_stream(chunks))

        return pa.array(map(decode_range, offsets, offsets[1:]), pa.string())

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of token ids, emitting characters as soon as they are complete."""
        decoder = Utf8StreamDecoder()
        tokens = self._tokens
        for ids in chunks:
            token_bytes = tokens.take(
                np.minimum(np.asarray(ids, np.int32).view(np.uint32), len(tokens) - 1)
            )
            yield decoder.feed(
                token_bytes.buffers()[2][: token_bytes.total_values_length].to_pybytes()
            )
        yield decoder.close()
