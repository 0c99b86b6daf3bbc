import io
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from stintwise.llm.piece_cache import resolve_tokenizer_path
from stintwise.llm.planes import ID_TYPE, PlaneReader, PlaneWriter
from stintwise.llm.queries import WORD_TOKENIZER, token_file_round_trip
from stintwise.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    generate_words,
    read_sample_rows,
    table,
    add_conflicting_columns,
)


def serialize_token_ids(ids: np.ndarray, chunk_ids: int) -> bytes:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, chunk_ids)
    for batch in np.array_split(ids, 3):
        writer.append(batch)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("ids_n", [0, 1, 8, 9, 30])
def test_all_ranges_round_trip(ids_n):
    ids = np.random.default_rng(7).integers(0, 2**32, ids_n)
    reader = PlaneReader(io.BytesIO(serialize_token_ids(ids, chunk_ids=8)))
    for start in range(ids_n + 1):
        for end in range(start, ids_n + 1):
            assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(ids_n, 1)


def test_unused_byte_planes_add_minimal_overhead_and_corruption_is_detected():
    content = serialize_token_ids(
        np.random.default_rng(7).integers(0, 256, 100_000), chunk_ids=1 << 16
    )
    assert len(content) < 101_000
    with pytest.raises(ValueError, match="not a finished file"):
        PlaneReader(io.BytesIO(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(content[:500] + b"damage" + content[506:])).read(0, 1)


def test_job_round_trip_matches_full_text_tokenization(
    spark, tmp_path, tiny_dir, output_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(tiny_dir)),
        " ".join(generate_words(1, 30_000)),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in enumerate(texts, start=-3):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    shuffled = random.Random(7).sample(list(enumerate(texts, start=-3)), len(texts))
    assert (
        sorted(
            token_file_round_trip(
                spark, write_data_dir(tmp_path, shuffled), output_dir
            ).collect()
        )
        == expected
    )
    assert len(list(Path(output_dir, "ids").iterdir())) == 3


def test_writes_null_and_duplicate_rows_and_ignores_orphan_file(spark, tmp_path):
    token_dir = str(tmp_path / "a folder")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    docs_df = add_conflicting_columns(
        table(spark, [(2, " a  b"), (2, " a  b"), (None, "c"), (1, None)]),
        "start",
        "ids",
        "file",
    )
    write_token_files(
        docs_df, token_dir, TokenizerConfig(tokenizer_path, end_id=70_000), chunk_ids=2
    )
    Path(token_dir, "ids", "0000000000-lost-attempt.ids").write_bytes(b"half a file")

    rows = sorted(
        read_token_files(spark, token_dir).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.start) for row in rows] == [
        (None, 0),
        (1, 2),
        (2, 3),
        (2, 7),
    ]
    assert np.frombuffer(rows[-1].ids, ID_TYPE).tolist() == [
        *Tokenizer.from_file(tokenizer_path).encode(" a  b").ids,
        70_000,
    ]


def test_empty_input(spark, tmp_path):
    assert token_file_round_trip(spark, write_data_dir(tmp_path, [])).collect() == []


def test_words_punctuation_and_unicode_match_full_text_tokenization(spark, tmp_path):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    fragments = [
        *"   \n.,:;!?'aZ9é漢Σ@[`{\xa0",
        "the",
        "'s",
        "e\u0301",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=9)) for _ in range(3000)] + [
        "İstanbul, aİb"
    ]
    encoded = (
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], ID_TYPE)
        for text in texts
    )
    rows = sorted(
        token_file_round_trip(
            spark, write_data_dir(tmp_path, enumerate(texts))
        ).collect()
    )
    assert [row.ids_crc32 for row in rows] == list(map(zlib.crc32, encoded))
