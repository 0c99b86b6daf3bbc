import random
import weakref
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.llm.batches import get_or_build
from stintwise.llm.bpe import SPLIT_PATTERN, BytePairCodec, LocalCodec
from stintwise.llm.piece_cache import ID_LISTS, PieceCache, resolve_tokenizer_path
from stintwise.llm.queries import BYTE_PAIR_RANKS, byte_pair_round_trip
from stintwise.llm.transducer import MergeTransducer, derive_merges, read_ranks
from stintwise.llm.utf8 import Utf8StreamDecoder
from stintwise.llm.word_arrays import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    generate_words,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> tuple[dict, dict]:
    ranks = read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS))
    return ranks, derive_merges(ranks)


@pytest.fixture(scope="module")
def codec(vocabulary) -> LocalCodec:
    return LocalCodec(*vocabulary, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary[0], special_tokens={}
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text(" \n\t\x1c\x85\xa0'sa0=é")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == texts


def test_long_pieces_encode_with_bounded_lookahead_and_capped_transition_table(
    vocabulary, library
):
    rng = random.Random(4)
    pieces = [
        "".join(rng.choices(letters, k=2000))
        for letters in ("a", "ab", "-", "-=*", "01", "éß漢", "theinr")
    ]
    default = MergeTransducer(*vocabulary)
    capped = MergeTransducer(*vocabulary, max_transitions=7)
    for piece in pieces:
        assert (
            default.encode(piece.encode())
            == capped.encode(piece.encode())
            == library.encode_ordinary(piece)
        )
    assert default.lookahead < 300


def test_derive_merges_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        derive_merges({b"a": 0})
    with pytest.raises(ValueError, match="not a merge"):
        derive_merges(BYTE_VOCAB | {b"abc": 256})


def test_cache_eviction_does_not_change_ids():
    cache = PieceCache(
        lambda pieces: pa.array(map(list, pieces), ID_LISTS), max_bytes=500
    )
    for seed in (1, 2, 1):
        texts = [" ".join(generate_words(seed, 80)), "", "the end"]
        expected = [list(text.replace(" ", "").encode()) for text in texts]
        assert cache.encode(*split_words(pa.array(texts))).to_pylist() == expected


def test_worker_cache_entry_is_released_with_its_broadcast(spark):
    broadcast = spark.sparkContext.broadcast("abc")
    cached_ref = weakref.ref(get_or_build(broadcast, set))
    assert get_or_build(broadcast, set) is cached_ref()
    del broadcast
    assert cached_ref() is None


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
            ),
            max_size=4,
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_streaming_decode_emits_character_on_its_last_byte(codec, vocabulary):
    single_byte_chunks = [[vocabulary[0][bytes([byte])]] for byte in "🏁a".encode()]
    assert list(codec.decode_stream(single_byte_chunks)) == ["", "", "", "🏁", "a", ""]


def test_job_digests_match_tiktoken(spark, tmp_path, tiny_dir, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(tiny_dir)),
        "a long text " * 200_000,
        "one",
    ]

    def expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = byte_pair_round_trip(
        spark, write_data_dir(tmp_path, enumerate(texts))
    ).collect()
    assert sorted(rows) == [
        expected_row(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_codec_handles_edge_case_rows_and_invalid_token_ids(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS))
    docs = add_conflicting_columns(
        table(spark, [(None, "!"), (1, "!"), (1, "!")]), "ids"
    )
    assert [row.ids for row in codec.encode(docs).collect()] == [[0]] * 3
    assert codec.encode(table(spark, [])).collect() == []

    id_lists = table(spark, [(None,), ([0, None, -4, 99_999, 0],)], "ids array<int>")
    assert [row.text for row in codec.decode(id_lists).collect()] == ["", "!���!"]
