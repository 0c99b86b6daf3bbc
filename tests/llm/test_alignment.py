"""All texts in this module are synthetic test data."""

import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stintwise.llm.alignment import (
    LINK_KINDS,
    align_tokens,
    count_id_pairs,
    score_links,
)
from stintwise.llm.piece_cache import resolve_tokenizer_path
from stintwise.llm.queries import ALIGNED_TOKENIZERS, token_alignment
from stintwise.llm.sparse import Csr
from stintwise.llm.token_bytes import PairedEncoder
from stintwise.session import override_settings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    generate_words,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" " * 4,
    *"\n\t\xa0 　▁\x85\x1c.'=9aé”漢🏁",
    "'s",
    "the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
TEXTS = [*EDGE_CASE_TEXTS, " ", "a ", " a", "a ▁b", "=" * 300, "<s> <unk> <0x41>"]


def files() -> list[str]:
    return [resolve_tokenizer_path(name) for name in ALIGNED_TOKENIZERS]


@cache
def load_reference_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(files()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=files()[1])


@cache
def load_paired_encoder() -> PairedEncoder:
    return PairedEncoder(tuple(Path(file).read_bytes() for file in files()))


def tokenize_whole_text(text: str | None) -> tuple[list, list, list, list]:
    """Return the token IDs and end byte offsets from running both reference tokenizers on the whole text."""
    a_tokenizer, b_tokenizer = load_reference_tokenizers()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], []
    return (
        encoding.ids,
        b_ids,
        list(accumulate(map(len, encoding.tokens))),
        list(accumulate(map(len, b_bytes))),
    )


def get_alignment_groups(
    a_ends: list[int], b_ends: list[int]
) -> list[tuple[range, range]]:
    b_index_by_end = {end: i for i, end in enumerate(b_ends)}
    boundaries = [
        (0, 0),
        *(
            (i + 1, b_index_by_end[end] + 1)
            for i, end in enumerate(a_ends)
            if end in b_index_by_end
        ),
    ]
    return [
        (range(a, next_a), range(b, next_b))
        for (a, b), (next_a, next_b) in zip(boundaries, boundaries[1:])
    ]


def expected_job_rows(docs: list[tuple]) -> list[tuple]:
    alignments = []
    for doc_id, text in docs:
        a, b, *ends = tokenize_whole_text(text)
        groups = [
            ([a[i] for i in a_side], [b[j] for j in b_side])
            for a_side, b_side in get_alignment_groups(*ends)
        ]
        notation = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        links = [(a_side[-1], b_side[-1]) for a_side, b_side in groups]
        alignments.append(
            ((doc_id, len(a), len(b), len(groups), len(links)), links, notation)
        )
    counts = Counter(link for _, links, _ in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            *doc_stats,
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            notation and sha256(notation.encode()).hexdigest(),
        )
        for doc_stats, links, notation in alignments
    ]


@pytest.mark.parametrize(
    "shape", [(7, 5, 6), (1, 1, 1), (0, 3, 2), (4, 0, 3), (30, 40, 20)]
)
def test_sparse_matmul_and_transpose_match_dense(shape):
    def to_csr(dense: np.ndarray) -> Csr:
        flat_indices = rng.permutation(np.flatnonzero(dense))
        return Csr.of_cells(flat_indices, dense.flat[flat_indices], *dense.shape)

    rng = np.random.default_rng(11)
    left, right = (
        rng.integers(-4, 4, (num_rows, shape[1])).clip(0) for num_rows in shape[::2]
    )
    result = to_csr(left) @ to_csr(right).transposed()
    dense = np.zeros(shape[::2], int)
    dense[result.rows(), result.columns] = result.values
    assert (dense == left @ right.T).all() and len(result.values) == np.count_nonzero(
        dense
    )


@settings(deadline=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_tokenization(texts):
    a_ids, b_ids = load_paired_encoder().encode(pa.array(texts, pa.string()))
    assert list(zip(a_ids.to_pylist(), b_ids.to_pylist())) == [
        tokenize_whole_text(text)[:2] for text in texts
    ]


@pytest.mark.parametrize("link", LINK_KINDS)
def test_links_match_brute_force(spark, link):
    def expected_alignment(text: str | None) -> tuple:
        a, b, a_ends, b_ends = tokenize_whole_text(text)
        groups, links = get_alignment_groups(a_ends, b_ends), []
        for i, j in product(range(len(a)), range(len(b))):
            overlap = min(a_ends[i], b_ends[j]) - max([0, *a_ends][i], [0, *b_ends][j])
            weights = {
                "overlap": overlap,
                "end": overlap * (a_ends[i] == b_ends[j]),
                "group": sum(i in a_side and j in b_side for a_side, b_side in groups),
            }
            links += [(i, j, weights[link])] * (weights[link] > 0)
        ends = [(a_side.stop, b_side.stop) for a_side, b_side in groups]
        return a, b, ends, links, [a[i] << 32 | b[j] for i, j, _ in links]

    rng = random.Random(11)
    texts = [
        *TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(40)),
        " ".join(generate_words(1, 60)),
    ]
    docs = add_conflicting_columns(table(spark, enumerate(texts)), "links", "a_ids")
    rows = sorted(align_tokens(docs, *files(), link).collect())
    assert [row[1:6] for row in rows] == list(map(expected_alignment, texts))


def test_invalid_utf8_has_no_tokens(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS string) AS text")
    assert align_tokens(
        docs, *files(), outputs=["n_a", "n_b", "notation"]
    ).collect() == [(1, 0, 0, "")]


def test_tied_pairs_are_all_marked_best(spark):
    def pack_pairs(*id_pairs: tuple[int, int]) -> list[int]:
        return [a << 32 | b for a, b in id_pairs]

    rows = [
        (1, pack_pairs((1, 7), (2, 7), (3, 7))),
        (1, pack_pairs((1, 7), (2, 7), (3, 8))),
        (None, []),
        (4, None),
    ]
    aligned = table(spark, rows, "doc_id long, id_pairs array<long>")
    counts = [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (3, 8, 1, True)]
    assert_same_rows(count_id_pairs(aligned).drop("id_pair").collect(), counts)
    scored = score_links(add_conflicting_columns(aligned, "n_best", "count")).select(
        "doc_id", "n_best", "count_sum", "count"
    )
    expected = [(1, 2, 5), (1, 3, 5), (None, 0, 0), (4, 0, 0)]
    assert_same_rows(scored.collect(), [(*row, "mine") for row in expected])


@pytest.mark.parametrize("max_broadcast_pairs", [0, 1, 7, 1000])
def test_scores_are_independent_of_broadcast_limit(spark, max_broadcast_pairs):
    rng, hot_key = random.Random(3), 1 << 32 | 1
    rows = [
        (
            n,
            [hot_key] * n
            + [rng.randrange(6) << 32 | rng.randrange(5) for _ in range(n)],
        )
        for n in range(20)
    ]
    counts = Counter(pair for _, pairs in rows for pair in pairs)
    best_pairs = {
        pair
        for pair in counts
        if all(counts[pair] >= counts[a << 32 | pair % (1 << 32)] for a in range(6))
    }
    expected = [
        (n, sum(pair in best_pairs for pair in pairs), sum(map(counts.get, pairs)))
        for n, pairs in rows
    ]
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored = score_links(
            table(spark, rows, "doc_id long, id_pairs array<long>"), max_broadcast_pairs
        )
        assert_same_rows(scored.collect(), expected)


def test_job_handles_edge_case_duplicate_and_long_texts(spark, tmp_path):
    docs = [
        *enumerate(TEXTS),
        (3, "one"),
        (None, "no id"),
        (99, " ".join(generate_words(2, 450_000))),
    ]
    assert_same_rows(
        token_alignment(spark, write_data_dir(tmp_path, docs)).collect(),
        expected_job_rows(docs),
    )


def test_job_matches_reference_on_sample_data(spark, small_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_sample_rows(small_dir)]
    assert_same_rows(
        token_alignment(spark, small_dir).collect(), expected_job_rows(docs)
    )


def test_empty_input(spark, tmp_path):
    assert token_alignment(spark, write_data_dir(tmp_path, [])).collect() == []
