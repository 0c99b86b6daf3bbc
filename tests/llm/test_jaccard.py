import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stintwise.llm import jaccard
from stintwise.llm.bitmaps import build_bitmap, symmetric_difference_lower_bound
from stintwise.llm.components import MAX_BLOCK_EDGES, connected_components
from stintwise.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from stintwise.llm.queries import near_duplicates
from stintwise.llm.scratch import scratch_tables
from stintwise.workspace import distribute_library
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_words,
    split,
    table,
    add_conflicting_columns,
)


def build_shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_links(sets: list[set], threshold_pct: int) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def find_connected_components(nodes: range, edges: set) -> list[int]:
    roots = list(nodes)
    while any(roots[i] != roots[j] for i, j in edges):
        for i, j in edges:
            roots[i] = roots[j] = min(roots[i], roots[j])
    return roots


def generate_near_duplicate_texts() -> list:
    """Generate clusters of edited copies, sliding-window excerpts, pairs at the threshold and duplicated edge cases."""
    rng, texts = random.Random(9), []
    for cluster in range(4):
        members = [generate_words(cluster, 40 + 30 * cluster)]
        for _ in range(60):
            words = list(rng.choice(members))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = rng.choices(
                    ["the", "THE", "x"], k=rng.randrange(3)
                )
            members.append(words)
        texts += members
    texts += [
        generate_words(10, 200)[start : start + 40 + start % 3]
        for start in range(0, 150, 4)
    ]
    texts += [
        generate_words(11, 14),
        generate_words(11, 12),
        generate_words(12, 104),
        generate_words(12, 83),
    ]
    texts += [
        generate_words(13, 30) + generate_words(seed, 2 + seed % 4)
        for seed in range(20, 40)
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts += ["ONE", "É", "é", "a b", "a  b\n", "a b c", "x " * 5, "x " * 9]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    sets = [build_shingles(text, 5) for text in texts]
    ids = range(len(texts))
    roots = find_connected_components(ids, brute_force_links(sets, 80))
    rows = near_duplicate_components(table(spark, enumerate(texts))).collect()
    assert sorted(rows) == list(zip(ids, map(len, sets), roots))


def test_symmetric_difference_lower_bound_holds_across_bitmap_lengths(spark):
    rng, pairs = random.Random(2), []
    for _ in range(300):
        elements = [
            rng.getrandbits(64) - 2**63 for _ in range(rng.choice([1, 40, 100, 900]))
        ]
        pairs.append(
            (
                elements[rng.randrange(len(elements)) :],
                elements[: 1 + rng.randrange(len(elements))],
            )
        )
    distribute_library(spark)
    sets = table(spark, pairs, "one array<long>, other array<long>")
    bitmaps = sets.withColumns({name: build_bitmap(name) for name in sets.columns})
    bounds = [
        row[0]
        for row in bitmaps.select(
            symmetric_difference_lower_bound(F.col("one"), F.col("other"))
        ).collect()
    ]
    exact_sizes = [len(set(a) ^ set(b)) for a, b in pairs]
    assert (
        all(bound <= size for bound, size in zip(bounds, exact_sizes))
        and sum(bounds) > sum(exact_sizes) / 4
    )


def test_shared_passages_produce_few_candidate_pairs(spark, group_limit, monkeypatch):
    def links_spy(corpus, pairs):
        candidate_counts.append(pairs.count())
        return original_links(corpus, pairs)

    rng = random.Random(4)
    passages = [" ".join(generate_words(seed, 60)) for seed in range(40)]
    texts = [" ".join(rng.sample(passages, 10)) for _ in range(400)]
    texts += [f"{text} {passages[0]}" for text in texts[:20]]
    candidate_counts = []
    original_links = jaccard._Corpus.links
    monkeypatch.setattr(jaccard._Corpus, "links", links_spy)
    with group_limit(500):
        rows = near_duplicate_components(table(spark, enumerate(texts))).collect()

    expected_links = brute_force_links([build_shingles(text, 5) for text in texts], 80)
    assert [row.component_id for row in sorted(rows)] == find_connected_components(
        range(len(texts)), expected_links
    )
    assert 20 <= len(expected_links) <= sum(candidate_counts) < len(texts)


def test_similar_pairs_and_members_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    pairs, members = similar_pairs(
        table(spark, enumerate(texts)), SimilarityConfig(3, percent=65, fragment_bits=4)
    )
    sets, pairs, set_ids = (
        [build_shingles(text, 3) for text in texts],
        pairs.collect(),
        dict(members.collect()),
    )
    assert all(
        pair.overlap == len(sets[pair.set_id] & sets[pair.other_id]) for pair in pairs
    )

    unique_pairs = {frozenset((pair.set_id, pair.other_id)) for pair in pairs}
    assert len(unique_pairs) == len(pairs)
    candidates = combinations(sorted(set_ids), 2)
    actual = {
        (i, j)
        for i, j in candidates
        if set_ids[i] == set_ids[j] or {set_ids[i], set_ids[j]} in unique_pairs
    }
    assert actual == brute_force_links(sets, 65)


def test_deduplication_keeps_smallest_id_and_handles_edge_cases(spark):
    long_words = generate_words(1, 80_000)
    long_texts = [
        (5, " ".join(long_words)),
        (4, " ".join(long_words[9000:])),
        (6, " ".join(long_words[:60_000])),
    ]
    rows = [
        (1, "same row"),
        (1, "same row"),
        (2, None),
        (3, None),
        (None, "no id"),
        *long_texts,
    ]
    docs = add_conflicting_columns(table(spark, rows), "component_id", "size", "set_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(max(row.doc_id, 0) for row in deduplicated.collect()) == [
        0,
        1,
        2,
        3,
        4,
        6,
    ]


def test_empty_input(spark):
    assert near_duplicate_components(table(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        near_duplicates(spark, tiny_dir), tiny_dir, "documents", "near_duplicates"
    )


@pytest.mark.parametrize("block_links", [2, MAX_BLOCK_EDGES])
def test_connected_components_on_chain_star_and_random_graphs(spark, block_links):
    rng = random.Random(9)
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(199, i) for i in range(100, 199)]
        + [(70, 70), (80, 81), (81, 80)]
    )
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    graph = table(spark, [*edges, (90, None)], "one long, other long").repartition(3)
    with scratch_tables(spark) as scratch:
        roots = dict(connected_components(graph, scratch, block_links).collect())
    assert [roots.get(node, node) for node in range(500)] == find_connected_components(
        range(500), set(edges)
    )
