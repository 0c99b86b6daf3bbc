import random

from stintwise.llm.queries import nearest_vectors
from stintwise.llm.top_k import top_k_search
from tests.llm.corpora import (
    assert_matches_sql,
    write_data_dir,
    table,
    add_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    def dot_product(left: list, right: list) -> int:
        return sum(x * y for x, y in zip(left, right))

    hits = []
    for query_id, query in sorted(queries.items()):
        ranked = sorted(
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1):
            hits.append(
                (query_id, rank, vec_id, max(min(-negated_score, 2**63 - 1), -(2**63)))
            )
    return hits


def test_multi_block_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = random.Random(1)
    vectors = {
        i: rng.choices([0, 0, 1, -1, 2], k=rng.randrange(7)) for i in range(-5, 90)
    }
    vectors |= {
        100: [2**40, -(2**40)],
        101: [2**41, 3],
        102: [2**41, 2],
        103: [2**62],
        105: [1] * 400,
    }
    edge_case_rows = [
        (None, [9]),
        (200, None),
        (205, [9, None]),
        (3, vectors[3]),
        (101, [0, 7]),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, [*vectors.items(), *edge_case_rows], VECTORS_SCHEMA),
        "score",
        "rank",
        "query_block",
    )

    hits_df = top_k_search(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, k=4, block_values=150
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(
        {i: v for i, v in vectors.items() if i % 5 == 0}, vectors, 4
    )


def test_job_floors_components_and_skips_non_finite_vectors(spark, tmp_path):
    invalid_rows = [
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
        (50, [None, 1.0]),
        (100, None),
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (2, []), *invalid_rows]
    data_dir = write_data_dir(
        tmp_path, rows, "embeddings", "vec_id long, embedding array<float>"
    )
    assert sorted(nearest_vectors(spark, data_dir).collect()) == [
        (0, 1, 1, 256 * 128 - 128),
        (0, 2, 2, 0),
    ]


def test_empty_candidates(spark):
    assert (
        top_k_search(
            table(spark, [(1, [1])], VECTORS_SCHEMA),
            table(spark, [], VECTORS_SCHEMA),
            k=5,
        ).collect()
        == []
    )


def test_job_matches_sql(spark, small_dir):
    assert_matches_sql(
        nearest_vectors(spark, small_dir), small_dir, "embeddings", "nearest_vectors"
    )
