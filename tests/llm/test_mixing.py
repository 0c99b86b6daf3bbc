import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stintwise.llm.columns import hash_uniform
from stintwise.llm.mixing import mix_sources, plan_mix
from stintwise.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpora import write_data_dir, table, add_conflicting_columns


def allocate_with_caps(budget: float, weights: dict, caps: dict) -> dict:
    """Allocate the budget in proportion to the weights, redistributing any excess over a cap."""
    if not weights:
        return {}
    shares = {
        key: budget * weight / sum(weights.values()) for key, weight in weights.items()
    }
    capped = {key: caps[key] for key in weights if shares[key] > caps[key]}
    remaining_weights = {
        key: weight for key, weight in weights.items() if key not in capped
    }
    return (
        capped
        | allocate_with_caps(budget - sum(capped.values()), remaining_weights, caps)
        if capped
        else shares
    )


def pareto_sample(sizes: dict, word_budget: float, uniforms: dict) -> set:
    expected_words = allocate_with_caps(
        word_budget, {doc: size**2 for doc, size in sizes.items() if size}, sizes
    )
    inclusion = {doc: expected / sizes[doc] for doc, expected in expected_words.items()}
    sampled_ids = {doc for doc in inclusion if inclusion[doc] >= 1}
    strata = defaultdict(list)
    running_total = 0
    for doc in inclusion.keys() - sampled_ids:
        strata[math.floor(3 * math.log2(sizes[doc] + 1))].append(doc)
    for _, docs in sorted(strata.items()):
        prev_total = running_total
        running_total = running_total + sum(map(inclusion.get, docs))
        docs.sort(
            key=lambda doc: uniforms[doc]
            / (1 - uniforms[doc])
            / (inclusion[doc] / (1 - inclusion[doc]))
        )
        sampled_ids.update(docs[: round(running_total) - round(prev_total)])
    return sampled_ids


def test_job_matches_brute_force_and_meets_targets_within_tolerance(spark, tmp_path):
    rng = random.Random(3)
    doc_counts = {"B": 40, "a": 1500, "blank": 2, "é": 600, "𝒳": 300, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    sizes = [
        0 if source == "blank" else int(rng.lognormvariate(3, 1)) for source in sources
    ]
    docs = [
        (doc, "w " * size or None, "en", source)
        for doc, (size, source) in enumerate(zip(sizes, sources))
    ]
    rows = source_mix(spark, write_data_dir(tmp_path, docs)).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == list(enumerate(sizes))

    totals = {
        name: sum(size for size, source in zip(sizes, sources) if source == name)
        for name in doc_counts
    }
    caps = {name: 2 * total for name, total in totals.items()}
    targets = allocate_with_caps(
        1.5 * sum(sizes), dict(zip(doc_counts, [3, 1, 2] * 2)), caps
    )
    uniforms = dict(
        spark.range(len(docs))
        .select("id", hash_uniform(F.lit(0), F.col("id")))
        .collect()
    )
    assert any(0 < targets[name] < caps[name] for name in doc_counts)
    for name, target in targets.items():
        source_rows = [row for row in rows if row.source == name]
        assert all(
            row.source_size == totals[name] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)
        epochs, remainder = divmod(target, totals[name] or 1)
        sampled_ids = (
            pareto_sample(
                {row.doc_id: row.size for row in source_rows}, remainder, uniforms
            )
            if remainder
            else set()
        )
        assert all(
            row.taken
            == row.size * (epochs + (row.doc_id in sampled_ids))
            <= 2 * row.size
            for row in source_rows
        )


def test_mix_upsamples_whole_rows_and_handles_edge_cases(spark):
    long_text = "w " * 200_000
    rows = [
        (1, long_text, "en", "a"),
        (2, "x y"),
        (2, "x y"),
        (None, "z"),
        (3, None),
        (4, "unnamed", "en", "b"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "size", "copies", "target")
    mix = mix_sources(docs, {"a": 1, None: 1}, budget=9, max_copies=3)
    assert mix.columns == docs.columns
    row_counts = Counter((row.text, row.copies) for row in mix.collect())
    assert row_counts == {(long_text, "mine"): 3, ("x y", "mine"): 3, ("z", "mine"): 3}


def test_mix_is_unchanged_when_source_count_exceeds_group_limit(spark, group_limit):
    docs = table(
        spark,
        [
            (doc, "w " * (1 + doc % 23), "en", f"source {doc % 17}")
            for doc in range(300)
        ],
    )
    expected = sorted(plan_mix(docs, **MIX_CONFIG).collect())
    with group_limit(5):
        assert sorted(plan_mix(docs.repartition(4), **MIX_CONFIG).collect()) == expected


def test_single_large_stratum_samples_documents_with_lowest_odds(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("a").alias("source"),
        F.lit("w").alias("text"),
    )
    expected = docs.orderBy(hash_uniform(F.lit(5), F.col("doc_id"))).limit(7_500)
    sampled = plan_mix(docs, [1], budget=1.375, max_copies=2, seed=5).where(
        "copies = 2"
    )
    assert sorted(sampled.select("doc_id").collect()) == sorted(
        expected.select("doc_id").collect()
    )


def test_empty_input(spark):
    assert plan_mix(table(spark, []), **MIX_CONFIG).collect() == []
