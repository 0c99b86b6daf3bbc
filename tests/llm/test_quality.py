import random
import re
from collections import Counter

import pytest

from stintwise.llm.quality import Rule, drop_low_quality, evaluate_quality
from stintwise.llm.queries import document_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    get_physical_plan,
    generate_words,
    read_sample_rows,
    split,
    table,
    add_conflicting_columns,
)


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_word_count = len(
        {
            start + i
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for i in range(8)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b# ", " \n", "\r\n"], k=n))
        for n in range(120)
    ]
    long_text = " ".join(generate_words(1, 100_000) + generate_words(1, 50))
    texts = [*EDGE_CASE_TEXTS, *random_texts, long_text, "x " * 8, "x " * 9]
    rows = sorted(
        document_quality(spark, write_data_dir(tmp_path, enumerate(texts))).collect()
    )
    assert [row[1:7] for row in rows] == list(map(brute_force_quality_metrics, texts))
    assert not any(row.kept for row in rows if row.base_failed)


def test_each_rule_enforces_its_threshold(spark):
    words = generate_words(3, 60)
    repeated_words = generate_words(4, 9)
    cases = [
        (" ".join(words[:20]), "en", []),
        (" ".join(words[:19]), "en", ["n_words"]),
        (" ".join(repeated_words + words[:42] + repeated_words), "en", []),
        (
            " ".join(repeated_words + words[:41] + repeated_words),
            "en",
            ["repeat_word_ratio"],
        ),
        (" ".join(words) + "#" * 6, "en", []),
        (" ".join(words) + "#" * 7, "en", ["symbol_ratio"]),
        (" ".join(words) + "x" * 500, "en", ["mean_word_length"]),
        (" ".join(words), "de", ["stop_word_ratio"]),
        (" ".join(words), "fi", []),
        (" ".join(words), None, []),
        (" ".join(word + "LOUD" for word in words), None, ["capital_ratio"]),
        (" ".join(words) + "\nmenu" * 4, "en", ["dup_line_ratio"]),
        ("- " + " ".join(words), "en", ["bullet_line_ratio"]),
        (" ".join(words) + "...", "en", ["ellipsis_line_ratio"]),
    ]
    evaluated_df = evaluate_quality(
        table(spark, [(i, text, lang) for i, (text, lang, _) in enumerate(cases)])
    )
    actual = [(row.failed_rules, row.kept) for row in sorted(evaluated_df.collect())]
    assert actual == [(failed_rules, not failed_rules) for _, _, failed_rules in cases]


def test_filter_preserves_duplicates_and_conflicting_columns_without_shuffle_or_udf(
    spark,
):
    valid_text = " ".join(generate_words(5, 30))
    docs_df = add_conflicting_columns(
        table(spark, [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)]),
        "kept",
        "n_words",
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.collect() == docs_df.collect()[:3]
    assert [row.n_words for row in evaluate_quality(docs_df).collect()] == [
        30,
        30,
        30,
        0,
    ]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(filtered_df))


def test_empty_input_empty_rules_and_unknown_metric(spark):
    assert evaluate_quality(table(spark, [])).collect() == []
    assert (
        evaluate_quality(table(spark, [(1, None)]).drop("lang"), rules=[]).first().kept
    )
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("charm", at_least=1)


def test_filter_results_agree_with_labels(spark, small_dir):
    rows_by_id = {
        row.doc_id: row for row in document_quality(spark, small_dir).collect()
    }
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]].kept)
        for label in read_sample_rows(small_dir, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
