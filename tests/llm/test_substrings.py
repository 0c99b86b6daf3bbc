import random
import re
from collections import Counter

from stintwise.llm.queries import repeated_passages
from stintwise.llm.substrings import (
    CELLS_PER_WINDOW,
    drop_repeated_passages,
    find_repeated_spans,
    remove_repeated_passages,
    find_candidate_windows,
)
from stintwise.session import override_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    get_physical_plan,
    generate_words,
    split,
    table,
    add_conflicting_columns,
)


def find_repeated_window_starts(texts: list, window_words: int) -> set[tuple[int, int]]:
    windows = {
        (doc_id, start): tuple(words[start : start + window_words])
        for doc_id, words in enumerate(map(split, texts))
        for start in range(len(words) - window_words + 1)
    }
    window_counts = Counter(windows.values())
    return {
        position for position, window in windows.items() if window_counts[window] > 1
    }


def generate_random_texts() -> list:
    rng = random.Random(6)
    random_texts = [
        "".join(rng.choices(["a ", "b\n", "A\t ", "é ", "c "], k=rng.randrange(60)))
        for _ in range(40)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ".join(generate_words(1, 60_000) + generate_words(1, 7)),
    ]


def test_spans_are_exact_with_undersized_sketch(spark):
    texts = generate_random_texts()
    rows = find_repeated_spans(
        table(spark, enumerate(texts)), window_words=5, cells_per_window=0.5
    ).collect()
    actual = [
        (row.doc_id, position)
        for row in rows
        for span in row.spans
        for position in range(*span)
    ]
    expected = {
        (doc_id, start + i)
        for doc_id, start in find_repeated_window_starts(texts, 5)
        for i in range(5)
    }
    assert sorted(actual) == sorted(expected)
    assert all(
        prev_span.end < next_span.start
        for row in rows
        for prev_span, next_span in zip(row.spans, row.spans[1:])
    )


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    texts = generate_random_texts()
    rows = find_candidate_windows(
        table(spark, enumerate(texts)).select("doc_id", "text"), 5, CELLS_PER_WINDOW
    ).collect()
    candidates = {(row.doc_id, start) for row in rows for start in row.starts}
    repeated = find_repeated_window_starts(texts, 5)
    assert repeated <= candidates and len(candidates - repeated) < 600


def test_passage_removal_preserves_other_whitespace_and_handles_edge_cases(spark):
    rows = [
        (1, "keep\nthis a  b c and\tthis "),
        (2, " a b\nc\n"),
        (3, " there twice, same row "),
        (3, " there twice, same row "),
        (4, None),
        (5, " "),
        (None, "x x x x y"),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "spans", "n_removed", "start")
    deduplicated_df = drop_repeated_passages(docs_df, window_words=3)
    assert deduplicated_df.columns == docs_df.columns
    expected_texts = [
        "y",
        "keep\nthis and\tthis ",
        " there twice, same row ",
        None,
        " ",
    ]
    assert [(row.text, row.n_removed) for row in sorted(deduplicated_df.collect())] == [
        (text, "mine") for text in expected_texts
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_job_matches_sql_and_shuffles_texts_once(spark, tiny_dir):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = repeated_passages(spark, tiny_dir)
        assert_matches_sql(result_df, tiny_dir, "documents", "repeated_passages")
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#", get_physical_plan(result_df)
    )
