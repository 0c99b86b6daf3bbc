from collections import Counter

import corpus_pipeline
from stintwise.llm.piece_cache import resolve_tokenizer_path
from stintwise.llm.queries import BYTE_PAIR_RANKS
from stintwise.llm.transducer import read_ranks
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    write_data_dir,
    generate_words,
    table,
    add_conflicting_columns,
)


def test_pipeline_applies_all_stages(spark, tmp_path):
    original = generate_words(1, 200)
    passage = generate_words(2, 60)
    long_words = generate_words(9, 30_000)
    cases = [
        (1, original, original),
        (1, original, None),
        (2, original, None),
        (3, [*original[:100], "edited", *original[101:]], None),
        (
            4,
            generate_words(3, 90) + passage + generate_words(4, 30),
            generate_words(3, 90) + generate_words(4, 30),
        ),
        (5, passage + generate_words(5, 90), generate_words(5, 90)),
        (6, passage, None),
        (7, ["too", "short"], None),
        (8, [word + "###" for word in generate_words(6, 90)], None),
        (9, [], None),
        (None, generate_words(7, 90), generate_words(7, 90)),
    ]
    rows = [(doc_id, " ".join(words) or None, "en", "a") for doc_id, words, _ in cases]
    docs_df = table(
        spark, [*rows, (10, " ".join(long_words))], f"{DOCUMENTS_SCHEMA}, n_chars long"
    )
    add_conflicting_columns(docs_df, "kept", "size", "ids").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokens_by_rank = {
        rank: token
        for token, rank in read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS)).items()
    }
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = [b"".join(map(tokens_by_rank.get, row.ids)).decode() for row in result]
    assert [(row.n_chars, row.kept, row.size) for row in result] == [
        (len(text), "mine", "mine") for text in texts
    ]

    text_counts = Counter(texts)
    assert text_counts.pop(" ".join(long_words)) == 1
    assert text_counts == {" ".join(words): 2 for _, _, words in cases if words}


def test_each_stage_handles_null_empty_and_duplicate_rows(spark):
    text = " ".join(generate_words(1, 90))
    rows = [
        (1, text, "en", "a", 0),
        (1, text, "en", "a", 0),
        (2, None),
        (3, ""),
        (4, " \n", None, "a", 7),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, f"{DOCUMENTS_SCHEMA}, n_chars long"),
        "n_tokens",
        "copies",
        "n_removed",
    )
    results = {
        name: stage(spark, docs_df, "") for name, stage in corpus_pipeline.STAGES
    }

    def collect_column(stage: str, name: str) -> list:
        return [row[name] for row in results[stage].orderBy("doc_id").collect()]

    assert all(
        results[name].columns == docs_df.columns
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert collect_column("quality_rules", "doc_id") == [1, 1]
    assert collect_column("jaccard_join", "text") == [text, None, "", " \n"]
    assert collect_column("substring_dedup", "n_chars") == [len(text), None, 0, 2]
    assert set(collect_column("source_mix", "doc_id")) == {1}
    assert collect_column("byte_pair_encoding", "n_tokens")[2:] == [0, 0, 2]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []
