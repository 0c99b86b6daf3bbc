"""The languages in this module are synthetic: each samples letters from its own distribution."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stintwise.llm.char_ngrams import CharNgrams
from stintwise.llm.ftrl import Ftrl
from stintwise.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    train_language_model,
)
from stintwise.llm.queries import document_languages
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    write_data_dir,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

LETTERS_BY_LANGUAGE = {"alder": "aaabbc ", "birch": "abbbcd ", "cedar": "ααβγ a"}


def generate_labelled_rows(seed: int, num_rows: int, chars_n: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(LETTERS_BY_LANGUAGE), [6, 3, 1], k=num_rows)
    return [
        (n, "".join(rng.choices(LETTERS_BY_LANGUAGE[lang], k=chars_n)), lang)
        for n, lang in enumerate(languages)
    ]


def count_ngrams(text: str, max_n: int = 3) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(padded) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(table(spark, generate_labelled_rows(1, 400)))


def test_vectors_match_reference_tf_idf(spark):
    texts = ["", "Abab", "İx 🏁🏁\x00", "ab " * 30_000 + "end", "bé"]
    ngrams = CharNgrams(longest=4, hash_bits=22)
    counts = [count_ngrams(text, 4) for text in texts]
    doc_freq = Counter(gram for term_counts in counts for gram in term_counts)
    vectors = ngrams.vectors(
        pa.array(texts), ngrams.inverse_frequencies(table(spark, enumerate(texts)))
    )
    for term_counts, actual in zip(
        counts, np.split(vectors.values, vectors.bounds[1:-1]), strict=True
    ):
        weights = [
            (1 + math.log(n)) * (1 + math.log(6 / (1 + doc_freq[gram])))
            for gram, n in term_counts.items()
        ]
        assert sorted(actual) == pytest.approx(
            sorted(weight / math.hypot(*weights) for weight in weights)
        )


def test_ftrl_weights_minimise_regularised_objective():
    ngrams = CharNgrams(longest=1, hash_bits=4)
    learner = Ftrl(rate=0.5, smoothing=0.3, l1=0.05, l2=0.2)
    state = np.zeros((2, 16, 3))
    grad_sq_sum = np.zeros((16, 3))
    history = []
    for _, text, lang in generate_labelled_rows(2, 30):
        vector = ngrams.vectors(pa.array([text]), np.ones(16))
        label = list(LETTERS_BY_LANGUAGE).index(lang)
        dense = np.bincount(vector.columns, vector.values, 16)
        weights = learner.weights(state)
        exp_logits = np.exp(dense @ weights)
        gradient = np.outer(dense, exp_logits / exp_logits.sum() - np.eye(3)[label])
        history.append(
            (
                gradient,
                (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum))
                / learner.rate,
                weights,
            )
        )
        grad_sq_sum += gradient**2
        learner.learn(state, vector, [label])

    def objective(w: np.ndarray) -> np.ndarray:
        penalty = (
            learner.l1 * abs(w)
            + (learner.l2 + learner.smoothing / learner.rate) / 2 * w**2
        )
        return penalty + sum(
            gradient * w + sigma / 2 * (w - w_t) ** 2
            for gradient, sigma, w_t in history
        )

    final_weights = learner.weights(state)
    assert all(
        (objective(final_weights) < objective(final_weights + step)).all()
        for step in (-1e-4, 1e-4)
    )


def test_classifies_unseen_texts_without_using_labels(spark, model):
    unseen = generate_labelled_rows(3, 300)
    rows = sorted(
        model.predict(
            table(spark, [(n, text, "wrong") for n, text, _ in unseen])
        ).collect()
    )
    assert (
        np.mean([row.lang_pred == lang for row, (_, _, lang) in zip(rows, unseen)])
        > 0.97
    )


def test_predict_handles_edge_case_rows(spark, model):
    mostly_cedar = (
        "aab " * 300
        + generate_labelled_rows(0, 1)[0][1].translate(str.maketrans("abcd", "ααβγ"))
        * 40_000
    )
    texts = [None, "", " \n", "123 🏁 ...", "漢字", mostly_cedar, mostly_cedar]
    docs = add_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "score", "lang_pred", "logits"
    )
    rows = model.predict(docs).collect()
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert rows[4].lang_pred in LETTERS_BY_LANGUAGE and 1 / 3 <= rows[4].score <= 1
    assert rows[5] == rows[6] and (rows[5].lang_pred, rows[5].logits) == (
        "cedar",
        "mine",
    )


def test_weights_are_unaffected_by_invalid_rows_order_and_partitioning(spark, model):
    rows = [
        *reversed(generate_labelled_rows(1, 400)),
        (1, None, "alder"),
        (2, "42", "digits"),
        (3, "aaa", None),
        (None, "", "birch"),
    ]
    retrained = train_language_model(
        add_conflicting_columns(table(spark, rows), "draw", "label").repartition(5)
    )
    assert (retrained.languages, retrained.temperature) == (
        model.languages,
        model.temperature,
    )
    assert (retrained.weights == model.weights).all()


def test_training_sample_is_capped_but_idf_uses_all_rows(spark):
    rows = [(n, chr(0x4E00 + n), f"lang{n % 2}") for n in range(200)] + [
        (0, chr(0x4E00), "lang0")
    ] * 100
    ngrams = CharNgrams(longest=1)
    model = train_language_model(
        table(spark, rows),
        LanguageTrainingConfig(ngrams, Ftrl(l1=0), max_texts_per_language=10),
    )
    # Each text has one unique letter plus the shared padding space. Two of every ten sampled texts are held out.
    assert (np.count_nonzero(model.idf), model.weights.any(axis=1).sum()) == (201, 17)


def test_l1_penalty_makes_the_model_sparser(spark, model):
    sparse_model = train_language_model(
        table(spark, generate_labelled_rows(1, 400)),
        LanguageTrainingConfig(learner=Ftrl(l1=1)),
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_scores_are_calibrated_on_ambiguous_texts(spark):
    def measure_overconfidence(candidate: LanguageModel) -> float:
        predictions = candidate.predict(
            table(spark, generate_labelled_rows(5, 3000, 12))
        )
        return predictions.selectExpr(
            "avg(score) - avg(int(lang_pred = lang))"
        ).first()[0]

    high_lr_model = train_language_model(
        table(spark, generate_labelled_rows(4, 3000, 12)),
        LanguageTrainingConfig(learner=Ftrl(rate=20, l2=0)),
    )
    assert (
        abs(measure_overconfidence(high_lr_model))
        < 0.02
        < measure_overconfidence(replace(high_lr_model, temperature=1.0))
    )


def test_single_language_unlabelled_and_empty_inputs(spark, tmp_path):
    docs = table(spark, [(1, "word", "only"), (2, "other", None)])
    assert {row[-2:] for row in train_language_model(docs).predict(docs).collect()} == {
        ("only", 1.0)
    }
    assert {
        row[-2:]
        for row in train_language_model(docs.where("doc_id = 2"))
        .predict(docs)
        .collect()
    } == {("und", 0)}
    assert document_languages(spark, write_data_dir(tmp_path, [])).collect() == []


def test_rejects_too_many_languages_for_feature_count(spark):
    with pytest.raises(ValueError, match="hash bits"):
        train_language_model(table(spark, [(n, "word", f"lang{n}") for n in range(65)]))


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = [
        (row["doc_id"], row["text"], row["lang"]) for row in read_sample_rows(small_dir)
    ]
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang in docs
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = sorted(document_languages(spark, small_dir).collect())
    assert len(rows) == len(docs) and {
        row.doc_id for row in rows if row.held_out
    } == set(held_out_labels)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)

    masked = [
        (doc_id, text, "masked" if doc_id in held_out_labels else lang)
        for doc_id, text, lang in docs
    ]
    assert (
        sorted(document_languages(spark, write_data_dir(tmp_path, masked)).collect())
        == rows
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, output_dir):
    docs = table(
        spark,
        [
            *generate_labelled_rows(8, 30, chars_n=4),
            (30, None, None),
            (31, "漢字", None),
        ],
    )
    untrained = LanguageModel([], CharNgrams(2, 4), np.zeros(16), np.zeros((16, 0)))
    for name, saved in {"trained": model, "untrained": untrained}.items():
        saved.save(spark, f"{output_dir}/{name}")
        loaded = LanguageModel.load(spark, f"{output_dir}/{name}")
        assert (
            loaded.ngrams == saved.ngrams
            and loaded.predict(docs).collect() == saved.predict(docs).collect()
        )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        untrained.save(spark, f"{output_dir}/trained")


def test_evaluation_matches_reference_metrics(spark, model):
    edge_cases = [
        (200, None, "alder"),
        (201, "aab", None),
        (202, "aab", "damson"),
        (202, "aab", "damson"),
    ]
    docs = add_conflicting_columns(
        table(spark, [*generate_labelled_rows(9, 200, chars_n=3), *edge_cases]),
        "score",
        "n",
    )
    rows = [row for row in model.predict(docs).collect() if row.lang]
    expected = []
    for lang in [*LETTERS_BY_LANGUAGE, "damson", "und"]:
        support = sum(row.lang == lang for row in rows)
        scores = [row.score for row in rows if row.lang_pred == lang]
        true_positives = sum(row.lang == row.lang_pred == lang for row in rows)
        ratios = [
            (true_positives, len(scores)),
            (true_positives, support),
            (sum(scores), len(scores)),
        ]
        expected.append(
            (
                lang,
                support,
                len(scores),
                *(numer / denom if denom else None for numer, denom in ratios),
            )
        )
    assert 0 < expected[0][3] < 1
    assert_same_rows(model.evaluate(docs).collect(), expected)
    assert model.evaluate(docs.limit(0)).collect() == []
