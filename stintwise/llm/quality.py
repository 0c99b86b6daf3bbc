"""Threshold-based quality rules, compiled into a single projection of built-in functions.

Evaluation needs no shuffle or Python UDFs. Each text is split into words once and into lines once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.columns import WORD_PATTERN, let, extract_words

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

# Ratios available to rules, each mapped to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(name for pair in RATIOS.values() for name in reversed(pair))
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric from `COUNTS` or `RATIOS`. A null metric never fails a rule."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(f"unknown measure {self.measure!r}")

    def is_broken(self, counts: Column) -> Column:
        ratio_fields = RATIOS.get(self.measure)
        value = (
            F.try_divide(counts[ratio_fields[0]], counts[ratio_fields[1]])
            if ratio_fields
            else counts[self.measure]
        )
        return ~value.between(self.at_least, self.at_most)


RULES = (
    Rule("n_words", at_least=20),
    Rule("mean_word_length", at_least=2, at_most=12),
    Rule("symbol_ratio", at_most=0.1),
    Rule("capital_ratio", at_most=0.4),
    Rule("stop_word_ratio", at_least=0.02),
    Rule("repeat_word_ratio", at_most=0.3),
    Rule("dup_line_ratio", at_most=0.5),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.5),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` for each row's `text`, the metric names of its `failed_rules`, and `kept` (true if none failed).

    Lines without words are ignored. `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts words
    covered by a repeated n-gram of `REPEAT_WINDOW` words. Stop words are chosen by the row's `lang`; their count is
    null if `lang` is missing, null or has no stop word list.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are preserved. Null text is
    treated as empty, with counts of 0. Input columns with conflicting names are replaced. Empty input gives empty output.
    """
    result = _evaluate_rules(docs, rules, stop_words)
    return docs.drop(*COUNTS, "failed_rules", "kept").select(
        "*", F.inline(F.array(result))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with the input columns unchanged."""
    return docs.where(_evaluate_rules(docs, rules, stop_words)["kept"])


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule], stop_words: Mapping[str, Sequence[str]]
) -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts_expr = let(
        extract_words(text),
        lambda words: let(
            nonblank_lines,
            lambda lines: _compute_counts(words, lines, lang, stop_words),
        ),
    )

    def apply_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.measure) for rule in rules)
        )
        failed_rules = F.array_compact(violations.cast("array<string>"))
        count_cols = (counts[name].cast("long").alias(name) for name in COUNTS)
        return F.struct(
            *count_cols,
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    return let(counts_expr, apply_rules)


def _compute_counts(
    words: Column, lines: Column, lang: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def build_counts(joined_words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(joined_words).alias("word_chars"),
            F.regexp_count(joined_words, F.lit(SYMBOLS)).alias("n_symbols"),
            F.regexp_count(joined_words, F.lit(r"\p{Lu}")).alias("n_capitals"),
            _stop_word_count(words, lang, stop_words).alias("n_stop_words"),
            _repeat_word_count(words).alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            count_matching_lines(r"\A\s*[-*•]").alias("n_bullet_lines"),
            count_matching_lines(r"(\.\.\.|…)\s*\z").alias("n_ellipsis_lines"),
        )

    return let(F.array_join(words, ""), build_counts)


def _stop_word_count(
    words: Column, lang: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    def count_matches(stop_list: Sequence[str]) -> Column:
        case_variants = [*stop_list, *(word.capitalize() for word in stop_list)]
        return F.size(F.filter(words, lambda word: word.isin(case_variants)))

    return F.coalesce(
        *(
            F.when(lang == code, count_matches(stop_list))
            for code, stop_list in stop_words.items()
        ),
        F.lit(None),
    )


def _repeat_word_count(words: Column) -> Column:
    """Count words covered by repeated n-grams. Most texts have only distinct n-gram hashes and skip the sort."""
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), num_ngrams)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        gaps = F.transform(
            repeated_starts, lambda start, i: F.get(repeated_starts, i + 1) - start
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(exact_count)
    )
