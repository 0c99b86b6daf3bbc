"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one full copy of every document, plus a sample for the other 0.4.
In that sample, each document's inclusion probability is proportional to its size, capped at 1. Documents are ranked
by the ratio of random odds to inclusion odds, and a predetermined number of them is selected. The sample is
stratified by size, so a fixed document count yields a nearly fixed word count.

Planning shuffles only counts and the few documents near each sample's cutoff. No source has to fit in a single task,
and neither does the list of sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.llm.columns import (
    dedup_by_doc_id,
    temp_column_name,
    hash_uniform,
    extract_words,
)
from stintwise.llm.running import RunningTotals, with_running_totals, with_window_totals
from stintwise.llm.scratch import ScratchSpace, save_durable, scratch_tables
from stintwise.operators.groups import max_group_rows
from stintwise.operators.joins import join_null_safe, materialize_lookup

Weights = Mapping[str | None, float] | Sequence[float]

_STRATA_PER_DOUBLING = 3
_STRATUM_KEY = ["source", "stratum"]


def plan_mix(
    docs: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Args:
        docs: Rows with `doc_id`, `source` and `text`. A document's size is its word count.
        weights: A mapping from source name to weight, where unlisted sources get 0. Alternatively, a sequence of
            weights assigned cyclically to the sources in code point order, null last.
        budget: The size of the mix as a multiple of the total corpus size.
        max_copies: Maximum copies per document. A source's shortfall is redistributed to the others by weight.
        seed: Sampling seed. The same seed and documents give the same mix regardless of partitioning.

    Returns `doc_id`, `source`, `size`, `source_size`, the source's `target`, `copies` and `taken` (words included).

    Null is treated as a regular source. Documents with null or blank text have size 0 and are never selected. Ties go
    to the smaller id. Null and duplicate ids are handled by `dedup_by_doc_id`. Texts are not truncated, extra columns
    are ignored, and empty input gives empty output.
    """
    return _build_plan(dedup_by_doc_id(docs), weights, budget, max_copies, seed)


def mix_sources(
    docs: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, repeated as many times as `plan_mix` specifies."""
    docs = dedup_by_doc_id(docs)
    copies_col = temp_column_name("copies")
    copy_index_col = temp_column_name("copy")
    plan = _build_plan(docs, weights, budget, max_copies, seed).where("copies > 0")
    # Hint a shuffle hash join: at scale Spark would pick a sort-merge join, which sorts the full text rows.
    selected = docs.join(
        plan.select("doc_id", F.col("copies").alias(copies_col)).hint("shuffle_hash"),
        "doc_id",
    )
    return selected.withColumn(
        copy_index_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).select(docs["*"])


def _build_plan(
    docs: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> DataFrame:
    if not weights or budget < 0 or max_copies < 1:
        raise ValueError(
            "a mix needs weights, a budget of 0 or more, and at least one copy"
        )
    size = F.size(extract_words("text")).cast("long").alias("size")
    with scratch_tables(docs.sparkSession) as scratch:
        doc_sizes = scratch.save(
            docs.select("doc_id", F.col("source").cast("string"), size)
        )
        targets = materialize_lookup(
            _compute_targets(doc_sizes, weights, budget, max_copies, scratch)
        )
        strata = materialize_lookup(_compute_stratum_quotas(doc_sizes, targets))
        sampled = _sample(
            join_null_safe(
                doc_sizes.select("*", _stratum()), strata, _STRATUM_KEY, "inner"
            ),
            seed,
        )
        copies = F.when(
            F.col("size") > 0, F.col("whole_copies") + F.col("drawn").cast("int")
        ).otherwise(0)
        count_cols = copies.cast("int").alias("copies"), (copies * F.col("size")).alias(
            "taken"
        )
        return save_durable(
            sampled.select(
                "doc_id", "source", "size", "source_size", "target", *count_cols
            )
        )


def _compute_targets(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each source's `source_size`, its `target`, and the number of `whole_copies` that fit in the target."""
    sources = scratch.save(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    add_running_totals = (
        with_window_totals
        if sources.count() <= max_group_rows(sources)
        else with_running_totals
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        sources = add_running_totals(
            sources, [], [F.asc_nulls_last("source")], place=F.lit(1)
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("place") % len(weights)).cast("int"),
        )
    capacity = F.when(weight > 0, F.col("source_size") * float(max_copies)).otherwise(
        0.0
    )
    sources = scratch.save(
        sources.select(
            "source", "source_size", weight.alias("rate"), capacity.alias("room")
        )
    )

    spare_capacity = (
        sources.agg(F.sum("room") - F.sum("source_size") * float(budget)).first()[0]
        or 0.0
    )
    estimates = _with_fill_level_estimate(
        sources.withColumn("spare", F.lit(spare_capacity)), [], add_running_totals
    )
    fill_level = estimates.agg(F.max("guess")).first()[0] or 0.0
    target = F.least("room", F.col("rate") * fill_level)
    whole_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
    )


def _with_fill_level_estimate(
    capacities: DataFrame, keys: Sequence[str], add_running_totals: RunningTotals
) -> DataFrame:
    """Add `guess`, an estimate of the water-filling level that leaves `spare` capacity unused in each group.

    Each row is allocated `min(room, level * rate)`. Assuming any set of rows is unsaturated gives a lower bound on the
    level. Unsaturated rows have the highest `room / rate`, so the true level is the maximum over prefixes in that order.
    """
    rate, capacity = F.col("rate"), F.col("room")
    cumulative = add_running_totals(
        capacities,
        keys,
        [F.when(rate > 0, capacity / rate).desc_nulls_last()],
        rates=rate,
        rooms=capacity,
    )
    estimate = (F.col("rooms") + capacity - F.col("spare")) / (F.col("rates") + rate)
    return cumulative.withColumn("guess", F.when(rate > 0, estimate))


def _stratum() -> Column:
    return F.floor(F.log2(F.col("size") + 1) * _STRATA_PER_DOUBLING).alias("stratum")


def _inclusion_probability() -> Column:
    """Return the probability that a document gets one extra copy on top of `whole_copies`."""
    return F.least(F.col("level") * F.col("size"), F.lit(1.0))


def _needs_sampling() -> Column:
    return (_inclusion_probability() > 0) & (_inclusion_probability() < 1)


def _compute_stratum_quotas(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each stratum's source statistics, `docs_n`, and `quota` to draw from the documents that need sampling."""
    size_counts = doc_sizes.groupBy("source", "size").agg(F.count("*").alias("docs_n"))
    capacity = F.col("docs_n").cast("double") * F.col("size")
    spare_capacity = (F.col("whole_copies") + 1) * F.col("source_size") - F.col(
        "target"
    )
    capacities = join_null_safe(size_counts, targets, ["source"], "inner")
    capacities = capacities.withColumns(
        {"room": capacity, "rate": capacity * F.col("size"), "spare": spare_capacity}
    )
    # n distinct sizes require about n * n / 2 words, so even the largest source has few enough rows for a window.
    fill_level = F.coalesce(
        F.max("guess").over(Window.partitionBy("source")), F.lit(0.0)
    )
    with_levels = _with_fill_level_estimate(
        capacities, ["source"], with_window_totals
    ).withColumn("level", fill_level)

    expected_count = F.when(_needs_sampling(), _inclusion_probability()).otherwise(
        0
    ).cast("decimal(13, 12)") * F.col("docs_n")
    strata = with_levels.groupBy(
        "source", _stratum(), "source_size", "target", "whole_copies", "level"
    ).agg(F.sum("docs_n").alias("docs_n"), F.sum(expected_count).alias("expected"))
    # Round the running total rather than each stratum, so rounding errors do not accumulate.
    stratum_window = Window.partitionBy("source").orderBy("stratum")
    strata = strata.withColumn(
        "so_far", F.round(F.sum("expected").over(stratum_window)).cast("long")
    )
    return strata.withColumn(
        "quota", F.col("so_far") - F.lag("so_far", 1, 0).over(stratum_window)
    ).drop("expected", "so_far")


def _sample(docs: DataFrame, seed: int) -> DataFrame:
    """Add `drawn`: true for documents with inclusion probability 1 and for each stratum's `quota` lowest odds ratios.

    Odds ratios are bucketed into histogram bands. Bands below the cutoff band, where the quota is reached, are selected
    in full, so only the cutoff band is ranked. The random log-odds have a density of at most 1/4 regardless of the
    inclusion odds, so the expected band size in a stratum of n documents is at most sqrt(n).
    """
    probability = _inclusion_probability()
    uniform = hash_uniform(F.lit(seed), F.col("doc_id"))
    odds_ratio = F.when(
        _needs_sampling(), uniform * (1 - probability) / ((1 - uniform) * probability)
    )
    band = F.floor(F.log("odds_ratio") * F.sqrt("docs_n") / 4)
    docs = docs.withColumn("odds_ratio", odds_ratio).withColumn("band", band)

    band_counts = (
        docs.where(_needs_sampling()).groupBy(*_STRATUM_KEY, "quota", "band").count()
    )
    band_counts = with_window_totals(
        band_counts, _STRATUM_KEY, [F.col("band")], below=F.col("count")
    )
    cutoffs = band_counts.withColumn("places", F.col("quota") - F.col("below")).where(
        "places BETWEEN 1 AND count"
    )
    cutoffs = materialize_lookup(
        cutoffs.select(*_STRATUM_KEY, F.col("band").alias("border"), "places")
    )

    docs = join_null_safe(docs, cutoffs, _STRATUM_KEY, "left")
    in_cutoff_band = F.coalesce(F.col("band") == F.col("border"), F.lit(False))
    outside_cutoff = docs.where(~in_cutoff_band).withColumn(
        "drawn", F.coalesce(F.col("band") < F.col("border"), probability >= 1)
    )
    rank = F.row_number().over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("odds_ratio", "doc_id")
    )
    return outside_cutoff.unionByName(
        docs.where(in_cutoff_band).withColumn("drawn", rank <= F.col("places"))
    )
