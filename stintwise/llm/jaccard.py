"""Exact Jaccard similarity join on word n-grams using vertical partitioning (based on FS-Join; Rong et al., 2017).

N-grams are globally ordered by their 64-bit fingerprints and range-partitioned into fragments.

1. Within each fragment, find the n-grams shared by two or more documents. Only these can contribute to an overlap, so
   documents with too few of them are pruned. This eliminates most of a corpus.
2. Collapse duplicates into one representative set.
3. Generate candidate pairs with the prefix and position filters (Xiao et al., 2008): two sets can only match if they
   share one of their rarest n-grams, early enough in both. A bitmap filter then removes most false positives before
   their n-grams are shuffled.
4. Split each set into one segment per fragment. Compute each pair's overlap per fragment and sum the results.

Connected components do not require every edge. Each set is first compared with the most typical set containing its rare
n-grams, which connects a large cluster of near duplicates with about one pair per member. A second pass verifies only
the candidates that are still in different components, and merges those components in a much smaller graph.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.llm.batches import flatten_lists, map_slices
from stintwise.llm.bitmaps import build_bitmap, symmetric_difference_lower_bound
from stintwise.llm.columns import select_id_and_text, dedup_by_doc_id
from stintwise.llm.components import connected_components
from stintwise.llm.fragments import (
    Entries,
    collect_per_document,
    map_fragments,
    run_starts,
)
from stintwise.llm.scratch import ScratchSpace, save_durable, scratch_tables
from stintwise.llm.word_arrays import fingerprint_runs, hash_words
from stintwise.operators.groups import join_many_to_many

_PAIR_COLUMNS = ["set_id", "size", "other_id", "other_size"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents match as near duplicates.

    A document is represented by its set of distinct word n-grams, after ASCII lowercasing. A text shorter than
    `ngram_words` words yields a single n-gram. A null or blank text yields none and never matches.

    Attributes:
        ngram_words: Number of words per n-gram.
        percent: Minimum Jaccard similarity (intersection over union) for a match, as a percentage.
        fragment_bits: Overlaps are computed in `2 ** fragment_bits` fragments. Does not affect the result.
    """

    ngram_words: int = 5
    percent: int = 80
    fragment_bits: int = 2

    def __post_init__(self) -> None:
        if (
            self.ngram_words < 1
            or not 0 < self.percent <= 100
            or self.fragment_bits < 1
        ):
            raise ValueError(
                "ngram_words and fragment_bits must be positive, and percent from 1 to 100"
            )

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles` (its distinct n-gram count) and `component_id` (the smallest id in its component).
    The threshold is inclusive and texts are never truncated. Null and duplicate ids are handled by `dedup_by_doc_id`.
    Other columns are ignored, and empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        corpus = _Corpus(dedup_by_doc_id(docs), similarity, scratch)
        labelled = corpus.sizes.join(
            _find_duplicate_members(corpus, scratch), "doc_id", "left"
        )
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        return save_durable(
            labelled.select("doc_id", F.col("size").alias("n_shingles"), component_id)
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches as two DataFrames: the matching set pairs and the members of each set.

    Each pair appears once, with `set_id`, `size`, `other_id`, `other_size` and `overlap`. Members have `doc_id` and
    `set_id`, the smallest id in the set. They match each other and every member of a paired set. A document that
    belongs to no set has no matches. Input edge cases are handled as in `near_duplicate_components`.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        corpus = _Corpus(dedup_by_doc_id(docs), similarity, scratch)
        empty_roots = docs.sparkSession.range(0).select(
            F.col("id").alias("node"), F.col("id").alias("root")
        )
        return save_durable(
            corpus.links(corpus.pairs_across(empty_roots).select(*_PAIR_COLUMNS))
        ), save_durable(corpus.members)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all input columns."""
    docs = dedup_by_doc_id(docs)
    with scratch_tables(docs.sparkSession) as scratch:
        duplicates = save_durable(
            _find_duplicate_members(_Corpus(docs, similarity, scratch), scratch).select(
                "doc_id"
            )
        )
    # Use a shuffle hash join to avoid sorting the texts in the sort-merge join Spark would choose at scale.
    return docs.join(duplicates.hint("shuffle_hash"), "doc_id", "left_anti").select(
        docs["*"]
    )


def _find_duplicate_members(corpus: "_Corpus", scratch: ScratchSpace) -> DataFrame:
    """Return each `doc_id` that is not the smallest in its component, with the smallest id as `component_id`."""
    roots = connected_components(
        corpus.links(corpus.leader_pairs()).select("set_id", "other_id"), scratch
    )
    merged_roots = connected_components(
        corpus.links(corpus.pairs_across(roots)).select("root", "other_root"), scratch
    )
    labelled = _with_roots(corpus.members, roots).join(
        merged_roots.toDF("root", "bridged_to"), "root", "left"
    )
    component_id = F.coalesce("bridged_to", "root").alias("component_id")
    return labelled.select("doc_id", component_id).where("doc_id != component_id")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component `root` of each row's set, defaulting to its own `set_id` if it has no smaller root."""
    return df.join(roots.toDF("set_id", "root"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )


class _Corpus:
    """Intermediate tables for one similarity join over documents with unique ids.

    Aggregated tables are materialized before being joined on their grouping key, because Spark cannot otherwise split
    skewed keys.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
    ) -> None:
        self._similarity = similarity
        self._save = scratch.save
        texts = select_id_and_text(docs)
        count_fn = partial(_count_ngrams, similarity.ngram_words)
        self.sizes = self._save(
            map_slices(texts, count_fn, "doc_id long, size long, text_bytes long")
        )
        candidate_docs = self._save(self._linkable_documents(texts))
        set_aggs = (F.any_value(name).alias(name) for name in ("size", "ngrams"))
        sets = self._save(
            candidate_docs.groupBy("digest").agg(
                F.min("doc_id").alias("set_id"), *set_aggs
            )
        )
        self.members = candidate_docs.join(
            sets.select("digest", "set_id"), "digest"
        ).select("doc_id", "set_id")
        self._sets = self._save(self._by_rarity(sets))

    def _may_link(self) -> Column:
        return (
            F.size("ngrams").cast("long") * 100
            >= F.col("size") * self._similarity.percent
        )

    def _linkable_documents(self, texts: DataFrame) -> DataFrame:
        """Return the documents with enough shared `ngrams` to reach the threshold.

        Documents with the same `digest` match each other and have the same matches.
        """
        entries_fn = partial(_ngram_entries, self._similarity.ngram_words)
        text_bytes = self.sizes.agg(F.sum("text_bytes")).first()[0] or 0
        sizes = self.sizes.drop("text_bytes")
        entry_types = {"ngram": "long", "doc_id": "long"}
        shared = map_fragments(
            texts,
            text_bytes,
            entries_fn,
            entry_types,
            _filter_shared_ngrams,
            "doc_id long, ngram long",
        )
        docs = (
            collect_per_document(shared, "ngram", "ngrams")
            .join(sizes, "doc_id")
            .where(self._may_link())
        )
        salt = F.when(
            ~self._similarity.is_enough(F.size("ngrams"), F.col("size"), F.col("size")),
            F.col("doc_id"),
        )
        hashes = (
            F.xxhash64(F.lit(seed), "size", "ngrams", salt).alias(seed)
            for seed in ("high", "low")
        )
        return docs.withColumn("digest", F.struct(*hashes))

    def _by_rarity(self, sets: DataFrame) -> DataFrame:
        """Keep the n-grams that occur in multiple sets, sorted by ascending frequency.

        `typicality` is their mean frequency. Among n-grams that occur in exactly the same sets, such as those of a
        shared passage, only the first can start an overlap. It is flagged in `opens`.
        """
        postings = sets.select("set_id", "size", F.explode("ngrams").alias("ngram"))
        postings_hash = F.bit_xor(F.xxhash64("set_id")).alias("who")
        ngram_stats = postings.groupBy("ngram").agg(
            F.count("*").alias("holders"), postings_hash
        )
        is_first = F.col("ngram") == F.min("ngram").over(
            Window.partitionBy("holders", "who")
        )
        frequencies = self._save(
            ngram_stats.where("holders > 1").select(
                "ngram", "holders", is_first.alias("opens")
            )
        )
        grouped = (
            postings.join(frequencies, "ngram")
            .repartition("set_id")
            .groupBy("set_id", "size")
        )
        by_freq = F.sort_array(F.collect_list(F.struct("holders", "ngram", "opens")))
        typicality = (F.sum("holders") / F.col("size")).alias("typicality")
        sorted_sets = grouped.agg(
            by_freq["ngram"].alias("ngrams"),
            by_freq["opens"].alias("opens"),
            typicality,
        )
        return sorted_sets.where(self._may_link()).withColumn(
            "bitmap", build_bitmap("ngrams")
        )

    def _prefixes(self) -> DataFrame:
        """Build the prefix index: one row per n-gram that could be the first its set shares with a matching set.

        The number of n-grams from that position onward bounds the overlap, so `reach` is the other set's maximum size.
        """
        percent = self._similarity.percent
        num_shared = F.size("ngrams").cast("long")
        min_overlap = F.expr(f"(size * {percent} + 99) div 100")
        prefix = F.slice("ngrams", 1, (num_shared - min_overlap + 1).cast("int"))
        join_keys = F.transform(
            prefix, lambda ngram, i: F.when(F.get("opens", i), ngram)
        )
        exploded = self._sets.select(
            "*",
            num_shared.alias("shared"),
            F.posexplode(join_keys).alias("before", "ngram"),
        )
        max_size = F.expr(f"(shared - before) * {100 + percent} div {percent} - size")
        return exploded.select(
            "ngram", "set_id", "size", max_size.alias("reach"), "typicality"
        ).dropna(subset="ngram")

    def leader_pairs(self) -> DataFrame:
        """Return the candidate pairs in which one set has the highest `typicality` for a shared prefix n-gram."""
        prefixes = self._prefixes()
        leader = F.max(F.struct("typicality", "set_id", "size", "reach")).alias("best")
        leaders = self._save(
            prefixes.groupBy("ngram")
            .agg(leader)
            .select("ngram", "best.*")
            .drop("typicality")
        )
        joined = prefixes.join(
            leaders.toDF("ngram", "other_id", "other_size", "other_reach"), "ngram"
        )
        candidates = joined.where(
            "set_id != other_id AND other_size <= reach AND size <= other_reach"
        )
        return self._plausible(candidates.select(*_PAIR_COLUMNS).distinct())

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs whose `root` and `other_root` differ, with the smaller set as `other_id`.

        Sets are joined to components by n-gram before being joined to their members. This avoids generating pairs
        within a component or with a component that fails the size bounds. Skewed n-grams are split across tasks.
        """
        prefixes = self._save(
            _with_roots(self._prefixes(), roots).select(
                "ngram", "root", "set_id", "size", "reach"
            )
        )
        others = prefixes.where("reach >= size").toDF(
            "ngram", "other_root", "other_id", "other_size", "other_reach"
        )
        size_bounds = F.min("other_size").alias("smallest"), F.max("other_reach").alias(
            "widest"
        )
        components = self._save(others.groupBy("ngram", "other_root").agg(*size_bounds))
        joined = join_many_to_many(prefixes, components, ["ngram"])
        probes = joined.where(
            "root != other_root AND smallest <= least(size, reach) AND size <= widest"
        )
        pairs = join_many_to_many(
            self._save(probes.drop("smallest", "widest")),
            others,
            ["ngram", "other_root"],
        )
        pairs = pairs.where("other_size <= reach AND size <= other_reach")
        canonical_pairs = pairs.where(
            "other_size < size OR other_size = size AND other_id < set_id"
        )
        return self._plausible(
            canonical_pairs.select(*_PAIR_COLUMNS, "root", "other_root").distinct()
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Apply the bitmap filter, keeping the pairs whose overlap upper bound meets the threshold."""
        bitmaps = self._sets.select("set_id", F.size("opens").alias("shared"), "bitmap")
        df = pairs.join(bitmaps, "set_id").join(
            bitmaps.toDF("other_id", "other_shared", "other_bitmap"), "other_id"
        )
        min_difference = symmetric_difference_lower_bound(
            F.col("bitmap"), F.col("other_bitmap")
        )
        bound = (F.col("shared") + F.col("other_shared") - min_difference) / 2
        return df.where(
            self._similarity.is_enough(bound, F.col("size"), F.col("other_size"))
        ).select(*pairs.columns)

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their exact `overlap` summed across fragments."""
        bits = self._similarity.fragment_bits
        fragments = F.explode(
            F.sequence(F.lit(-(1 << bits - 1)), F.lit((1 << bits - 1) - 1))
        ).alias("fragment")
        segment = F.filter(
            "ngrams", lambda ngram: F.shiftright(ngram, 64 - bits) == F.col("fragment")
        )
        segments = self._sets.select("*", fragments).select(
            "set_id", "fragment", segment.alias("segment")
        )
        other_segments = segments.toDF("other_id", "fragment", "other_segment")
        segment_pairs = pairs.join(segments, "set_id").join(
            other_segments, ["other_id", "fragment"]
        )
        partial_overlap = F.size(F.array_intersect("segment", "other_segment"))
        overlaps = segment_pairs.groupBy(*pairs.columns).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return overlaps.where(
            self._similarity.is_enough(
                F.col("overlap"), F.col("size"), F.col("other_size")
            )
        )


def _ngram_sets(ngram_words: int, texts: pa.Array) -> list[np.ndarray]:
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    fingerprints = fingerprint_runs(hashes, ngram_words)

    def get_distinct_ngrams(start: int, end: int) -> np.ndarray:
        if end - start < ngram_words:
            return fingerprint_runs(hashes[start:end], max(end - start, 1))
        sorted_ngrams = np.sort(fingerprints[start : end - ngram_words + 1])
        return sorted_ngrams[run_starts(sorted_ngrams)]

    return list(map(get_distinct_ngrams, offsets.tolist(), offsets[1:].tolist()))


def _count_ngrams(ngram_words: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    sizes = list(map(len, _ngram_sets(ngram_words, docs["text"])))
    text_bytes = pc.binary_length(docs["text"])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "text_bytes": text_bytes.cast(pa.int64()),
        }
    )


def _ngram_entries(ngram_words: int, docs: pa.RecordBatch) -> Entries:
    sets = _ngram_sets(ngram_words, docs["text"])
    ngrams = np.concatenate(sets)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), list(map(len, sets)))
    return ngrams, {"ngram": ngrams.view(np.int64), "doc_id": doc_ids}


def _filter_shared_ngrams(fragment: pa.Table) -> pa.Table:
    ngrams = flatten_lists(fragment["ngram"])
    is_shared = flatten_lists(fragment["count"]) != 1
    order = np.argsort(ngrams)
    duplicate_indices = np.flatnonzero(np.diff(ngrams[order]) == 0)
    is_shared[order[duplicate_indices]] = is_shared[order[duplicate_indices + 1]] = True
    return pa.table(
        {
            "doc_id": flatten_lists(fragment["doc_id"])[is_shared],
            "ngram": ngrams[is_shared],
        }
    )
