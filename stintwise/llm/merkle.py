"""Merkle manifest for a corpus: a root hash that commits to every row, plus a short inclusion proof per row.

    sources/level=<n>/   one tree per source, with leaves ordered by `doc_id`
    top/level=<n>/       the top-level tree over the per-source subroots
    summary/             the root hash and tree metadata, written last

Each level is built with a self-join: nodes are equi-joined to their siblings on computed indices, and the first node of
each sibling group emits the parent. The join key is (tree, index), so even a large source is spread across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.running import with_running_totals
from stintwise.llm.scratch import ScratchSpace, save_durable, save_step, scratch_tables
from stintwise.operators.joins import join_null_safe, materialize_lookup
from stintwise.operators.results import union_all

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODES_SCHEMA = "tree string, index long, digest string, left string, right string, is_top boolean, doc_id long, part string"
_SUMMARY_SCHEMA = (
    "root string, arity int, fields array<string>, source_levels int, top_levels int"
)
_NODE_KEY = ["tree", "index"]


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row, encoding each field as `<UTF-8 byte length>:<value>`, or `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    parts = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*parts), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Comparing it with a trusted root is enough to verify the row."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: _parent_digest(step["left"], digest, step["right"]),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest written to `folder` by `write_manifest`. Digests are stored and hashed as lowercase hex strings."""

    spark: SparkSession
    folder: str

    @property
    def root(self) -> str | None:
        return self._summary.root

    def proofs(self) -> DataFrame:
        """Return the `doc_id`, `leaf`, source `subroot`, `root` and `proof` for each row in the manifest.

        A proof has one step per level from the leaf up, holding the concatenated `left` and `right` sibling digests.
        """
        return self._with_proofs(self._level("sources", 0)).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row, returning the `proofs` columns, the recomputed `folded_root` and a `verified` flag.

        Rows are matched to leaves by digest, falling back to the first leaf with the same id. Rows whose id is not in
        the manifest get nulls and fail verification. Extra columns are ignored, and empty input gives empty output.
        """
        input_digests = docs.select(
            F.col("doc_id").cast("long"), leaf_digest(self._summary.fields)
        ).toDF("doc_id", "given")
        leaves = self._level("sources", 0)
        first_node = F.min(F.struct(*_NODE_KEY, "digest", "left", "right", "is_top"))
        # Materialize the aggregates: Spark can split a skewed join against a saved table, but not against an aggregate.
        by_digest = save_durable(
            leaves.groupBy(F.col("digest").alias("given")).agg(first_node.alias("same"))
        )
        by_doc_id = save_durable(
            leaves.groupBy("doc_id").agg(first_node.alias("namesake"))
        )
        matched = join_null_safe(
            input_digests.join(by_digest, "given", "left"),
            by_doc_id,
            ["doc_id"],
            "left",
        )
        nodes = matched.withColumn("node", F.coalesce("same", "namesake")).select(
            "doc_id", "given", "node.*"
        )
        recomputed = self._with_proofs(nodes).withColumn(
            "folded_root", compute_root_from_proof(F.col("given"), F.col("proof"))
        )
        verified = (
            (F.col("folded_root") == F.col("root")).eqNullSafe(True).alias("verified")
        )
        return recomputed.select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Diff `docs` against the manifest. Unlike `verify`, this also detects deleted and duplicated rows.

        Returns one row per differing (`source`, `doc_id`), with the row counts `lost_n` and `gained_n`. `change` is
        `removed`, `added`, or `changed` if both counts are nonzero. Null sources and ids are treated as regular keys.
        """
        return _diff_leaves(
            self._level("sources", 0), _build_leaves(docs, self._summary.fields)
        )

    def changes_in(self, newer: "Manifest") -> DataFrame:
        """Diff two manifests like `differences`, reading no text. Sources with equal subroots skip the leaf shuffle."""
        if self._summary.fields != newer._summary.fields:
            raise ValueError("the manifests record different fields")
        subroots = union_all(
            manifest._level("top", 0).select(F.col("part").alias("tree"), "digest")
            for manifest in (self, newer)
        )
        changed_trees = materialize_lookup(
            subroots.groupBy("tree", "digest").count().where("count = 1").select("tree")
        )
        return _diff_leaves(
            *(
                manifest._level("sources", 0).join(changed_trees, "tree", "left_semi")
                for manifest in (self, newer)
            )
        )

    def updated(
        self, folder: str, docs: DataFrame, removed: DataFrame | None = None
    ) -> "Manifest":
        """Write an incrementally updated manifest to a new `folder`, without reading the text of unchanged rows.

        `docs` are upserted by `doc_id`, replacing all matching rows in any source. Other rows whose `doc_id` is in
        `removed` are deleted. Id matching is null-safe. The result equals `write_manifest` on the full updated
        corpus, but only the trees of changed sources are rebuilt; the rest are copied.
        """
        summary = self._summary
        existing = self._level("sources", 0).select("tree", "doc_id", "digest")
        with scratch_tables(self.spark) as scratch:
            upserts = scratch.save(_build_leaves(docs, summary.fields))
            id_dfs = (
                df.select(F.col("doc_id").cast("long"))
                for df in (upserts, removed)
                if df is not None
            )
            affected_ids = scratch.save(union_all(id_dfs).distinct())
            stale, retained = (
                join_null_safe(existing, affected_ids, ["doc_id"], how)
                for how in ("left_semi", "left_anti")
            )
            changed_trees = materialize_lookup(
                stale.unionByName(upserts).select("tree").distinct()
            )
            levels = (
                self._level("sources", level) for level in range(summary.source_levels)
            )
            unchanged_levels = [
                nodes.join(changed_trees, "tree", "left_anti") for nodes in levels
            ]
            leaves = retained.join(changed_trees, "tree", "left_semi").unionByName(
                upserts
            )
            return _write_trees(
                leaves, folder, summary.arity, summary.fields, unchanged_levels
            )

    @cached_property
    def _summary(self) -> Row:
        return (
            self.spark.read.schema(_SUMMARY_SCHEMA)
            .parquet(f"{self.folder}/summary")
            .first()
        )

    def _level(self, tier: str, level: int) -> DataFrame:
        return self.spark.read.schema(_NODES_SCHEMA).parquet(
            f"{self.folder}/{tier}/level={level}"
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        source_paths = self._with_paths(leaves, "sources", self._summary.source_levels)
        top_paths = self._with_paths(
            self._level("top", 0), "top", self._summary.top_levels
        )
        subroot_paths = top_paths.select("part", "path", "top").toDF(
            "tree", "onward", "root"
        )
        proofs = source_paths.join(subroot_paths, "tree", "left").withColumn(
            "proof", F.concat("path", "onward")
        )
        return proofs.withColumnsRenamed({"digest": "leaf", "top": "subroot"})

    def _with_paths(
        self, nodes: DataFrame, tier: str, num_levels: int, level: int = 0
    ) -> DataFrame:
        """Add each node's `path` to its tree's root (`top`). Paths are built top-down, so the longest come last."""
        if level + 1 == num_levels:
            empty_path = F.array().cast("array<struct<left: string, right: string>>")
            return nodes.withColumns({"path": empty_path, "top": F.col("digest")})
        parents = self._with_paths(
            self._level(tier, level + 1), tier, num_levels, level + 1
        )
        parents = parents.select("tree", F.col("index").alias("parent"), "path", "top")
        children = nodes.withColumn(
            "parent", F.expr(f"index DIV {self._summary.arity}")
        )
        path = F.when(F.col("is_top"), F.array()).otherwise(
            F.array_prepend("path", F.struct("left", "right"))
        )
        joined = children.join(parents, ["tree", "parent"], "left")
        return joined.withColumns({"path": path, "top": F.coalesce("top", "digest")})


def write_manifest(
    docs: DataFrame, folder: str, arity: int = 3, fields: Sequence[str] = FIELDS
) -> Manifest:
    """Write a manifest covering `fields` of every row to `folder`, which must not already contain one.

    Each group of `arity` consecutive nodes, including a final partial group, is hashed into a parent until one node
    remains. This runs on each `source`'s leaves, then on the subroots, ordered by source (UTF-8 bytes, null first).

    Null and empty fields hash differently, and long texts are not truncated. Every row becomes a leaf, ordered by id
    (nulls first) with ties broken by digest. Extra columns are ignored. Empty input produces a manifest with no
    leaves and a root of None.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    return _write_trees(_build_leaves(docs, fields), folder, arity, fields)


def _write_trees(
    leaves: DataFrame,
    folder: str,
    arity: int,
    fields: Sequence[str],
    unchanged_levels: Sequence[DataFrame] = (),
) -> Manifest:
    """Write the source trees for `leaves`, copy `unchanged_levels`, and write the top-level tree over both."""
    spark = leaves.sparkSession
    with scratch_tables(spark) as scratch:
        subroots, source_levels = _write_tree_levels(
            scratch.save(leaves), "doc_id", arity, f"{folder}/sources", scratch
        )
        for level, nodes in enumerate(unchanged_levels):
            nodes.write.parquet(
                f"{folder}/sources/level={level}", mode="append", compression="zstd"
            )
            subroots = subroots.unionByName(
                nodes.where("is_top").select("tree", "digest")
            )
        source_levels = max(source_levels, len(unchanged_levels))
        subroots = subroots.select(F.lit(""), "tree", "digest").toDF(
            "tree", "part", "digest"
        )
        roots, top_levels = _write_tree_levels(
            scratch.save(subroots), "part", arity, f"{folder}/top", scratch
        )
    metadata = {
        "arity": arity,
        "fields": list(fields),
        "source_levels": source_levels,
        "top_levels": top_levels,
    }
    summary = roots.agg(
        F.max("digest").alias("root"),
        *(F.lit(value).alias(name) for name, value in metadata.items()),
    )
    save_step(summary, f"{folder}/summary")
    return Manifest(spark, folder)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build one leaf per row. Tree keys are `+<source>`; the null source gets the empty key, which sorts first."""
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    return docs.select(tree, F.col("doc_id").cast("long"), leaf_digest(fields)).toDF(
        "tree", "doc_id", "digest"
    )


def _diff_leaves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff leaves by summing signed counts. Partial aggregation collapses duplicate rows before the shuffle."""
    leaf_key = ["tree", "doc_id", "digest"]
    delta = F.col("surplus")
    signed = union_all(
        df.select(*leaf_key, F.lit(sign).alias("sign"))
        for df, sign in ((before, -1), (after, 1))
    )
    changed_leaves = (
        signed.groupBy(*leaf_key).agg(F.sum("sign").alias("surplus")).where(delta != 0)
    )
    num_removed, num_added = (
        F.sum(F.greatest(num_rows, F.lit(0))) for num_rows in (-delta, delta)
    )
    change_type = (
        F.when(num_added == 0, "removed")
        .when(num_removed == 0, "added")
        .otherwise("changed")
    )
    by_document = changed_leaves.groupBy(
        F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias("source"),
        "doc_id",
    )
    return by_document.agg(
        change_type.alias("change"),
        num_removed.alias("lost_n"),
        num_added.alias("gained_n"),
    )


def _write_tree_levels(
    leaves: DataFrame, order_col: str, arity: int, folder: str, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Write all trees in a tier level by level. Return each tree's root node and the number of levels."""
    nodes = scratch.save(
        with_running_totals(leaves, ["tree"], [order_col, "digest"], index=F.lit(1))
    )
    max_index = nodes.agg(F.max("index")).first()[0] or 0
    levels = []
    while True:
        levels.append(
            save_step(_with_siblings(nodes, arity), f"{folder}/level={len(levels)}")
        )
        if not max_index:
            return union_all(
                level.where("is_top").select("tree", "digest") for level in levels
            ), len(levels)
        first_children = levels[-1].where(
            (F.col("index") % arity == 0) & ~F.col("is_top")
        )
        parents = first_children.select(
            "tree",
            F.expr(f"index DIV {arity}"),
            _parent_digest(*map(F.col, ("left", "digest", "right"))),
        )
        nodes = parents.toDF(*_NODE_KEY, "digest")
        max_index = max_index // arity


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's `left` and `right` sibling digests, and an `is_top` flag marking the root of each tree."""
    index = F.col("index")
    slot = F.col("index") % arity
    joined = nodes
    sibling_cols = {offset: f"sibling_{offset}" for offset in range(1, arity)}
    for offset, name in sibling_cols.items():
        # Re-key each node to the index `offset` slots before it, wrapping around within its sibling group.
        shifted_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + F.pmod(slot - offset, F.lit(arity))
        )
        joined = joined.join(
            nodes.select("tree", shifted_index, "digest").toDF(*_NODE_KEY, name),
            _NODE_KEY,
            "left",
        )

    def concat_siblings(is_left: bool) -> Column:
        digests = (
            F.when((slot + offset >= arity) == is_left, F.col(name))
            for offset, name in sibling_cols.items()
        )
        return F.concat_ws("", *digests)

    is_root = (index == 0) & F.col(sibling_cols[1]).isNull()
    return joined.withColumns(
        {
            "left": concat_siblings(True),
            "right": concat_siblings(False),
            "is_top": is_root,
        }
    ).drop(*sibling_cols.values())


def _parent_digest(left: Column, digest: Column, right: Column) -> Column:
    return F.sha2(F.concat(left, digest, right), 256)
