"""All documents and changes in this module are synthetic test data."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stintwise.llm.merkle import (
    Manifest,
    compute_root_from_proof,
    proof_digest,
    write_manifest,
)
from stintwise.session import override_settings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(leaves: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the root of a Merkle tree and the inclusion proof for each leaf."""
    nodes, paths, span = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        siblings = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf_index, path in enumerate(paths):
            parent, offset = divmod(leaf_index // span, arity)
            path.append(
                (
                    "".join(siblings[parent][:offset]),
                    "".join(siblings[parent][offset + 1 :]),
                )
            )
        nodes, span = [digest(*children) for children in siblings], span * arity
    return nodes[0], paths


def build_reference_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        rows_by_source[b"" if row[1] is None else b"+" + row[1].encode()].append(row)
    source_groups = [rows_by_source[name] for name in sorted(rows_by_source)]
    trees = [
        build_reference_tree(list(map(hash_leaf, source_rows)), arity)
        for source_rows in source_groups
    ]
    root, subroot_paths = build_reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (row[0], hash_leaf(row), subroot, root, path + subroot_path)
        for source_rows, (subroot, paths), subroot_path in zip(
            source_groups, trees, subroot_paths
        )
        for row, path in zip(source_rows, paths)
    ]


def assert_proofs(manifest: Manifest, rows: list[tuple], arity: int = 3) -> None:
    actual = [
        (*row[:4], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert_same_rows(actual, build_reference_proofs(rows, arity))
    assert manifest.root == actual[0][3]


def generate_edge_case_rows() -> list[tuple]:
    """Generate sources with sizes near powers of two and three, and names that sort differently in UTF-8 and UTF-16."""
    sizes = {None: 2, "": 1, "B": 3, "a": 4, "é": 9, "Ａ": 10, "🏁": 17}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (7 - n, source, "en", n, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)])
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[-1],
        (rows[-1][0], "🏁", None, None, "other"),
        (None, "x", "", -1, "é\n" * 1_000_000),
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_proofs_match_reference_trees(spark, output_dir, arity):
    docs = add_conflicting_columns(
        table(spark, generate_edge_case_rows(), DOCUMENTS_SCHEMA),
        "tree",
        "index",
        "digest",
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        manifest = write_manifest(docs, output_dir, arity)
        assert_proofs(manifest, generate_edge_case_rows(), arity)
    assert (
        manifest.proofs()
        .where(compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root"))
        .isEmpty()
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(manifest.proofs()),
    )


def test_reloaded_manifest_detects_any_modified_field_and_verifies_unchanged_rows(
    spark, output_dir
):
    rows = [
        *generate_edge_case_rows(),
        (100, "a", "en", 2, "ab"),
        (101, "a", None, 0, ""),
    ]
    write_manifest(table(spark, rows, DOCUMENTS_SCHEMA), output_dir)
    changed = [
        (100, "b", "en", 2, "ab"),
        (100, "a", "de", 2, "ab"),
        (100, "a", "en", 3, "ab"),
        (100, "a", "en", 2, "aB"),
        (100, "ae", "n", 2, "ab"),
        (101, "a", "", 0, ""),
        (101, "a", None, 0, None),
        (None, "x", "", -1, "é"),
    ]
    manifest = Manifest(spark, output_dir)
    passed = manifest.verify(
        add_conflicting_columns(
            table(spark, rows, DOCUMENTS_SCHEMA), "leaf", "root", "given"
        )
    ).collect()
    assert [row.verified for row in passed] == [True] * len(rows)

    failed = manifest.verify(
        table(spark, [*changed, (999, "a", "en", 2, "ab")], DOCUMENTS_SCHEMA)
    ).collect()
    assert [row.verified for row in failed] == [False] * (len(changed) + 1)
    assert {row.leaf for row in failed if row.doc_id == 100} == {hash_leaf(rows[-2])}
    assert [row[:-1] for row in failed if row.folded_root is None] == [
        (999, *[None] * 5)
    ]


def test_document_and_manifest_diffs_report_deleted_duplicated_and_modified_rows(
    spark, output_dir
):
    unchanged = [
        (1, "same", "en", 1, "a"),
        (None, "same", None, None, None),
        (2, "a", "en", 1, "b"),
    ]
    duplicate_row = (3, "a", "en", 1, "c")
    null_key_row = (None, None, "en", 1, "d")
    before = [
        *unchanged,
        duplicate_row,
        null_key_row,
        null_key_row,
        (4, "a", "en", 1, "e"),
        (5, "", "en", 0, ""),
    ]
    after = [
        *unchanged,
        duplicate_row,
        duplicate_row,
        (4, "a", "en", 1, "E"),
        (5, "+new", "en", 0, ""),
    ]
    expected = [
        ("a", 3, "added", 0, 1),
        (None, None, "removed", 2, 0),
        ("a", 4, "changed", 1, 1),
        ("", 5, "removed", 1, 0),
        ("+new", 5, "added", 0, 1),
    ]
    baseline = write_manifest(
        table(spark, before, DOCUMENTS_SCHEMA), f"{output_dir}/first"
    )
    docs = add_conflicting_columns(
        table(spark, after, DOCUMENTS_SCHEMA), "tree", "sign", "digest"
    )
    assert_same_rows(baseline.differences(docs).collect(), expected)
    assert_same_rows(
        baseline.changes_in(write_manifest(docs, f"{output_dir}/second")).collect(),
        expected,
    )
    assert baseline.changes_in(baseline).collect() == []
    assert sum(
        row.lost_n for row in baseline.differences(docs.limit(0)).collect()
    ) == len(before)
    with pytest.raises(ValueError):
        baseline.changes_in(
            write_manifest(docs.limit(0), f"{output_dir}/texts", fields=["text"])
        )


@pytest.mark.parametrize("arity", [2, 3])
def test_incremental_updates_match_full_rebuild(spark, output_dir, arity):
    rows = generate_edge_case_rows()
    moved_row = (1, "B", "en", 1, "moved")
    duplicate_row = (500, "new", None, None, None)
    null_key_row = (None, None, "", 0, "")
    bulk_inserts = [(600 + n, "", "en", 1, "x") for n in range(40)]
    changes = [
        ([moved_row, duplicate_row, duplicate_row, null_key_row], [1, 7, 999]),
        (bulk_inserts, [row[0] for row in rows if row[1] == "🏁"]),
    ]
    manifest = write_manifest(
        table(spark, rows, DOCUMENTS_SCHEMA), f"{output_dir}/first", arity
    )
    for version, (docs, removed_ids) in enumerate(changes):
        upserts = add_conflicting_columns(
            table(spark, docs, DOCUMENTS_SCHEMA), "tree", "digest"
        )
        manifest = manifest.updated(
            f"{output_dir}/{version}",
            upserts,
            table(spark, zip(removed_ids), "doc_id long"),
        )
        rows = [
            row
            for row in rows
            if row[0] not in {*removed_ids, *(doc[0] for doc in docs)}
        ] + docs
        assert_proofs(manifest, rows, arity)
    assert_proofs(
        Manifest(spark, f"{output_dir}/first"), generate_edge_case_rows(), arity
    )


def test_update_handles_noop_delete_all_and_insert_into_empty(spark, output_dir):
    rows = [(n, "a", "en", 1, "x") for n in range(4)]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    unchanged = write_manifest(docs, f"{output_dir}/first").updated(
        f"{output_dir}/same", docs.limit(0)
    )
    assert_proofs(unchanged, rows)
    emptied = unchanged.updated(f"{output_dir}/emptied", docs.limit(0), removed=docs)
    assert emptied.root is None
    assert_proofs(
        emptied.updated(f"{output_dir}/refilled", docs.where("doc_id = 0")), rows[:1]
    )


def test_verify_uses_skew_joins_for_heavily_duplicated_row(spark, output_dir):
    def build_docs(num_rows: int):
        ids = spark.range(num_rows, numPartitions=8).selectExpr(
            "least(id, 8) AS doc_id"
        )
        return ids.selectExpr(
            "doc_id", "'a' AS source", "'en' AS lang", "1L AS n_chars", "'x' AS text"
        )

    manifest = write_manifest(build_docs(9), output_dir)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_settings(spark, skew_join_conf):
        result = manifest.verify(build_docs(20_000))
        assert [row.verified for row in result.collect()] == [True] * 20_000
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    skew_join_keys = " ".join(re.findall(r"SortMergeJoin\(skew=true\) (\[.*?\])", plan))
    assert all(key in skew_join_keys for key in ("given", "doc_id", "parent"))


def test_single_leaf_is_the_root(spark, output_dir):
    row = (None,) * 5
    manifest = write_manifest(table(spark, [row], DOCUMENTS_SCHEMA), output_dir)
    assert_proofs(manifest, [row])
    assert manifest.root == digest("-----")
    assert manifest.proofs().select(proof_digest(F.col("proof"))).first()[0] == digest()


def test_empty_input(spark, output_dir):
    manifest = write_manifest(table(spark, [], DOCUMENTS_SCHEMA), output_dir)
    assert manifest.root is None and manifest.proofs().collect() == []
    assert [
        row.verified
        for row in manifest.verify(table(spark, [(1,)], DOCUMENTS_SCHEMA)).collect()
    ] == [False]
