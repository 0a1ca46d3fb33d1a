"""Test manifests against a reference Merkle tree. All rows and tampering are synthetic."""

import pytest
from pyspark.sql.functions import array_join, sha2

from quotesieve.llm.corpus import SCHEMAS
from quotesieve.llm.merkle import (
    build_manifest,
    detect_leaf_changes,
    build_leaf_versions,
    proof_siblings,
    tree_nodes,
)
from tests.llm import plain_merkle
from tests.llm.corpora import edge_case_rows, with_conflicting_columns
from tests.support.tables import (
    assert_same_rows,
    create_df,
    collect_rows,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        {
            "doc_id": n * 7919 % 10_007 - 50,
            "text": f"é {n}\nline",
            "lang": None,
            "source": source,
            "n_chars": n,
        }
        for n, source in enumerate(sources)
    ]


def table(spark, rows):
    docs = create_df(spark, SCHEMAS["documents"], rows).repartition(3)
    return with_conflicting_columns(
        docs, "tree", "digest", "leaf", "root", "block", "path"
    )


def tamper(row):
    return (
        row | {"text": f"{row['text']}!"}
        if (row["doc_id"] or 0) % 7 == 3 and row["doc_id"] < 9000
        else row
    )


def assert_audit_matches_reference(spark, rows, fan_out=3, block_levels=2):
    manifest = build_manifest(
        table(spark, rows), fan_out=fan_out, block_levels=block_levels
    )
    versions = build_leaf_versions(
        manifest,
        detect_leaf_changes(manifest, table(spark, [tamper(row) for row in rows])),
    )
    proof_hash = sha2(array_join(proof_siblings("path"), ""), 256).alias("proof_sha256")
    audited = versions.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )
    assert_same_rows(audited, plain_merkle.audit(rows, tamper, fan_out) if rows else [])


@pytest.mark.parametrize(("fan_out", "block_levels"), [(3, 2), (2, 3), (3, 5)])
def test_manifest_matches_reference_for_varied_source_sizes(
    spark, small_tasks, fan_out, block_levels
):
    sizes = {
        None: 1,
        "": 2,
        "a": 3,
        "B": 4,
        "é": 9,
        "￿": 10,
        "😀": 27,
        "hot": 244,
        "full": 81,
        "over": 82,
    }
    assert_audit_matches_reference(spark, make_corpus(sizes), fan_out, block_levels)


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 10}, {"a": 1, "b": 1}])
def test_handles_empty_and_small_corpora(spark, sizes):
    assert_audit_matches_reference(spark, make_corpus(sizes))


def test_handles_null_duplicate_and_very_long_rows(spark):
    rows = [
        {"doc_id": doc_id, "text": text, "source": "odd"}
        for doc_id, text in edge_case_rows()
    ]
    assert_audit_matches_reference(spark, rows + make_corpus({"odd": 12, None: 2}))


def test_version_copies_changed_path_and_shares_other_nodes(spark):
    rows = make_corpus({"a": 40, "b": 5, "c": 1, "d": 2})
    manifest = build_manifest(table(spark, rows), block_levels=2)
    versions = collect_rows(
        build_leaf_versions(
            manifest,
            detect_leaf_changes(manifest, table(spark, [tamper(row) for row in rows])),
        )
    )
    shared = dict(collect_tuples(tree_nodes(manifest)))
    rows_by_id = {row["doc_id"]: row for row in rows}

    def collect_leaves(node, nodes):
        return (
            [leaf for child in nodes[node] for leaf in collect_leaves(child, nodes)]
            if node in nodes
            else [node]
        )

    original_leaves = collect_leaves(versions[0]["root"], shared)
    assert sorted(original_leaves) == sorted(map(plain_merkle.leaf, rows))
    assert 0 < sum(not version["verified"] for version in versions) < len(rows)
    for version in versions:
        copied = {node["digest"]: node["children"] for node in version["copied"]}
        assert (
            len(copied) == (0 if version["verified"] else len(version["path"]))
            and not copied.keys() & shared.keys()
        )
        new_leaf = plain_merkle.leaf(tamper(rows_by_id[version["doc_id"]]))
        expected = [
            new_leaf if leaf == version["leaf"] else leaf for leaf in original_leaves
        ]
        assert collect_leaves(version["folded_root"], shared | copied) == expected


def test_saved_manifest_detects_updated_moved_deleted_and_inserted_rows(
    spark, tmp_path
):
    rows = [
        {"doc_id": n, "text": "" if n == 1 else "text", "source": "a"} for n in range(5)
    ]
    build_manifest(table(spark, rows)).write.parquet(str(tmp_path / "manifest"))
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    current_rows = [
        rows[0],
        rows[0],
        rows[1] | {"text": None},
        rows[2] | {"source": "b"},
        rows[4],
        rows[4] | {"doc_id": 9},
    ]
    changes = detect_leaf_changes(manifest, table(spark, current_rows))
    presence_flags = changes.selectExpr(
        "doc_id", "leaf is not null as before", "new_leaf is not null as after"
    )
    assert collect_tuples(presence_flags) == [
        (1, True, True),
        (2, True, True),
        (3, True, False),
        (9, False, True),
    ]
    audited = build_leaf_versions(manifest, changes).selectExpr(
        "doc_id", "verified", "folded_root is null as is_gone"
    )
    assert collect_tuples(audited) == [(n, n in (0, 4), n == 3) for n in range(5)]
