"""Tests for the Merkle manifest, verified against a list-based reference implementation."""

import pytest
from pyspark.sql.functions import col, lit, replace, when

from mastlens.llm import hash_trees
from mastlens.llm.manifest import (
    audit_rows,
    build_manifest,
    root_from_proof,
    leaf_digest,
)
from mastlens.runtime import create_local_df
from tests.llm.plain import EDGE_CASE_TEXTS, fold, leaf_of, manifest, sha256
from tests.support import assert_rows_equal, collect_rows

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string"


def test_replace_leaf_copies_one_path_and_shares_other_nodes():
    digests = [sha256(str(i)) for i in range(20)]
    original = hash_trees.build(digests, 3, 3)
    _, path = list(hash_trees.iter_leaf_paths(original))[13]
    *_, root = copied_nodes = hash_trees.replace_leaf(path, "changed")

    def collect_node_ids(node):
        return {id(node)}.union(*map(collect_node_ids, node.children))

    assert (
        collect_node_ids(root) - collect_node_ids(original)
        == set(map(id, copied_nodes))
        and len(copied_nodes) == 4
    )
    assert root == hash_trees.build([*digests[:13], "changed", *digests[14:]], 3, 3)
    assert original == hash_trees.build(digests, 3, 3)


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 1), (2, 6)])
def test_trees_proofs_and_versions_match_reference_for_any_block_size(
    spark, arity, block_levels
):
    group_sizes = {None: 2, "": 1, "a": 3, "Z": 9, "￿": 4, "🙂": 10}
    rows = [
        (7 * i - 20, source, f"{i}\n")
        for source, size in group_sizes.items()
        for i in range(size)
    ]
    rows += [
        (i // 2, "awkward", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long\n" * 200_000])
    ]
    rows += [(None, "awkward", "no id")]
    df = (
        create_local_df(spark, rows, SCHEMA)
        .coalesce(2)
        .withColumns({"tree": lit(1), "leaf": lit("clash")})
    )
    changes = {"text": replace("text", lit("\n"))}
    manifest_df = build_manifest(
        df, FIELDS, changes=changes, arity=arity, block_levels=block_levels
    )

    expected = []
    for row, position, subroot, root, proof in manifest(rows, arity):
        leaf, updated_leaf = leaf_of(row), leaf_of(
            [*row[:2], row[2] and row[2].replace("\n", "")]
        )
        copied_path = [
            fold(updated_leaf, proof[:levels]) for levels in range(len(proof) + 1)
        ] * (updated_leaf != leaf)
        proof_steps = [{"before": before, "after": after} for before, after in proof]
        expected.append(
            (
                *row[:2],
                position,
                leaf,
                subroot,
                root,
                proof_steps,
                copied_path,
                fold(updated_leaf, proof),
                root,
            )
        )
    assert_rows_equal(
        manifest_df.withColumn("folded", root_from_proof(col("leaf"))), expected
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = build_manifest(
        create_local_df(spark, [(1, None, "é")], SCHEMA), FIELDS
    ).first()
    assert (row.leaf, row.subroot, row.root, row.version_root) == (
        sha256("1:1-2:é"),
    ) * 4 and row.proof == []
    assert (
        collect_rows(build_manifest(create_local_df(spark, [], SCHEMA), FIELDS)) == []
    )


def test_audit_reports_status_per_key_and_detects_tampered_manifest(spark, tmp_path):
    unchanged_rows = [
        (1, "a", None),
        (None, None, "no id"),
        (2, "a", "twice"),
        (2, "a", "twice"),
        (3, "b", "long" * 100_000),
    ]
    original_df = create_local_df(
        spark,
        [*unchanged_rows, (4, "a", ""), (5, "b", "gone"), (6, "b", "once")],
        SCHEMA,
    )
    build_manifest(original_df, FIELDS).write.parquet(str(tmp_path / "manifest"))
    stored_df = spark.read.parquet(str(tmp_path / "manifest"))
    root = stored_df.first().root

    # Deliberately modify the delivered rows, and tamper with the manifest entry for doc_id 4 to match its new value.
    delivered_df = create_local_df(
        spark,
        [*unchanged_rows, (4, "a", None), *[(6, "b", "once")] * 2, (7, "b", "new")],
        SCHEMA,
    )
    tampered_df = stored_df.withColumn(
        "leaf",
        when(stored_df.doc_id == 4, leaf_of([4, "a", None])).otherwise(stored_df.leaf),
    )
    expected = [
        (key, count, count, count, "intact")
        for key, count in {1: 1, None: 1, 2: 2, 3: 1}.items()
    ]
    expected += [
        (4, 1, 1, 0, "altered"),
        (5, 1, 0, 0, "missing"),
        (6, 1, 2, 1, "altered"),
        (7, 0, 1, 0, "unlisted"),
    ]
    for manifest_df in (stored_df, tampered_df):
        assert_rows_equal(
            audit_rows(
                delivered_df.withColumn("leaf", lit("clash")), manifest_df, root, FIELDS
            ),
            expected,
        )
    assert (
        collect_rows(
            audit_rows(delivered_df.limit(0), stored_df.limit(0), root, FIELDS)
        )
        == []
    )


def test_field_encoding_is_unambiguous_and_changes_to_unhashed_columns_are_rejected(
    spark,
):
    df = create_local_df(
        spark,
        [("a", "b"), ("ab", ""), ("ab", None), ("ab", "-"), (None, "ab")],
        "x string, y string",
    )
    assert df.select(leaf_digest(df.x, df.y)).distinct().count() == 5
    with pytest.raises(ValueError, match="changes only to fields"):
        build_manifest(df, ["x"], changes={"y": df.x})
