"""Merkle manifests: a root digest per dataset, an inclusion proof per row, and a tree version per changed row.

Only digests are shuffled. A tree's leaves are partitioned into aligned blocks, each a whole subtree built by one
task, and the block roots become the leaves of the next tier. In the top-down pass, each block receives only the path
from its root to the tree root. Each task therefore holds a pruned copy of the whole tree and can apply a leaf change
by path copying, through the block and up to the root. This avoids skew on the upper nodes that all versions share.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastlens.functions.logic import any_of, first_match, sum_columns
from mastlens.llm import hash_trees
from mastlens.operators.running import add_running_totals
from mastlens.runtime import checkpoint, repartition_evenly

_ROWS_PER_BATCH = 2_000
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
# ``position`` is a node's index among the ``width`` nodes of its ``tree`` on that tier. Row nodes have a ``key`` and
# an optional ``changed`` digest; group subroot nodes have the ``subtree`` name.
_MEMBER_FIELDS = {
    "position": "long",
    "digest": "string",
    "key": "long",
    "changed": "string",
    "subtree": "string",
}
_SUBTREE_ROOTS_SCHEMA = "tree string, width long, position long, digest string"
_PROOF_ROWS_SCHEMA = f"""tree string, position long, key long, subtree string, leaf string, subroot string, root string,
    proof {_PROOF_SCHEMA}, copied array<string>"""


class _TreeLayout(NamedTuple):
    arity: int
    block_levels: int

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def subtree(self, block: dict) -> hash_trees.Node:
        """Build a block's subtree. A partial final block has the same height as the full blocks in its tier."""
        levels = min(
            self.block_levels, hash_trees.tree_height(block["width"], self.arity)
        )
        return hash_trees.build(
            [member["digest"] for member in block["members"]], self.arity, levels
        )


def leaf_digest(*fields: Column) -> Column:
    """Return the SHA-256 of the fields as strings, each encoded as ``<UTF-8 length>:<value>``, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    encoded = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def root_from_proof(leaf: Column, proof: str = "proof") -> Column:
    """Compute the root from a leaf digest and its proof. The row is unmodified if this equals the manifest root."""
    return aggregate(
        proof, leaf, lambda acc, step: sha2(concat(step.before, acc, step.after), 256)
    )


def _add_positions(
    nodes: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    numbered_df = add_running_totals(
        nodes.withColumn("one", lit(1)), order_by, ["one"], partition_by
    )
    return numbered_df.selectExpr(
        *nodes.columns, "running_one - 1 AS position", "total_one AS width"
    )


def _map_blocks(
    blocks: DataFrame, block_fn: Callable[[dict], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in batch.to_struct_array()
            for row in block_fn(block.as_py())
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    return blocks.mapInArrow(map_partition, schema_ddl)


def _compute_block_root(shape: _TreeLayout, block: dict) -> Iterator[tuple]:
    yield block["tree"], -(-block["width"] // shape.block_size), block[
        "block"
    ], shape.subtree(block).digest


def _compute_block_proofs(shape: _TreeLayout, block: dict) -> Iterator[tuple]:
    """Extend a block's proof to each of its members, and compute the path-copied nodes for changed members."""
    block_root = shape.subtree(block)
    ancestors = hash_trees.path_from_proof(
        block_root, [(step["before"], step["after"]) for step in block["proof"]]
    )
    root = ancestors[-1].node if ancestors else block_root
    for member, (leaf, path) in zip(
        block["members"], hash_trees.iter_leaf_paths(block_root, ancestors), strict=True
    ):
        copied_nodes = (
            hash_trees.replace_leaf(path, member["changed"])
            if member["changed"]
            else []
        )
        yield (
            *(block["tree"], member["position"], member["key"], member["subtree"]),
            *(leaf.digest, block["subroot"], root.digest),
            [(step.before, step.after) for step in path],
            [node.digest for node in copied_nodes],
        )


def _build_tiers(
    nodes: DataFrame, shape: _TreeLayout
) -> tuple[list[DataFrame], DataFrame]:
    """Return the checkpointed blocks of every tier, bottom-up, and the root of each tree."""
    tiers, max_width = [], None
    while max_width is None or max_width > 1:
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in _MEMBER_FIELDS.items()
            if name not in nodes.columns
        }
        members = nodes.withColumns(
            missing_columns | {"block": expr(f"position DIV {shape.block_size}")}
        )
        blocks = repartition_evenly(members, "tree", "block").groupBy(
            "tree", "width", "block"
        )
        tiers.append(
            checkpoint(
                blocks.agg(
                    sort_array(collect_list(struct(*_MEMBER_FIELDS))).alias("members")
                )
            )
        )
        nodes = _map_blocks(
            tiers[-1], partial(_compute_block_root, shape), _SUBTREE_ROOTS_SCHEMA
        )
        max_width = -(
            -(max_width or tiers[0].agg(F.max("width")).first()[0] or 0)
            // shape.block_size
        )
    return tiers, nodes


def _propagate_proofs(
    tiers: list[DataFrame], proofs: DataFrame | None, shape: _TreeLayout
) -> DataFrame:
    """Propagate proofs down to the lowest tier's members, starting from each tree root's ``proof`` and ``subroot``."""
    for blocks in reversed(tiers):
        if proofs is None:
            blocks = blocks.withColumns(
                {
                    "proof": array().cast(_PROOF_SCHEMA),
                    "subroot": lit(None).cast("string"),
                }
            )
        else:
            block_proofs = proofs.selectExpr(
                "tree", "position AS block", "proof", "subroot"
            )
            blocks = repartition_evenly(blocks, "tree", "block").join(
                block_proofs, ["tree", "block"]
            )
        proofs = _map_blocks(
            blocks, partial(_compute_block_proofs, shape), _PROOF_ROWS_SCHEMA
        )
    return proofs


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    group: str = "source",
    changes: Mapping[str, Column] | None = None,
    arity: int = 3,
    block_levels: int = 6,
) -> DataFrame:
    """Return each row's integer ``key``, its ``group`` as a string and its entry in the dataset's Merkle tree.

    ``leaf`` is the ``leaf_digest`` of the row's ``fields``, and ``position`` is its 0-based index in the group, by key.
    Nodes are hashed in chunks of ``arity``, including a partial final chunk, until one remains: the group's
    ``subroot``. The subroots, ordered by group, are hashed the same way into the ``root``. ``proof`` lists the sibling
    digests ``before`` and ``after`` the path, from the leaf up; see ``root_from_proof``.

    ``changes`` maps fields to new values. Each modified row produces its own tree version in which only that row
    differs: ``copied`` lists the new nodes from the leaf up, and all other nodes are shared with the original tree.
    ``version_root`` is the last copied node. For unmodified rows it is recomputed from the proof and equals the root.

    Null groups and keys sort first. Rows with duplicate keys each get a leaf, ordered by digest. Null and empty fields
    hash differently. Other columns are ignored, and empty input returns no rows. ``block_levels`` is the number of
    tree levels a task holds at a time and does not affect the result.
    """
    changes = changes or {}
    if arity < 2 or block_levels < 1 or not fields or not set(changes) <= set(fields):
        raise ValueError(
            "Expected an arity of 2 or more, at least one level per block, and changes only to fields."
        )
    shape = _TreeLayout(arity, block_levels)
    is_modified = any_of(
        ~value.eqNullSafe(col(name)) for name, value in changes.items()
    )
    leaves = df.select(
        # Encode the group as a non-null tree name, with the null group sorting first.
        coalesce(concat(lit("="), col(group).cast("string")), lit("")).alias("tree"),
        col(key).cast("long").alias("key"),
        leaf_digest(*map(col, fields)).alias("digest"),
        when(
            is_modified, leaf_digest(*(changes.get(name, col(name)) for name in fields))
        ).alias("changed"),
        # Tie-breaker for duplicate rows, so that numbering a heavily duplicated row is spread across tasks.
        monotonically_increasing_id().alias("copy"),
    )
    lower_tiers, subroots = _build_tiers(
        _add_positions(checkpoint(leaves), ["key", "digest", "copy"], ["tree"]), shape
    )
    subroots = _add_positions(
        checkpoint(subroots.selectExpr("tree AS subtree", "digest")), ["subtree"]
    )
    upper_tiers, _ = _build_tiers(subroots.withColumn("tree", lit("all groups")), shape)

    group_proofs = _propagate_proofs(upper_tiers, None, shape).selectExpr(
        "subtree AS tree", "0L AS position", "proof", "leaf AS subroot"
    )
    return _propagate_proofs(lower_tiers, checkpoint(group_proofs), shape).select(
        col("key").alias(key),
        expr("substr(nullif(tree, ''), 2)").alias(group),
        *["position", "leaf", "subroot", "root", "proof", "copied"],
        coalesce(try_element_at("copied", lit(-1)), root_from_proof(col("leaf"))).alias(
            "version_root"
        ),
    )


def audit_rows(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str],
    key: str = "doc_id",
) -> DataFrame:
    """Reconcile a dataset against a stored manifest, trusting only the expected ``root``.

    Return one row per ``key`` on either side, with counts of manifest entries (``listed``), data rows (``found``) and
    rows matched by an entry with a valid proof (``proven``), plus a ``status``: ``intact``, ``missing``, ``unlisted``
    or ``altered``. Each duplicate row needs its own entry, and null is treated as a regular key. Other columns are
    ignored, and two empty inputs return no rows.

    Proofs verify inclusion, not completeness: a row missing from both sides goes undetected. To check completeness,
    run ``build_manifest`` on the dataset and compare the roots.
    """
    has_valid_proof = root_from_proof(col("leaf")).eqNullSafe(root)
    expected_df = manifest.select(col(key), "leaf", lit(True), has_valid_proof).toDF(
        "key", "leaf", "is_entry", "is_sound"
    )
    actual_df = df.select(
        col(key).cast("long"), leaf_digest(*map(col, fields)), lit(False), lit(False)
    )
    leaf_counts = (
        expected_df.union(actual_df)
        .groupBy("key", "leaf")
        .agg(
            expr("count_if(is_entry) AS listed"),
            expr("count_if(NOT is_entry) AS found"),
            expr("least(count_if(is_sound), count_if(NOT is_entry)) AS proven"),
        )
    )
    key_counts = leaf_counts.groupBy("key").agg(
        *sum_columns("listed", "found", "proven")
    )
    status_rules = {
        "found = 0": "missing",
        "listed = 0": "unlisted",
        "proven = greatest(listed, found)": "intact",
    }
    status = first_match(
        ((expr(condition), name) for condition, name in status_rules.items()), "altered"
    )
    return key_counts.withColumn("status", status).withColumnRenamed("key", key)
