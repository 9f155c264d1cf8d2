"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from mastlens.operators.joins import skew_join
from mastlens.runtime import checkpoint

# Target number of edges per task, and the maximum number of Arrow batches a task contracts at once.
_EDGES_PER_TASK, _BATCHES_AT_ONCE = 500_000, 100


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one, with the node column named ``join_key``."""
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star connects each node's larger neighbours to its minimum neighbour. Small-star does the same for the node
    itself and its smaller neighbours.
    """
    large_star = skew_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    large_star = large_star.select("high", coalesce("lowest", "low").alias("low"))
    edges_with_min = skew_join(
        large_star, _min_neighbours(large_star, "high"), ["high"]
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges within a partition into stars using union-find, which reduces the number of shuffle rounds."""
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        edges = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
        root = np.arange(len(nodes))
        endpoints = endpoints.reshape(edges.shape)
        while np.not_equal(*root[endpoints]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        is_leaf = nodes != nodes[root]
        yield pa.record_batch([nodes[is_leaf], nodes[root[is_leaf]]], ["high", "low"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given an edge list of two long columns, return each ``node`` with its smallest reachable node as ``component``.

    The smallest node of each component is omitted from the output. Self-loops and edges with a null are ignored.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = edges.filter("high > low")
    while True:
        # Coalesce first: in larger partitions, more edges share a node and can be contracted locally.
        edges = checkpoint(edges)
        edges = edges.coalesce(1 + edges.count() // _EDGES_PER_TASK)
        edges = checkpoint(edges.mapInArrow(_contract_locally, "high long, low long"))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _contract_edges(edges)
