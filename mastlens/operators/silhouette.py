"""Exact silhouette scores (Rousseeuw, 1987) under Euclidean distance, for several clusterings at once.

With Euclidean distance the cost is quadratic in the number of distinct points, so it is intended for a sample.
Pairwise distances are computed once, tile by tile, and aggregated within each tile for all clusterings.
With squared Euclidean distance, the only Euclidean variant in Spark ML, the cost is linear.
"""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from mastlens.operators.tiles import (
    TILE_ROWS,
    as_matrix,
    compare_in_tiles,
    compute_num_parts,
    squared_distances,
)
from mastlens.runtime import checkpoint, run_concurrently, create_local_df


def silhouettes(
    points: DataFrame,
    vector: str,
    clusterings: Mapping[int, Column],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Compute the mean ``silhouette`` for each ``k``, where ``clusterings[k]`` labels points from 0 to k - 1.

    A point in a singleton cluster scores 0. The result is null if all points are in one cluster.
    """
    # Cluster IDs are unique across clusterings: clustering k uses k consecutive IDs starting at its offset.
    offsets = dict(zip(clusterings, accumulate(clusterings, initial=0)))
    cluster_ids = array(
        *[label + offsets[k] for k, label in clusterings.items()]
    ).alias("clusters")
    distinct_df = points.groupBy(col(vector).alias("vector"), cluster_ids).agg(
        count("*").alias("copies")
    )
    distinct_df = checkpoint(
        distinct_df.withColumn("id", monotonically_increasing_id())
    )

    stack_args = ", ".join(
        f"{k}, {offset}, clusters[{i}]" for i, (k, offset) in enumerate(offsets.items())
    )
    per_clustering_df = _mean_distances(
        distinct_df, sum(clusterings), tile_rows
    ).selectExpr("*", f"stack({len(offsets)}, {stack_args}) AS (k, start, own)")
    distances_df = per_clustering_df.selectExpr(
        "k",
        "copies",
        "means[own] AS inside",
        "array_min(filter(slice(means, start + 1, k), (mean, i) -> start + i != own)) AS nearest_other",
    )
    score_expr = "zeroifnull(try_divide(nearest_other - inside, greatest(inside, nearest_other)))"
    mean_expr = f"sum(copies * {score_expr}) FILTER (WHERE nearest_other IS NOT NULL) / sum(copies)"
    return distances_df.groupBy("k").agg(expr(mean_expr).alias("silhouette"))


def squared_silhouettes(
    points: DataFrame, vector: str, clusterings: Mapping[int, Column]
) -> DataFrame:
    """Compute the mean ``silhouette`` per ``k`` under squared Euclidean distance, using only per-cluster sums."""
    label_cols = [label.alias(f"of_{k}") for k, label in clusterings.items()]
    labelled_df = checkpoint(
        points.select(array_to_vector(col(vector)).alias(vector), *label_cols)
    )
    has_multiple_clusters = labelled_df.selectExpr(
        *(f"min(of_{k}) < max(of_{k}) AS of_{k}" for k in clusterings)
    ).first()

    def evaluate(k: int) -> tuple[int, float | None]:
        evaluator = ClusteringEvaluator(
            featuresCol=vector,
            predictionCol=f"of_{k}",
            distanceMeasure="squaredEuclidean",
        )
        return k, (
            evaluator.evaluate(labelled_df)
            if has_multiple_clusters[f"of_{k}"]
            else None
        )

    spark = points.sparkSession
    return create_local_df(
        spark,
        run_concurrently(spark, evaluate, clusterings),
        "k int, silhouette double",
    )


def _mean_distances(
    distinct_df: DataFrame, num_clusters: int, tile_rows: int
) -> DataFrame:
    """Add ``means``: each point's mean distance to the other points of each cluster, null if there are none."""
    cluster_sizes = np.zeros(num_clusters)
    for cluster, size in (
        distinct_df.selectExpr("explode(clusters)", "copies")
        .groupBy("col")
        .sum("copies")
        .collect()
    ):
        cluster_sizes[cluster] = size

    def compute_partial_means(left: pa.Table, right: pa.Table) -> pa.Table:
        means = np.zeros((len(left), num_clusters))
        weights = np.zeros((len(right), num_clusters))
        if len(left) and len(right):
            np.put_along_axis(
                weights,
                as_matrix(right["clusters"]),
                right["copies"].to_numpy()[:, None],
                axis=1,
            )
            for rows, block in squared_distances(
                as_matrix(left["vector"]), as_matrix(right["vector"])
            ):
                means[rows] = np.sqrt(block.clip(0, out=block), out=block) @ weights
            sizes_excluding_self = np.tile(cluster_sizes, (len(left), 1))
            sizes_excluding_self[
                np.arange(len(left))[:, None], as_matrix(left["clusters"])
            ] -= 1
            means /= np.where(sizes_excluding_self > 0, sizes_excluding_self, np.nan)
        offsets = np.arange(len(left) + 1) * num_clusters
        return pa.table(
            {
                "id": left["id"],
                "shares": pa.ListArray.from_arrays(offsets, means.ravel()),
            }
        )

    num_parts = lit(compute_num_parts(distinct_df.count(), tile_rows))
    tiled_df = distinct_df.withColumns(
        {"left_parts": num_parts, "right_parts": num_parts}
    )
    partial_means_df = compare_in_tiles(
        tiled_df,
        tiled_df.toDF(*tiled_df.columns),
        [],
        compute_partial_means,
        "id bigint, shares array<double>",
    )
    sum_exprs = ", ".join(
        f"nanvl(sum(shares[{cluster}]), NULL)" for cluster in range(num_clusters)
    )
    return (
        partial_means_df.groupBy("id")
        .agg(expr(f"array({sum_exprs}) AS means"))
        .join(distinct_df, "id")
    )
