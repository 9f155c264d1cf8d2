"""One-dimensional k-means, where clusters are intervals and the optimum can be computed directly.

Spark aggregates the column into a bounded-size histogram with the exact count, mean and sum of squared
deviations of each bin. Dynamic programming then finds the optimal splits between bins (Fisher, 1958), and bins
that could contain a better split are subdivided for another pass. Unlike Lloyd's algorithm, this does not depend
on initialisation, and one or two passes over the data cover every k.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, explode, expr, lit

from mastlens.functions.logic import first_match
from mastlens.operators.running import add_running_totals
from mastlens.runtime import create_local_df

_INITIAL_BINS = 512
_SPLIT_BINS, _SPLIT_WAYS = 32, 16
# Refinement stops once within-bin inertia and potentially misassigned rows are each at most this fraction of the total.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class IntervalClusters:
    """Clusters in ascending order, each with its maximum value, mean and row count."""

    tops: list[float]
    means: list[float]
    sizes: list[int]
    inertia: float

    def cluster_of(self, value_col: str) -> Column:
        """Return the zero-based index of the cluster that contains the column's value."""
        cases = [
            (col(value_col) <= upper_bound, index)
            for index, upper_bound in enumerate(self.tops)
        ]
        return first_match(cases, len(cases) - 1) if cases else lit(None).cast("int")


def fit_interval_clusters(
    df: DataFrame, value_col: str, k_values: Sequence[int]
) -> dict[int, IntervalClusters]:
    """Cluster a non-null double column for each k, returning fewer clusters if there are too few distinct values."""
    values_df = df.select(col(value_col).alias("value"))
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return {k: IntervalClusters([], [], [], 0.0) for k in k_values}
    edges = np.linspace(min_value, max_value, _INITIAL_BINS)
    while True:
        bins = _histogram(values_df, edges)
        splits = _find_optimal_splits(bins, max(k_values))
        fits = {
            k: _build_interval_clusters(bins, splits[min(k, len(bins))])
            for k in k_values
        }
        coarse_bins = bins[_flag_coarse_bins(bins, list(fits.values()))].nlargest(
            _SPLIT_BINS, "squares"
        )
        if coarse_bins.empty:
            return fits
        edges = np.concatenate(
            [
                bins.low,
                np.linspace(coarse_bins.low, coarse_bins.high, _SPLIT_WAYS).ravel(),
            ]
        )


def _histogram(values_df: DataFrame, edges: np.ndarray) -> pd.DataFrame:
    splits = [-np.inf, *np.unique(edges).tolist(), np.inf]
    # Adding zero normalises -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    values_df = values_df.withColumn("value", col("value") + 0.0)
    binned_df = Bucketizer(splits=splits, inputCol="value", outputCol="bin").transform(
        values_df
    )
    bins = binned_df.groupBy("bin").agg(
        count("*").alias("rows"),
        avg("value").alias("centre"),
        expr("var_pop(value) * count(*)").alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bins = bins.toArrow().to_pandas().sort_values("low", ignore_index=True)
    return bins.assign(centre=bins.centre.clip(bins.low, bins.high))


def _find_optimal_splits(bins: pd.DataFrame, max_clusters: int) -> dict[int, list[int]]:
    """Return, for each k, the bin indices of the cluster boundaries that minimise inertia."""
    weights = bins.rows.to_numpy(float)
    centres = bins.centre.to_numpy()
    max_clusters = min(max_clusters, len(bins))
    min_cost = np.full((max_clusters + 1, len(bins) + 1), np.inf)
    min_cost[0, 0] = 0.0
    last_start = np.zeros(min_cost.shape, dtype=int)
    for end in range(1, len(bins) + 1):
        weight = weights[:end][::-1]
        offset = centres[:end][::-1] - centres[end - 1]
        cost = np.cumsum(weight * offset**2) - np.cumsum(
            weight * offset
        ) ** 2 / np.cumsum(weight)
        total_costs = min_cost[:-1, :end] + cost[::-1]
        min_cost[1:, end], last_start[1:, end] = total_costs.min(
            axis=1
        ), total_costs.argmin(axis=1)

    splits = {}
    for k in range(1, max_clusters + 1):
        splits[k] = [len(bins)]
        for remaining in range(k, 0, -1):
            splits[k].insert(0, last_start[remaining, splits[k][0]])
    return splits


def _build_interval_clusters(bins: pd.DataFrame, splits: list[int]) -> IntervalClusters:
    counts = bins.rows.to_numpy()
    centres = bins.centre.to_numpy()
    maxima = bins.high.to_numpy()[np.array(splits[1:]) - 1]
    sizes = np.add.reduceat(counts, splits[:-1])
    means = (np.add.reduceat(counts * centres, splits[:-1]) / sizes).clip(
        bins.low.to_numpy()[splits[:-1]], maxima
    )
    inertia = (
        bins.squares.sum() + counts @ (centres - np.repeat(means, np.diff(splits))) ** 2
    )
    return IntervalClusters(
        maxima.tolist(), means.tolist(), sizes.tolist(), float(inertia)
    )


def _flag_coarse_bins(bins: pd.DataFrame, fits: list[IntervalClusters]) -> pd.Series:
    if bins.squares.sum() > _TOLERANCE * min(fit.inertia for fit in fits):
        return bins.low < bins.high
    is_coarse = pd.Series(False, bins.index)
    for fit in fits:
        boundaries = [(left + right) / 2 for left, right in pairwise(fit.means)]
        spans_boundary = np.searchsorted(boundaries, bins.low) != np.searchsorted(
            boundaries, bins.high
        )
        if (
            bins.rows[spans_boundary].sum()
            > _TOLERANCE * len(boundaries) * bins.rows.sum()
        ):
            is_coarse |= spans_boundary
    return is_coarse


def compute_interval_silhouettes(
    df: DataFrame, value_col: str, fits: dict[int, IntervalClusters]
) -> DataFrame:
    """Compute the exact mean ``silhouette`` over all rows for each ``k``, without pairwise comparisons.

    In one dimension, a point's mean distance to another cluster equals its distance to that cluster's mean, and
    its intra-cluster distances can be derived from running totals.
    """
    clusters_df = create_local_df(
        df.sparkSession,
        [
            (k, *cluster)
            for k, fit in fits.items()
            for cluster in zip(
                [-np.inf, *fit.tops],
                fit.tops,
                fit.means,
                [None, *fit.means],
                [*fit.means[1:], None],
            )
        ],
        "k int, above double, top double, mean double, mean_before double, mean_after double",
    )
    value_counts_df = df.groupBy(col(value_col).alias("value")).agg(
        count("*").alias("copies")
    )
    assigned_df = (
        value_counts_df.withColumn("k", explode(lit(list(fits)).cast("array<int>")))
        .join(broadcast(clusters_df), "k")
        .where("value > above AND value <= top")
        .withColumn("offset", expr("copies * (value - mean)"))
    )
    max_size = max((size for fit in fits.values() for size in fit.sizes), default=0)
    totals_df = add_running_totals(
        assigned_df,
        ["value"],
        ["copies", "offset"],
        ["k", "top"],
        longest_series=max_size,
    )
    distances_df = totals_df.selectExpr(
        "k",
        "copies",
        """try_divide(
            (value - mean) * (2 * running_copies - total_copies) + total_offset - 2 * running_offset,
            total_copies - 1) AS own""",
        "least(value - mean_before, mean_after - value) AS other",
    )
    score = "zeroifnull(try_divide(other - abs(own), greatest(own, other)))"
    return distances_df.groupBy("k").agg(
        expr(f"sum(copies * {score}) / sum(copies) AS silhouette")
    )
