"""Weighted equal-frequency binning of numeric features, so a fixed-size histogram can summarise any number of rows."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

# Bin 0 is reserved for missing values; the remaining bins are in ascending order.
BINS = 32
# Values are rounded up to this many significant bits before counting, which bounds the histogram size for any input.
_SIGNIFICANT_BITS = 10


def feature_array(features: Sequence[str]) -> Column:
    """Return the feature columns as an array of doubles, with nulls replaced by NaN."""
    return expr(
        "array("
        + ", ".join(f"coalesce(double(`{name}`), double('NaN'))" for name in features)
        + ")"
    )


class Binning(NamedTuple):
    """Ascending bin ``edges`` for each feature. A bin excludes its lower edge and includes its upper edge."""

    features: tuple[str, ...]
    edges: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], values_col: str, weight_col: str
    ) -> Self:
        """Compute bin edges from weighted counts over all rows. ``values_col`` holds each row's ``feature_array``.

        Unlike a quantile sketch, the counts don't depend on partitioning. Feature values that differ by less than
        0.2% may be indistinguishable, so subtract any large constant offset first.
        """
        exploded_df = df.select(
            weight_col, posexplode(values_col).alias("feature", "value")
        ).filter("abs(value) < 1e300D")
        step_expr = f"pow(2, floor(log2(greatest(abs(value), 1e-300D))) - {_SIGNIFICANT_BITS - 1})"
        counts_df = exploded_df.groupBy(
            "feature", expr(f"ceil(value / {step_expr}) * {step_expr} AS level")
        ).agg(F.sum(weight_col))
        feature_ids, levels, weights = (
            column.to_numpy() for column in counts_df.toArrow().sort_by("level").columns
        )
        edges = (
            _equal_frequency_edges(levels[feature_ids == i], weights[feature_ids == i])
            for i in range(len(features))
        )
        return cls(tuple(features), tuple(edges))

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Map a matrix of shape (examples, features) to bin indices of shape (features, examples)."""
        bins = [
            np.searchsorted(edges, column) + 1
            for edges, column in zip(self.edges, values.T, strict=True)
        ]
        return np.ascontiguousarray(np.where(np.isnan(values.T), 0, bins), np.uint8)


def _equal_frequency_edges(
    levels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Return edges that give each bin an equal share of the remaining weight, so a frequent value uses only one bin."""
    cumulative_weights = weights.cumsum()
    edges = []
    edge_index = -1
    for remaining_bins in range(BINS - 1, 1, -1):
        binned_weight = cumulative_weights[edge_index] if edges else 0.0
        target_index = (
            int(
                cumulative_weights.searchsorted(
                    binned_weight + (weights.sum() - binned_weight) / remaining_bins,
                    "right",
                )
            )
            - 1
        )
        edge_index = max(
            edge_index + 1, min(target_index, len(levels) - remaining_bins)
        )
        if edge_index >= len(levels) - 1:
            break
        edges.append(float(levels[edge_index]))
    return tuple(edges)
