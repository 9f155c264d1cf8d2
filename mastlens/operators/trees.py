"""Regression trees on binned features, grown level-wise from gradient histograms (Chen and Guestrin, 2016).

Trees of equal depth are stored as a batch. Within each level, nodes are indexed consecutively across trees:
the roots are 0, 1, 2 and so on, and the children of node n are 2n and 2n + 1.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np

from mastlens.operators.binning import BINS

# Gradients and leaf values are multiples of this step, which makes their sums exact and order-independent.
_QUANTIZATION_STEP = 2.0**-24
# Approximate number of leaf masks combined per batch, chosen to fit in the CPU cache.
_MASK_BATCH_SIZE = 1 << 14


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to the nearest multiple of the quantization step."""
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def to_fixed_point(margins: np.ndarray) -> np.ndarray:
    """Convert margins to whole numbers of quantization steps, preserving their order."""
    return margins * (1 / _QUANTIZATION_STEP)


class TreeLevel(NamedTuple):
    """Per-node splits of one level: a row goes left if its ``feature`` bin is between ``low`` and ``high`` inclusive.

    A ``low`` of 1 sends missing values right. Unsplit nodes have a ``high`` of ``BINS``, which sends all rows left.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the nodes that are split."""
        return self.high < BINS


def _levels_from_lists(level_lists: list) -> tuple[TreeLevel, ...]:
    return tuple(TreeLevel(*np.array(level)) for level in level_lists)


def compute_node_indices(
    num_trees: int, levels: Sequence[TreeLevel], bins: np.ndarray
) -> np.ndarray:
    """Return the index of the node each example reaches after traversing ``levels``, with one row per tree."""
    num_examples = bins.shape[1]
    node_idx = np.arange(num_trees)[:, None]
    example_idx = np.arange(num_examples)
    for feature, low, high in levels:
        bin_idx = bins.take((feature * num_examples).take(node_idx) + example_idx)
        node_idx = 2 * node_idx + (
            (bin_idx < low.astype(np.uint8).take(node_idx))
            | (bin_idx > high.astype(np.uint8).take(node_idx))
        )
    return np.broadcast_to(node_idx, (num_trees, num_examples))


class TreeEnsemble(NamedTuple):
    """Fitted trees and each leaf's contribution to the log-odds."""

    levels: tuple[TreeLevel, ...]
    values: np.ndarray

    @classmethod
    def from_lists(cls, levels: list, values: list) -> Self:
        """Deserialize an ensemble from nested lists."""
        return cls(_levels_from_lists(levels), np.array(values))

    def to_lists(self) -> list:
        """Serialize to the arguments of ``from_lists``."""
        return [list(map(list, self.levels)), self.values]

    def look_up(self, cells: "PairCells") -> np.ndarray:
        """Return each example's margin, summed over all trees."""
        return self.values.take(
            compute_node_indices(len(self.levels[0].feature), self.levels, cells.bins)
        ).sum(axis=0)


class PairCells:
    """Each example's cell index in the joint bin table of a feature pair, cached per pair and shared across trees."""

    def __init__(self, bins: np.ndarray):
        self.bins, self._cells = bins, {}

    def __getitem__(self, pair: tuple[int, int]) -> np.ndarray:
        if pair not in self._cells:
            self._cells[pair] = (
                self.bins[pair[0]] * np.uint16(BINS) + self.bins[pair[1]]
            ).astype(np.intp)
        return self._cells[pair]


class PairTables(NamedTuple):
    """Trees that each use one or two features, summed into one margin lookup table per feature pair.

    Scoring an example costs one lookup per pair, regardless of the number of trees.
    """

    tables: dict[tuple[int, int], np.ndarray]

    @classmethod
    def of(cls, trees: TreeEnsemble) -> Self:
        """Build lookup tables from trees that each split on at most two features."""
        num_trees = len(trees.levels[0].feature)
        split_features = np.hstack(
            [
                np.where(level.is_split, level.feature, -1).reshape(num_trees, -1)
                for level in trees.levels
            ]
        )
        last_feature = split_features.max(axis=1, initial=0)
        first_feature = np.where(
            split_features < 0, last_feature[:, None], split_features
        ).min(axis=1)
        pairs = np.column_stack([first_feature, last_feature])
        reachable = (
            _reachable_bin_mask(pairs, trees.levels)
            .astype(float)
            .reshape(num_trees, -1, 2, BINS)
        )
        tree_tables = (
            reachable[:, :, 0] * trees.values.reshape(num_trees, -1, 1)
        ).swapaxes(1, 2) @ reachable[:, :, 1]
        return cls.total(
            cls({tuple(pair): table.ravel()})
            for pair, table in zip(pairs.tolist(), tree_tables)
        )

    @classmethod
    def total(cls, parts: Iterable[Self]) -> Self:
        """Sum the lookup tables by feature pair."""
        tables = {}
        for part in parts:
            for pair, table in part.tables.items():
                tables[pair] = tables[pair] + table if pair in tables else table
        return cls(tables)

    def look_up(self, cells: PairCells) -> np.ndarray:
        """Return each example's margin, summed over all trees."""
        margins = np.zeros(cells.bins.shape[1])
        for pair, table in self.tables.items():
            margins += table.take(cells[pair], mode="wrap")
        return margins


class LeafMasks(NamedTuple):
    """Shallow trees encoded as one bitmask per feature, bin and tree, with a bit set for each reachable leaf.

    The bitwise AND of an example's masks identifies its leaf without tree traversal (based on Lucchese et al., 2015).
    """

    masks: np.ndarray
    values: np.ndarray

    @staticmethod
    def suit(depth: int, num_features: int) -> bool:
        """Return whether a tree's leaves fit in a 64-bit mask and one mask per feature is cheaper than traversal."""
        return 1 << depth <= 64 and num_features <= 4 * depth

    @classmethod
    def of(cls, rounds: Sequence[TreeEnsemble], num_features: int) -> Self:
        """Build leaf masks over ``num_features`` features from one or more boosting rounds of equal depth."""
        levels = [
            TreeLevel(*np.hstack(same_depth))
            for same_depth in zip(*(trees.levels for trees in rounds), strict=True)
        ]
        num_trees = len(levels[0].feature)
        reachable = _reachable_bin_mask(
            np.tile(np.arange(num_features), (num_trees, 1)), levels
        ).reshape(num_trees, -1, num_features, BINS)
        masks = sum(
            reachable[:, leaf] * np.uint64(1 << leaf)
            for leaf in range(reachable.shape[1])
        )
        values = np.concatenate([trees.values for trees in rounds]).reshape(
            num_trees, -1
        )
        return cls(np.ascontiguousarray(masks.transpose(1, 2, 0)), values)

    def look_up(self, cells: PairCells) -> np.ndarray:
        """Return each example's margin, summed over all trees."""
        (num_trees, num_leaves), margins = self.values.shape, []
        leaf_offsets = np.arange(num_trees) * num_leaves
        for bins in np.array_split(
            cells.bins, 1 + num_trees * cells.bins.shape[1] // _MASK_BATCH_SIZE, axis=1
        ):
            leaf_bits = reduce(
                np.bitwise_and,
                (
                    masks.take(feature_bins, axis=0)
                    for masks, feature_bins in zip(self.masks, bins)
                ),
            )
            margins.append(
                self.values.take(leaf_offsets + np.bitwise_count(leaf_bits - 1)).sum(
                    axis=1
                )
            )
        return np.concatenate(margins)


def _reachable_bin_mask(
    features: np.ndarray, levels: Sequence[TreeLevel]
) -> np.ndarray:
    """Return a mask of the bins that can reach each node below ``levels``. ``features`` has one row per tree."""
    bin_idx = np.arange(BINS)
    reachable = np.ones((*features.shape, BINS), bool)
    for depth, level in enumerate(levels):
        is_other_feature = (
            level.feature[:, None] != features.repeat(1 << depth, axis=0)
        )[..., None]
        goes_left = (bin_idx >= level.low[:, None, None]) & (
            bin_idx <= level.high[:, None, None]
        )
        child_masks = (
            reachable & (is_other_feature | goes_left),
            reachable & (is_other_feature | ~goes_left) & level.is_split[:, None, None],
        )
        reachable = np.stack(child_masks, axis=1).reshape(-1, features.shape[1], BINS)
    return reachable


class GrowingTrees(NamedTuple):
    """A batch of partially grown trees.

    Each tree has a row of candidate ``features`` and an odd salt in ``salts`` that determines its row sample.
    ``is_open`` marks the nodes below ``levels`` that are eligible for the next split.
    """

    features: np.ndarray
    salts: np.ndarray
    levels: tuple[TreeLevel, ...]
    is_open: np.ndarray

    @classmethod
    def plant(
        cls,
        num_trees: int,
        num_features: int,
        feature_fraction: float,
        rng: np.random.Generator,
    ) -> Self:
        """Initialize trees that each use a random ``feature_fraction`` of the features, rounded up."""
        shuffled = rng.permuted(
            np.tile(np.arange(num_features), (num_trees, 1)), axis=1
        )
        sampled_features = np.sort(
            shuffled[:, : int(np.ceil(num_features * feature_fraction))], axis=1
        )
        return cls(
            sampled_features,
            rng.integers(1 << 32, size=(num_trees, 1), dtype=np.uint32) | 1,
            (),
            np.ones(num_trees, bool),
        )

    @classmethod
    def from_lists(
        cls, features: list, salts: list, levels: list, is_open: list
    ) -> Self:
        """Deserialize partially grown trees from nested lists."""
        return cls(
            np.array(features),
            np.array(salts, np.uint32),
            _levels_from_lists(levels),
            np.array(is_open),
        )

    def to_lists(self) -> list:
        """Serialize to the arguments of ``from_lists``."""
        return [self.features, self.salts, list(map(list, self.levels)), self.is_open]

    @property
    def is_narrow(self) -> bool:
        """Whether each tree uses at most two features, so that a joint histogram can replace its rows."""
        return self.features.shape[1] <= 2

    @property
    def histogram_bytes(self) -> int:
        """The size of the histograms a task computes for these trees, at two doubles per bin."""
        num_histograms = (
            len(self.salts) * BINS
            if self.is_narrow
            else int(self.is_open.sum()) * self.features.shape[1]
        )
        return 16 * num_histograms * BINS

    def _sampled(self, row_hashes: np.ndarray, row_fraction: float) -> np.ndarray:
        return row_hashes * self.salts <= int(row_fraction * 0xFFFFFFFF)

    def measure(
        self,
        bins: np.ndarray,
        row_hashes: np.ndarray,
        grad_hess: np.ndarray,
        row_fraction: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the gradient and Hessian rows of ``grad_hess`` into node totals and per-feature histograms of open nodes."""
        node_idx = compute_node_indices(len(self.salts), self.levels, bins)
        sample_idx = np.flatnonzero(self._sampled(row_hashes, row_fraction))
        node_idx, grad_hess = node_idx.ravel().take(sample_idx), grad_hess.take(
            sample_idx, axis=1, mode="wrap"
        )
        totals = np.array(
            [np.bincount(node_idx, weights, len(self.is_open)) for weights in grad_hess]
        )

        # Rows in closed nodes accumulate in an extra trailing histogram, which is discarded.
        num_open = int(self.is_open.sum())
        bin_offsets = (
            np.where(self.is_open, self.is_open.cumsum() - 1, num_open) * BINS
        ).take(node_idx)
        histograms = np.empty((2, num_open + 1, self.features.shape[1], BINS))
        for feature_pos, features in enumerate(self.features.T):
            bin_idx = bin_offsets + bins[features].take(sample_idx)
            for stat_idx, weights in enumerate(grad_hess):
                histograms[stat_idx, :, feature_pos] = np.bincount(
                    bin_idx, weights, (num_open + 1) * BINS
                ).reshape(-1, BINS)
        return totals, histograms[:, :num_open]

    def tabulate(
        self,
        bins: np.ndarray,
        row_hashes: np.ndarray,
        grad_hess: np.ndarray,
        row_fraction: float,
    ) -> np.ndarray:
        """Sum each row of ``grad_hess`` into a joint histogram over each narrow tree's first and last feature."""
        tables = np.empty((len(grad_hess), len(self.salts), BINS * BINS))
        cells = bins[self.features[:, 0]] * np.uint16(BINS) + bins[self.features[:, -1]]
        for tree_idx, sample_idx in enumerate(
            map(np.flatnonzero, self._sampled(row_hashes, row_fraction))
        ):
            cell_idx = cells[tree_idx].take(sample_idx).astype(np.intp)
            for stat_idx, weights in enumerate(grad_hess):
                tables[stat_idx, tree_idx] = np.bincount(
                    cell_idx, weights.take(sample_idx, mode="wrap"), BINS * BINS
                )
        return tables.reshape(len(grad_hess), -1, BINS, BINS)

    def measure_tables(self, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the result of ``measure`` at any depth from the output of ``tabulate``, without rescanning rows."""
        reachable = _reachable_bin_mask(self.features[:, [0, -1]], self.levels)
        first_mask, last_mask = (
            reachable.astype(float)
            .reshape(len(self.salts), -1, 2, BINS)
            .transpose(2, 0, 1, 3)
        )
        marginals = [
            first_mask * (last_mask @ tables.swapaxes(-1, -2)),
            last_mask * (first_mask @ tables),
        ][: self.features.shape[1]]
        histograms = np.stack(marginals, axis=3).reshape(2, len(self.is_open), -1, BINS)
        return histograms[:, :, 0].sum(axis=-1), histograms[:, self.is_open]

    def split(
        self,
        totals: np.ndarray,
        histograms: np.ndarray,
        min_gain: float,
        min_child_weight: float,
        l2: float,
    ) -> tuple[Self, np.ndarray]:
        """Add a level of highest-gain splits from the aggregated ``measure`` output; also return the child totals."""
        nodes = np.flatnonzero(self.is_open)
        cumulative = histograms.cumsum(axis=-1)
        # If there are missing values, also evaluate sending them right.
        left_by_direction = (
            [cumulative, cumulative - histograms[..., :1]]
            if histograms[1, ..., 0].any()
            else [cumulative]
        )
        candidate_shape = (self.features.shape[1], len(left_by_direction), BINS)
        left = np.stack(left_by_direction, axis=3).reshape(
            2, len(nodes), np.prod(candidate_shape)
        )
        parent = totals[:, nodes, None]
        right = parent - left

        def structure_score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + l2)

        meets_min_weight = np.minimum(left[1], right[1]) >= max(
            min_child_weight, _QUANTIZATION_STEP
        )
        gains = np.where(
            meets_min_weight,
            structure_score(left) + structure_score(right) - structure_score(parent),
            0.0,
        )
        splittable_idx = np.flatnonzero(
            gains.max(axis=1) > max(min_gain, _QUANTIZATION_STEP)
        )
        nodes = nodes[splittable_idx]
        best_splits = gains.argmax(axis=1)[splittable_idx]

        num_nodes = len(self.is_open)
        level = TreeLevel(
            np.zeros(num_nodes, int), np.zeros(num_nodes, int), np.full(num_nodes, BINS)
        )
        left_totals = totals.copy()
        feature_pos, level.low[nodes], level.high[nodes] = np.unravel_index(
            best_splits, candidate_shape
        )
        level.feature[nodes] = self.features[nodes >> len(self.levels), feature_pos]
        left_totals[:, nodes] = left[:, splittable_idx, best_splits]
        child_totals = np.stack([left_totals, totals - left_totals], axis=-1).reshape(
            2, -1
        )
        is_open = level.is_split.repeat(2) & (child_totals[1] >= 2 * min_child_weight)
        return (
            self._replace(levels=(*self.levels, level), is_open=is_open),
            child_totals,
        )

    def finished(
        self, leaf_totals: np.ndarray, learning_rate: float, l2: float
    ) -> TreeEnsemble:
        """Return the fitted trees, with each leaf value set to its Newton step scaled by ``learning_rate``."""
        return TreeEnsemble(
            self.levels,
            quantize(-learning_rate * leaf_totals[0] / (leaf_totals[1] + l2)),
        )
