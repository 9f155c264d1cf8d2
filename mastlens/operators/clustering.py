"""K-means clustering and PCA over a column of fixed-length arrays of doubles."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mastlens.functions.draws import DEFAULT_SEED, seeded_hash
from mastlens.operators.blocks import Block, BlockDataset, Sums
from mastlens.operators.tiles import as_matrix
from mastlens.runtime import checkpoint

# Number of sampling passes for candidate initial centres, and the minimum sample size per pass.
_DRAWS, _CANDIDATES_PER_DRAW = 3, 100
# Number of k-means++ restarts run on the candidates for each k.
_NUM_RESTARTS = 10
# K-means converges when the relative drop in inertia falls below the tolerance, typically well before the iteration limit.
_TOLERANCE, _MOST_STEPS = 1e-5, 1_000
# Bounds on distinct points per task: smaller tasks don't justify their launch overhead, larger ones are stragglers.
_LEAST_POINTS_PER_TASK = 2_000
_MOST_POINTS_PER_TASK = 1_000_000


@dataclass(frozen=True, eq=False)
class ClusteringModel:
    """A fitted k-means model. ``centres`` has one row per cluster, in descending order of cluster size."""

    centres: np.ndarray
    inertia: float

    @property
    def count(self) -> int:
        """The number of clusters, all of which are non-empty."""
        return len(self.centres)

    def assign(self, df: DataFrame, vector_col: str, output_col: str) -> DataFrame:
        """Add the zero-based index of each point's nearest centre as ``output_col``."""
        distance_structs = [
            f"({' + '.join(f'pow({vector_col}[{i}] - {x}D, 2)' for i, x in enumerate(centre))}, {cluster_id})"
            for cluster_id, centre in enumerate(self.centres.tolist())
        ]
        return df.withColumn(
            output_col,
            expr(
                f"least({', '.join(distance_structs)}).col2" if self.count > 1 else "0"
            ),
        )


def fit_clusters(
    df: DataFrame, vector_col: str, ks: Sequence[int], seed: int = DEFAULT_SEED
) -> dict[int, ClusteringModel]:
    """Run k-means to convergence for every k at once. The cluster count is capped at the number of distinct points.

    Each iteration is one pass that assigns the points for every unconverged k, so a sweep takes no more passes than its
    slowest k. Initialisation is also shared: candidates are sampled as in k-means|| (Bahmani et al., 2012) and weighted
    by the points nearest to them, and each k starts from the best of several clusterings of those candidates. Duplicate
    points are aggregated into one weighted point.
    """
    weighted_df = checkpoint(
        df.groupBy(col(vector_col).alias("vector")).agg(F.count("*").alias("copies"))
    )
    if not (ks and (num_distinct := weighted_df.count())):
        return {k: ClusteringModel(np.empty((0, 0)), 0.0) for k in ks}
    # Sampling and partitioning depend only on the points, ignoring low-order bits, so results match on any Spark cluster.
    hashed_df = weighted_df.withColumn(
        "ticket", seeded_hash(seed, "k-means", col("vector").cast("array<float>"))
    )
    num_partitions = max(
        2 + math.isqrt(num_distinct // _LEAST_POINTS_PER_TASK),
        num_distinct // _MOST_POINTS_PER_TASK,
    )
    blocks = BlockDataset.pack(
        hashed_df.repartition(num_partitions, "ticket").sortWithinPartitions("ticket"),
        num_partitions,
        _to_blocks,
    )

    coreset = _build_coreset(blocks, max(*ks, _CANDIDATES_PER_DRAW))
    effective_k = {k: min(k, len(coreset["points"])) for k in ks}
    unconverged = {
        k: _select_initial_centres(coreset, k, np.random.default_rng([seed, k]))
        for k in set(effective_k.values())
    }
    models = {}
    for _ in range(_MOST_STEPS):
        sums = blocks.total(partial(_cluster_sums, unconverged))
        updates = {
            k: _update_centres(centres, sums[k], coreset["points"])
            for k, centres in unconverged.items()
        }
        models |= {k: model for k, (_, model) in updates.items() if model}
        unconverged = {
            k: new_centres for k, (new_centres, model) in updates.items() if not model
        }
        if not unconverged:
            return {k: models[effective_k[k]] for k in ks}
    raise RuntimeError(
        f"K-means has not converged for k in {sorted(unconverged)} after {_MOST_STEPS} steps."
    )


def _to_blocks(batch: pa.RecordBatch) -> list[Block]:
    point_hashes = batch["ticket"].to_numpy().view(np.uint64)
    return [
        {
            "points": as_matrix(batch["vector"]),
            "copies": batch["copies"].to_numpy(),
            "tickets": point_hashes,
        }
    ]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point (row) to each centre (column). Identical vectors give exactly 0."""
    return sum(
        (point_coords[:, None] - centre_coords) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T)
    )


def _cluster_sums(centres_by_k: dict[int, np.ndarray], block: Block) -> Sums:
    """For each k and cluster, sum the point weights and the weighted squared distances and offsets from the centre."""
    points, sums = block["points"], {}
    for k, centres in centres_by_k.items():
        assignments = _squared_distances(points, centres).argmin(axis=1)
        offsets = (points - centres[assignments]).T
        point_stats = (1, (offsets**2).sum(axis=0), *offsets)
        sums[k] = np.column_stack(
            [
                np.bincount(assignments, block["copies"] * stat, k)
                for stat in point_stats
            ]
        )
    return sums


def _update_centres(
    centres: np.ndarray, sums: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ClusteringModel | None]:
    """Move the centres to their cluster means or, if a cluster is empty, reseed it with the farthest candidate.

    Returns the new centres and the fitted model, which is ``None`` until convergence.
    """
    counts = sums[:, 0]
    inertia = sums[:, 1].sum()
    offsets = sums[:, 2:]
    if not counts.all():
        reseeded = centres.copy()
        reseeded[counts.argmin()] = candidates[
            _squared_distances(candidates, centres[counts > 0]).min(axis=1).argmax()
        ]
        return reseeded, None
    means = centres + offsets / counts[:, None]
    improvement = (offsets**2 / counts[:, None]).sum()
    if improvement > _TOLERANCE * inertia and (means != centres).any():
        return means, None
    return means, ClusteringModel(
        centres[np.argsort(-counts, kind="stable")],
        max(float(inertia - improvement), 0.0),
    )


def _build_coreset(blocks: BlockDataset, sample_size: int) -> Block:
    """Summarise the data as the weighted means of the points nearest to each sampled candidate.

    Points are sampled in proportion to their weight and their squared distance from the candidates of earlier passes.
    """

    def merge_samples(*samples: np.ndarray) -> np.ndarray:
        rows = np.concatenate(samples)
        return rows[rows[:, 0].argsort(kind="stable")[:sample_size]]

    def sample_block(
        candidates: list[np.ndarray], salt: np.uint64, block: Block
    ) -> np.ndarray:
        weights = block["copies"] * (
            _squared_distances(block["points"], np.array(candidates)).min(axis=1)
            if candidates
            else 1
        )
        exp_variates = -np.log((block["tickets"] * salt + 0.5) / 2.0**64)
        is_new = weights > 0
        return merge_samples(
            np.column_stack(
                [exp_variates[is_new] / weights[is_new], block["points"][is_new]]
            )
        )

    candidates = []
    for salt in (
        np.random.default_rng(0).integers(1 << 64, size=_DRAWS, dtype=np.uint64) | 1
    ):
        candidates.extend(
            blocks.summarise(partial(sample_block, candidates, salt), merge_samples)[
                :, 1:
            ]
        )
    (sums,) = blocks.total(
        partial(_cluster_sums, {len(candidates): np.array(candidates)})
    ).values()
    return {
        "points": np.array(candidates) + sums[:, 2:] / sums[:, :1],
        "copies": sums[:, 0],
    }


def _select_initial_centres(
    coreset: Block, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster the coreset from several k-means++ initialisations and return the centres with the lowest inertia."""
    points = coreset["points"]

    def run_kmeans() -> ClusteringModel:
        centres, weights = points[:0], coreset["copies"]
        while len(centres) < k:
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
            weights = coreset["copies"] * _squared_distances(points, centres).min(
                axis=1
            )
        for _ in range(_MOST_STEPS):
            centres, model = _update_centres(
                centres, _cluster_sums({k: centres}, coreset)[k], points
            )
            if model:
                return model
        return ClusteringModel(centres, math.inf)

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)), key=lambda model: model.inertia
    ).centres


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal axes as unit-length rows in descending order of variance, each with its largest-magnitude entry positive."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def project(self, vector_col: str, num_components: int) -> Column:
        """Mean-centre an array column and project it onto the first ``num_components`` axes."""
        coordinates = [
            " + ".join(
                f"({vector_col}[{i}] - {self.mean[i]}D) * {weight}D"
                for i, weight in enumerate(axis)
            )
            for axis in self.axes[:num_components].tolist()
        ]
        return expr(f"array({', '.join(coordinates)})")


def fit_pca(df: DataFrame, vector_col: str, dimensions: int) -> PrincipalComponents:
    """Compute the principal components from the covariance matrix, which Spark aggregates in one pass."""
    pairs = list(combinations_with_replacement(range(dimensions), 2))
    mean_exprs = ", ".join(
        f"zeroifnull(avg({vector_col}[{i}]))" for i in range(dimensions)
    )
    covariance_exprs = ", ".join(
        f"zeroifnull(covar_pop({vector_col}[{i}], {vector_col}[{j}]))" for i, j in pairs
    )
    mean, upper_triangle = df.selectExpr(
        f"array({mean_exprs})", f"array({covariance_exprs})"
    ).first()

    covariance = np.zeros((dimensions, dimensions))
    covariance[np.triu_indices(dimensions)] = upper_triangle
    variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    axes = eigenvectors.T[::-1]
    largest_entries = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalComponents(
        np.array(mean), axes * np.sign(largest_entries), variances[::-1].clip(0)
    )
