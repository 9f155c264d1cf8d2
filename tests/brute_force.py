"""Brute-force reference implementations used to verify the library's results."""

import re
from functools import cache

import numpy as np

EARTH_RADIUS_M = 6_378_137


def distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix of the rows."""
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def top_k_similar(vectors: dict, k: int) -> list[tuple]:
    """Return (key, rank, neighbour key, cosine similarity) rows for each vector's k nearest neighbours."""
    keys = sorted(vectors)
    matrix = np.array([vectors[key] for key in keys], float)
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = matrix / np.where(norms == 0, 1, norms)[:, None]
    rows = []
    for key, cosines in zip(keys, (unit_vectors @ unit_vectors.T).tolist()):
        ranked = sorted(
            (-round(cosine, 9), neighbour, cosine)
            for neighbour, cosine in zip(keys, cosines)
            if neighbour != key
        )
        rows += [
            (key, rank, neighbour, cosine)
            for rank, (_, neighbour, cosine) in enumerate(ranked[:k], 1)
        ]
    return rows


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette coefficient directly from its definition."""
    scores = []
    for label, point_distances in zip(labels, distances(points)):
        n_peers = (labels == label).sum() - 1
        intra_dist = point_distances[labels == label].sum() / max(n_peers, 1)
        inter_dist = min(
            point_distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_peers and max(intra_dist, inter_dist)
            else 0.0
        )
    return float(np.mean(scores))


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = [points[labels == label] for label in set(labels)]
    return float(
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    )


def nearest_centroid_accuracy(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of points whose nearest centroid is that of their assigned cluster."""
    unique_labels = np.unique(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    return float(
        (
            unique_labels[
                np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            ]
            == labels
        ).mean()
    )


def optimal_inertias(values, max_clusters: int) -> list[float]:
    """Return the optimal 1-D k-means inertia for k = 1 to ``max_clusters``, over all splits of the sorted values."""
    values = np.sort(values)

    @cache
    def segment_inertia(start: int, end: int) -> float:
        return float(values[start:end].var() * (end - start))

    @cache
    def min_inertia(end: int, k: int) -> float:
        if k == 1:
            return segment_inertia(0, end)
        return min(
            min_inertia(split, k - 1) + segment_inertia(split, end)
            for split in range(k - 1, end)
        )

    return [min_inertia(len(values), k) for k in range(1, max_clusters + 1)]


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels != 1]).mean() + 1) / 2
    )


def min_max_scale(points: np.ndarray) -> np.ndarray:
    """Scale each column to the range [0, 1]."""
    return (points - points.min(axis=0)) / np.ptp(points, axis=0)


def to_metres(lon_lat) -> np.ndarray:
    """Project (longitude, latitude) pairs in degrees to Web Mercator metres."""
    longitude, latitude = np.radians(lon_lat).T
    return EARTH_RADIUS_M * np.stack([longitude, np.arcsinh(np.tan(latitude))], axis=-1)


def to_degrees(mercator_xy) -> np.ndarray:
    """Convert Web Mercator coordinates to (longitude, latitude) pairs in degrees."""
    x, y = np.asarray(mercator_xy).T / EARTH_RADIUS_M
    return np.degrees(np.stack([x, 2 * np.arctan(np.exp(y)) - np.pi / 2], axis=-1))


def parse_wkt(text: str) -> list[list[np.ndarray]]:
    """Parse a WKT polygon or multipolygon into polygons, each a list of rings in Web Mercator metres."""
    return [
        [
            to_metres(
                [
                    [float(coordinate) for coordinate in point.split()]
                    for point in ring.split(",")
                ]
            )
            for ring in re.findall(r"\(([^()]+)\)", polygon)
        ]
        for polygon in re.findall(r"\(\([^(].*?\)\)", text)
    ]


def count_containing_polygons(
    polygons: list[list[np.ndarray]], points: np.ndarray
) -> np.ndarray:
    """For each point, count the polygons that contain it: inside the exterior ring and outside every hole."""

    def ring_contains(ring: np.ndarray) -> np.ndarray:
        directions = (ring @ [1, 1j])[None] - (points @ [1, 1j])[:, None]
        return (
            np.abs(np.angle(directions[:, 1:] / directions[:, :-1]).sum(axis=1)) > np.pi
        )

    counts = np.zeros(len(points), int)
    for exterior, *holes in polygons:
        counts += np.all(
            [ring_contains(exterior), *[~ring_contains(hole) for hole in holes]], axis=0
        )
    return counts


def boosted_margins(
    points, labels, weights, train_mask, settings, rounds: int
) -> list[np.ndarray]:
    """Return every row's margin after each boosting round, trying every threshold and missing-value direction.

    Only rows in ``train_mask`` contribute gradients. With overlapping rounds, each tree level uses margins that are
    one round staler for every level below it.
    """
    history = [np.zeros(len(points))]

    def sum_grad_hess(mask: np.ndarray, margins: np.ndarray) -> tuple[float, float]:
        probability = 1 / (1 + np.exp(-margins))
        node_weights = weights * (mask & train_mask)
        return node_weights @ (probability - labels), node_weights @ (
            probability * (1 - probability)
        )

    def split_node(mask: np.ndarray, margins: np.ndarray) -> list[np.ndarray]:
        def score(node_mask: np.ndarray) -> float:
            gradient, hessian = sum_grad_hess(node_mask, margins)
            return (
                gradient**2 / (hessian + settings.l2)
                if hessian >= settings.min_child_weight
                else -np.inf
            )

        left_masks = [
            mask & ((values <= threshold) | (np.isnan(values) & missing_left))
            for values in points.T
            for missing_left in (True, False)
            for threshold in [-np.inf, *np.unique(values[~np.isnan(values)])]
        ]
        left = max(
            left_masks, key=lambda left: round(score(left) + score(mask & ~left), 6)
        )
        exceeds_min_gain = (
            score(left) + score(mask & ~left) > score(mask) + settings.min_gain
        )
        return [left, mask & ~left] if exceeds_min_gain else []

    for round_index in range(rounds):
        leaves, frontier = [], [np.ones(len(points), bool)]
        for levels_below in reversed(range(settings.max_depth)):
            margins, parents, frontier = (
                history[max(round_index - levels_below * settings.overlap_rounds, 0)],
                frontier,
                [],
            )
            for mask in parents:
                children = split_node(mask, margins)
                leaves += [] if children else [mask]
                for child in children:
                    (
                        frontier
                        if sum_grad_hess(child, margins)[1]
                        >= 2 * settings.min_child_weight
                        else leaves
                    ).append(child)
        leaf_stats = [
            (mask, *sum_grad_hess(mask, history[-1])) for mask in leaves + frontier
        ]
        history.append(
            history[-1]
            - settings.learning_rate
            * sum(mask * g / (h + settings.l2) for mask, g, h in leaf_stats)
        )
    return history[1:]
