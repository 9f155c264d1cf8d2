"""Tests for disc clipping and union on random polygons, many of which touch themselves or the circle exactly."""

import math

import numpy as np
import pytest

from mastlens.functions.disc_overlay import (
    ARC_TOLERANCE,
    region_to_polygons,
    polygons_to_region,
    clip_to_disc,
    union_with_disc,
)
from tests.brute_force import count_containing_polygons


def patchwork(random):
    """Generate random grid rectangles in either winding order, with shared edges and many vertices on the circles."""
    cell_size = random.choice([500, 600, 800, 1_000, 2_500, 3_000, 4_000, 5_000], 2)
    corners = np.array([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)], float)
    cells = [cell for cell in np.ndindex(6, 6) if random.random() < 0.45]
    return [
        [((corners + cell - 3) * cell_size)[:: random.choice([1, -1])]]
        for cell in cells
    ]


def splinter(random):
    """Generate a random star-shaped polygon near the origin, with or without a hole."""
    vertex_count = random.integers(5, 30)
    angles = (
        (np.arange(vertex_count) + 0.9 * random.random(vertex_count))
        * math.tau
        / vertex_count
    )
    ring = np.column_stack([np.cos(angles), np.sin(angles)]) * random.uniform(
        300, 9_000, (vertex_count, 1)
    )
    ring = np.vstack([ring, ring[0]])
    offset = random.normal(0, 1_500, 2)
    return [
        [offset + ring, offset + ring * random.uniform(0.1, 0.9)][
            : random.integers(1, 3)
        ]
    ]


@pytest.mark.parametrize("make_polygon", [patchwork, splinter])
def test_each_covered_point_is_in_exactly_one_polygon(make_polygon):
    random = np.random.default_rng(11)
    points = np.concatenate(
        [
            random.uniform(-5_200, 5_200, (200, 2)),
            random.uniform(-1_500, 1_500, (80, 2)),
        ]
    )
    points = points[
        np.abs(np.hypot(*points.T)[:, None] - [1_000, 5_000]).min(axis=1)
        > ARC_TOLERANCE
    ]
    distance = np.hypot(*points.T)
    for _ in range(300):
        multipolygon = make_polygon(random)
        clipped = clip_to_disc(
            polygons_to_region(
                [
                    [(ring @ [1, 1j]).tolist() for ring in polygon]
                    for polygon in multipolygon
                ]
            ),
            5_000,
        )
        in_clipped = (count_containing_polygons(multipolygon, points) > 0) & (
            distance <= 5_000
        )
        for region, expected in (
            (clipped, in_clipped),
            (union_with_disc(clipped, 1_000), in_clipped | (distance <= 1_000)),
        ):
            output_polygons = [
                [np.column_stack([np.real(ring), np.imag(ring)]) for ring in polygon]
                for polygon in region_to_polygons(region)
            ]
            assert (
                count_containing_polygons(output_polygons, points) == expected
            ).all()
