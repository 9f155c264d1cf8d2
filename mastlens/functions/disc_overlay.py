"""Intersection and union of a polygon with a disc centred on the origin.

Boundary traversal can't be written as column expressions, so it runs per row in Python. Points are complex
numbers. A region is a list of closed rings: exterior rings are anticlockwise and holes are clockwise.
"""

import cmath
import math
from itertools import pairwise

Ring = list[complex]

# Maximum distance between an arc and the chords that approximate it, in coordinate units.
ARC_TOLERANCE = 2.0
_EPSILON = 1e-6


def polygons_to_region(polygons: list[list[Ring]]) -> list[Ring]:
    """Flatten polygons (each an exterior ring followed by its holes) into a region, normalising winding order."""
    return [
        ring if (_signed_area(ring) > 0) == (ring_index == 0) else ring[::-1]
        for polygon in polygons
        for ring_index, ring in enumerate(polygon)
    ]


def region_to_polygons(region: list[Ring]) -> list[list[Ring]]:
    """Assign each hole of a region to the smallest exterior ring that contains it, and drop zero-area rings."""
    rings = sorted(region, key=_signed_area)
    polygons = [[ring] for ring in rings if _signed_area(ring) > _EPSILON]
    for hole in (ring for ring in rings if _signed_area(ring) < -_EPSILON):
        # Rings may touch, so test containment with a point just inside the hole.
        start, end = max(pairwise(hole), key=lambda edge: abs(edge[1] - edge[0]))
        interior_point = (start + end) / 2 - 1j * _EPSILON * (end - start)
        next(
            (
                polygon
                for polygon in polygons
                if _winding_number(polygon[:1], interior_point)
            ),
            [],
        ).append(hole)
    return polygons


def clip_to_disc(region: list[Ring], radius: float) -> list[Ring]:
    """Return the intersection of a region and the disc."""
    return _overlay(region, radius, keep_inside=True)


def union_with_disc(region: list[Ring], radius: float) -> list[Ring]:
    """Return the union of a region and the disc."""
    return _overlay(region, radius, keep_inside=False)


def _overlay(region: list[Ring], radius: float, keep_inside: bool) -> list[Ring]:
    """Keep the boundary on one side of the circle, and close it with anticlockwise arcs."""
    rings, chains = [], []
    for ring in region:
        ring_parts = _split_at_circle(ring, radius)
        keep_first = (abs(ring[0]) < radius) == keep_inside
        (rings if len(ring_parts) == 1 else chains).extend(
            ring_parts[0 if keep_first else 1 :: 2]
        )

    links = _link_chains(chains)
    while links:
        boundary, chain_index = [], min(links)
        while chain_index in links:
            next_index, angle, sweep_angle = links.pop(chain_index)
            boundary += (
                chains[chain_index] + _arc_points(radius, angle, sweep_angle)[1:]
            )
            chain_index = next_index
        rings.append([*boundary, boundary[0]])

    # If the boundary never crosses the circle, the links don't determine whether to add the full circle. Just inside
    # it, an intersection must match the region and a union must be filled, so take a majority vote of sample points.
    samples = [
        cmath.rect(radius - 2 * ARC_TOLERANCE, angle)
        for angle in (0.7, 1.9, 3.3, 4.4, 5.8)
    ]
    uncovered = [
        _winding_number(rings, point)
        < (_winding_number(region, point) if keep_inside else 1)
        for point in samples
    ]
    if 2 * sum(uncovered) > len(samples):
        rings.append([*_arc_points(radius, 0, math.tau), complex(radius)])
    return rings


def _link_chains(chains: list[Ring]) -> dict[int, tuple[int, float, float]]:
    """Map each chain index to (next chain index, end angle, sweep angle to the next chain).

    Ends and starts are matched around the circle like balanced parentheses. On ties, an end sorts before a start.
    """
    ends = [(cmath.phase(chain[-1]), i, False) for i, chain in enumerate(chains)]
    starts = [
        (cmath.phase(chain[0] * cmath.rect(1, _EPSILON)), i, True)
        for i, chain in enumerate(chains)
    ]
    links = {}
    unmatched_ends = []
    unmatched_starts = []
    for angle, i, is_start in sorted(ends + starts):
        if not is_start:
            unmatched_ends.append((i, angle))
        elif unmatched_ends:
            prev_index, end_angle = unmatched_ends.pop()
            links[prev_index] = i, end_angle, angle - end_angle
        else:
            unmatched_starts.append((i, angle + math.tau))
    for (prev_index, end_angle), (i, angle) in zip(
        reversed(unmatched_ends), unmatched_starts
    ):
        links[prev_index] = i, end_angle, angle - end_angle
    return links


def _split_at_circle(ring: Ring, radius: float) -> list[Ring]:
    """Split a ring where it crosses the circle. The first part contains the ring's first point."""
    parts = [[ring[0]]]
    for start, end in pairwise(ring):
        for intersection in _circle_intersections(start, end, radius):
            parts[-1].append(intersection)
            parts.append([intersection])
        parts[-1].append(end)
    if len(parts) > 1:
        parts[0] = parts.pop()[:-1] + parts[0]
    return parts


def _circle_intersections(start: complex, end: complex, radius: float) -> list[complex]:
    starts_inside = abs(start) < radius
    ends_inside = abs(end) < radius
    if start == end or (starts_inside and ends_inside):
        return []
    delta = end - start
    t_closest = -(start / delta).real
    half_chord = math.sqrt(
        max(radius**2 - abs(start + t_closest * delta) ** 2, 0)
    ) / abs(delta)
    entry_point = start + (t_closest - half_chord) * delta
    exit_point = start + (t_closest + half_chord) * delta
    if starts_inside != ends_inside:
        return [exit_point if starts_inside else entry_point]
    return [entry_point, exit_point] if half_chord > 0 and 0 < t_closest < 1 else []


def _arc_points(radius: float, start_angle: float, sweep_angle: float) -> list[complex]:
    """Return points along the arc that spans ``sweep_angle`` from ``start_angle``, excluding the endpoint."""
    num_steps = math.ceil(sweep_angle / math.sqrt(8 * ARC_TOLERANCE / radius))
    return [
        cmath.rect(radius, start_angle + sweep_angle * i / num_steps)
        for i in range(num_steps)
    ]


def _winding_number(region: list[Ring], point: complex) -> int:
    """Return the winding number of the rings around a point: 1 inside a region, 0 outside."""
    winding = 0
    for ring in region:
        for a, b in pairwise(ring):
            if (a.imag > point.imag) != (b.imag > point.imag):
                if (
                    point.real
                    < a.real + (point.imag - a.imag) * (b - a).real / (b - a).imag
                ):
                    winding += 1 if b.imag > a.imag else -1
    return winding


def _signed_area(ring: Ring) -> float:
    return sum((a.conjugate() * b).imag for a, b in pairwise(ring)) / 2
