"""Tests for WKT parsing, point-in-polygon matching, areas and outlines on synthetic edge-case geometries."""

import math

import numpy as np
import pytest

from mastlens.operators.spatial import with_simple_outlines
from mastlens.plans.sites import coverage
from mastlens.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    to_pandas,
    read_pandas_table,
    collect_rows,
    write_tables,
)

CENTRE = brute_force.to_metres([106.0, -7.0])


def make_box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


def make_star(num_vertices, inner_radius, outer_radius):
    angles = np.linspace(0, math.tau, num_vertices, endpoint=False)
    return np.column_stack([np.cos(angles), np.sin(angles)]) * np.resize(
        [inner_radius, outer_radius], (num_vertices, 1)
    )


# Each shape is a list of polygons, each a list of rings, in metres from the site's centre.
SHAPES = {
    "tiny": [[make_box(-300, -300, 300, 300)]],
    "medium": [[make_box(-2_000, -2_000, 2_000, 2_000)]],
    "huge": [[make_box(-9_000, -9_000, 9_000, 9_000)]],
    "clockwise": [[make_box(-400, -7_000, 6_000, 3_000)[::-1]]],
    "out of reach": [[make_box(8_000, 8_000, 9_000, 9_000)]],
    "apart": [[make_box(2_000, 2_000, 3_000, 3_000)]],
    "hole at centre": [
        [make_box(-9_000, -9_000, 9_000, 9_000), make_box(-2_000, -2_000, 2_000, 2_000)]
    ],
    "holes on rims": [
        [
            make_box(-9_000, -9_000, 9_000, 9_000),
            make_box(500, -300, 1_500, 300),
            make_box(-6_000, 0, -4_000, 900),
        ]
    ],
    "horseshoe": [
        [
            [
                (-3_000, 3_000),
                (3_000, 3_000),
                (3_000, -200),
                (600, -200),
                (600, 200),
                (2_000, 200),
                (2_000, 2_000),
                (-2_000, 2_000),
                (-2_000, 200),
                (-600, 200),
                (-600, -200),
                (-3_000, -200),
            ]
        ]
    ],
    "island in a lake": [
        [
            make_box(-4_000, -4_000, 4_000, 4_000),
            make_box(-3_000, -3_000, 3_000, 3_000),
        ],
        [make_box(1_500, 1_500, 2_500, 2_500)],
    ],
    "touching pieces": [
        [make_box(-7_000, -2_000, 0, 7_000)],
        [make_box(0, -2_000, 7_000, 7_000)],
    ],
    "corners on the rim": [
        [[(5_000, 0), (0, 5_000), (-1_000, 0), (0, -1_000), (0, -1_000)]]
    ],
    "tangent": [[make_box(-5_000, -1_000, 5_000, 5_000)]],
    "star": [[make_star(14, 600, 7_000)]],
}


def to_wkt(polygons):
    def format_ring(ring):
        points = brute_force.to_degrees(CENTRE + [*ring, ring[0]]).tolist()
        return "(" + ", ".join(f"{x} {y}" for x, y in points) + ")"

    return (
        "MULTIPOLYGON ("
        + ", ".join(
            "(" + ", ".join(map(format_ring, polygon)) + ")" for polygon in polygons
        )
        + ")"
    )


def make_site_row(site_id, wkt, longitude=106.0, latitude=-7.0):
    return {
        "site_id": site_id,
        "geometry_wkt": wkt,
        "longitude_fix": longitude,
        "latitude_fix": latitude,
    }


def compute_expected_coverage(wkt, centre, points):
    """Return boolean masks marking the points inside the core and wide coverage areas."""
    distances = np.linalg.norm(points - centre, axis=1)
    in_core = (
        brute_force.count_containing_polygons(brute_force.parse_wkt(wkt), points) > 0
    ) & (distances <= 5_000)
    return {"core": in_core, "wide": in_core | (distances <= 1_000)}


@pytest.fixture(scope="module")
def probes():
    rng = np.random.default_rng(6)
    return np.concatenate(
        [rng.uniform(-5_500, 5_500, (2_500, 2)), rng.uniform(-1_500, 1_500, (500, 2))]
    )


@pytest.fixture(scope="module")
def shapes_dir(spark, probes, tmp_path_factory):
    sites = [
        make_site_row(site_id, to_wkt(polygons)) for site_id, polygons in SHAPES.items()
    ]
    sites += [
        make_site_row("no centre", sites[0]["geometry_wkt"], None),
        make_site_row("no polygon", "POLYGON EMPTY"),
    ]
    outlets = [
        {"outlet_id": str(i), "longitude": x, "lattitude": y}
        for i, (x, y) in enumerate(brute_force.to_degrees(CENTRE + probes).tolist())
    ]
    return write_tables(tmp_path_factory.mktemp("shapes"), sites=sites, outlets=outlets)


def test_wkt_validation_reports_status_without_raising(spark, tmp_path):
    long_ring = ", ".join(f"{i} {i % 2}" for i in [*range(20_000), 0])
    status_by_wkt = {
        None: "missing",
        " \t": "missing",
        "multipolygon  Empty ": "empty",
        " polygon( (0 0,+1e0 0 ,\n1. .5, 0.0 -0) ) ": "ok",
        f"POLYGON (({long_ring}))": "ok",
        f"POLYGON (({long_ring}": "malformed",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))": "malformed",
        "POLYGON ((0 0, 1 1, 0 0))": "malformed",
        "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))": "malformed",
        "POLYGON ((0 0, 1e999 0, 1 1, 0 0))": "malformed",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)) and more": "malformed",
        "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))": "malformed",
        "POINT (1 2)": "malformed",
    }
    data_dir = write_tables(
        tmp_path,
        sites=[make_site_row(str(i), wkt) for i, wkt in enumerate(status_by_wkt)],
    )
    shapes_df = coverage.site_polygon_shapes(spark, data_dir).selectExpr(
        "site_id", "status", "isnotnull(point_count)"
    )
    assert_rows_equal(
        shapes_df,
        [
            (str(i), status, status == "ok")
            for i, status in enumerate(status_by_wkt.values())
        ],
    )


def test_jobs_tolerate_out_of_range_degenerate_and_self_intersecting_polygons(
    spark, tmp_path
):
    wkts = [
        "POLYGON ((-7 106, -6 106, -6 1e300, -7 106))",
        "POLYGON ((106 -7, 106 -7, 106 -7, 106 -7))",
    ]
    wkts.append(
        to_wkt([[[(-6_000, -6_000), (6_000, 6_000), (6_000, -6_000), (-6_000, 6_000)]]])
    )
    outlets = [{"outlet_id": "o", "longitude": 106.001, "lattitude": -7.0}]
    data_dir = write_tables(
        tmp_path,
        sites=[make_site_row(str(i), wkt) for i, wkt in enumerate(wkts)],
        outlets=outlets,
    )
    assert len(collect_rows(coverage.site_coverage_polygons(spark, data_dir))) == 6
    assert all(
        3.14 < area < 78.6
        for _, area in collect_rows(coverage.site_coverage_area(spark, data_dir))
    )
    pairs_df = coverage.outlet_coverage_pairs(spark, data_dir).select(
        "site_id", "in_core"
    )
    assert_rows_equal(pairs_df, [("0", False), ("1", False), ("2", True)])


def test_containment_includes_boundaries_and_excludes_holes(spark, tmp_path):
    wkt = "POLYGON ((1 1, 1.03 1, 1 1.03, 1 1), (1.002 1.002, 1.004 1.002, 1.004 1.004, 1.002 1.004, 1.002 1.002))"
    inside = [
        (1, 1),
        (1, 1.03),
        (1.01, 1),
        (1, 1.01),
        (1.013, 1.017),
        (1.002, 1.003),
        (1.001, 1.004),
    ]
    outside = [(1.003, 1.003), (0.999, 1), (0.999, 1.03), (1.013001, 1.017), (1.04, 1)]
    outlets = [
        {"outlet_id": "o", "longitude": x, "lattitude": y} for x, y in inside + outside
    ]
    data_dir = write_tables(
        tmp_path, sites=[make_site_row("s", wkt, 1.01, 1.01)], outlets=outlets
    )
    matched_df = (
        coverage.outlet_coverage_pairs(spark, data_dir)
        .where("in_core")
        .select("longitude", "lattitude")
    )
    assert sorted(collect_rows(matched_df)) == sorted(inside)


def test_outlet_coverage_pairs_match_brute_force(spark, shapes_dir, probes):
    expected = []
    for site_id, polygons in SHAPES.items():
        masks = compute_expected_coverage(to_wkt(polygons), CENTRE, CENTRE + probes)
        expected += [
            (site_id, str(i), bool(masks["core"][i]))
            for i in np.flatnonzero(masks["wide"])
        ]
    assert_rows_equal(
        coverage.outlet_coverage_pairs(spark, shapes_dir).select(
            "site_id", "outlet_id", "in_core"
        ),
        expected,
    )


def test_coverage_areas_match_exact_values_and_grid_estimates(spark, shapes_dir):
    areas = dict(collect_rows(coverage.site_coverage_area(spark, shapes_dir)))
    exact_areas = {
        "tiny": math.pi,
        "medium": 16,
        "huge": 25 * math.pi,
        "hole at centre": 26 * math.pi - 16,
    }
    assert {site_id: areas[site_id] for site_id in exact_areas} == pytest.approx(
        exact_areas, rel=1e-9
    )
    assert areas["no centre"] is None and areas["no polygon"] is None

    offsets = np.arange(-4_987.4, 5_000, 25)
    grid_points = CENTRE + np.stack(
        np.meshgrid(offsets, offsets + 0.3), axis=-1
    ).reshape(-1, 2)
    for site_id, polygons in SHAPES.items():
        estimated_area = (
            compute_expected_coverage(to_wkt(polygons), CENTRE, grid_points)[
                "wide"
            ].sum()
            * 25**2
            / 1e6
        )
        assert areas[site_id] == pytest.approx(estimated_area, rel=0.005), site_id


@pytest.mark.parametrize(
    ("half_width", "east", "pieces"),
    [
        (300, 0, [1, 1]),
        (2_000, 0, [1, 1]),
        (500, 3_000, [1, 2]),
        (6_000, 0, [1, 1]),
        (500, 9_000, [0, 1]),
    ]
    + [(900, 0, None), (4_000, 0, None)],
)
def test_simple_outline_is_null_only_when_polygon_crosses_coverage_circle(
    spark, tmp_path, half_width, east, pieces
):
    square = half_width * np.array([(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]) + (
        east,
        0,
    )
    ring_wkt = ", ".join(f"{10 + x / 111_319.5} {y / 111_319.5}" for x, y in square)
    site = {
        "site_id": "A",
        "longitude_fix": 10.0,
        "latitude_fix": 0.0,
        "geometry_wkt": f"POLYGON (({ring_wkt}))",
    }
    zones_df = coverage.build_site_zones(
        read_table(spark, write_tables(tmp_path, sites=[site]), "sites")
    )
    simple_outlines = (
        with_simple_outlines(zones_df, coverage.COVERAGE_RADII).first().plain
    )
    assert (simple_outlines and list(map(len, simple_outlines))) == pieces


@pytest.mark.parametrize("folder", ["shapes_dir", "messy_dir"])
def test_outlines_match_expected_coverage_within_tolerance(
    spark, request, probes, folder
):
    data_dir = request.getfixturevalue(folder)
    sites_pdf = read_pandas_table(data_dir, "sites").set_index("site_id")
    outlines = collect_rows(coverage.site_coverage_polygons(spark, data_dir))
    sites_with_coverage = (
        to_pandas(coverage.site_coverage_area(spark, data_dir)).dropna().site_id
    )
    assert sorted(row[:2] for row in outlines) == sorted(
        (site_id, kind) for site_id in sites_with_coverage for kind in ("core", "wide")
    )

    for site_id, kind, outline_wkt in outlines:
        site_wkt = sites_pdf.geometry_wkt[site_id]
        centre = brute_force.to_metres(
            [sites_pdf.longitude_fix[site_id], sites_pdf.latitude_fix[site_id]]
        )
        polygons, points = (
            brute_force.parse_wkt(outline_wkt),
            centre + probes[:: 1 if site_id in SHAPES else 10],
        )
        assert all(
            (ring[0] == ring[-1]).all() and len(ring) >= 4
            for polygon in polygons
            for ring in polygon
        )
        for point in points[
            brute_force.count_containing_polygons(polygons, points)
            != compute_expected_coverage(site_wkt, centre, points)[kind]
        ]:
            neighbourhood_mask = compute_expected_coverage(
                site_wkt, centre, point + make_star(16, 3, 3)
            )[kind]
            assert (
                neighbourhood_mask.any() and not neighbourhood_mask.all()
            ), f"{site_id}, {kind}: wrong more than 3 m from the boundary"
