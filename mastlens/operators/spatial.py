"""Spatial joins, areas and outlines for coverage zones.

A zone is a polygon with a centre. Its *core* coverage is the polygon clipped to ``CoverageRadii.core`` metres
from the centre. Its *wide* coverage adds everything within ``CoverageRadii.near`` metres, whether or not it is
in the polygon. Distances and areas are measured in the Web Mercator plane.
"""

import json
import math
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    parse_json,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from mastlens.functions import geometry
from mastlens.functions.disc_overlay import (
    region_to_polygons,
    polygons_to_region,
    clip_to_disc,
    union_with_disc,
)
from mastlens.operators.joins import salted_join

# A grid cell with more points than this, such as one covering a market hall, is salted across tasks.
_POINTS_PER_SALT = 1_000


class CoverageRadii(NamedTuple):
    """The two coverage radii in metres; ``near`` is at most ``core``."""

    core: float
    near: float


def is_valid_coordinate(lon_col: str, lat_col: str) -> Column:
    """Return whether the coordinates can be projected to Web Mercator."""
    return expr(f"abs({lon_col}) <= 180 AND abs({lat_col}) < 90")


def build_zones(
    df: DataFrame, key_col: str, lon_col: str, lat_col: str, wkt_col: str
) -> DataFrame:
    """Build zones from the rows with a valid centre and a parseable polygon, dropping all other rows."""
    x, y = geometry.to_web_mercator(lon_col, lat_col)
    return df.filter(is_valid_coordinate(lon_col, lat_col)).select(
        key_col,
        x.alias("centre_x"),
        y.alias("centre_y"),
        explode(geometry.parse_wkt(wkt_col)).alias("shape"),
    )


def join_points_to_zones(
    zones_df: DataFrame,
    key_col: str,
    points_df: DataFrame,
    lon_col: str,
    lat_col: str,
    radii: CoverageRadii,
) -> DataFrame:
    """Join each zone's ``key_col`` to the points in its wide coverage, adding an ``in_core`` flag.

    Each point is assigned to one grid cell. Each zone is replicated to the cells it may overlap (at most 25),
    keeping only the edges at each cell's latitude. An equi-join on the cell finds the candidate pairs.
    """
    cell_size = radii.core / 2
    x, y = geometry.to_web_mercator(lon_col, lat_col)
    point_cells_df = points_df.filter(
        is_valid_coordinate(lon_col, lat_col)
    ).withColumns({"_x": x, "_y": y})
    point_cells_df = point_cells_df.selectExpr(
        "*", f"floor(_x / {cell_size}D) AS _column", f"floor(_y / {cell_size}D) AS _row"
    )

    zone_cells_df = _explode_to_grid_cells(zones_df, radii, cell_size)
    distance = expr(
        "sqrt((_x - centre_x) * (_x - centre_x) + (_y - centre_y) * (_y - centre_y))"
    )
    in_bbox = expr(
        f"{lon_col} BETWEEN _west AND _east AND {lat_col} BETWEEN _south AND _north"
    )
    in_core = (
        in_bbox
        & (distance <= radii.core)
        & geometry.covers_point("_edges", lon_col, lat_col)
    )
    return (
        salted_join(
            point_cells_df, zone_cells_df, ["_column", "_row"], _POINTS_PER_SALT
        )
        .filter((distance <= radii.near) | in_core)
        .select(key_col, *points_df.columns, in_core.alias("in_core"))
    )


def _explode_to_grid_cells(
    zones_df: DataFrame, radii: CoverageRadii, cell_size: float
) -> DataFrame:
    """Replicate each zone, with its bounding box, to every grid cell (``_row``, ``_column``) it may overlap."""

    def cell_range(low: Column, high: Column, centre: Column) -> Column:
        start = least(greatest(low, centre - radii.core), centre - radii.near)
        end = greatest(least(high, centre + radii.core), centre + radii.near)
        return sequence(floor(start / cell_size), floor(end / cell_size))

    def with_latitude_bounds(grid_row: Column) -> Column:
        # Pad the grid row by one metre so that round-trip projection error can't drop an edge.
        south, north = (
            geometry.to_lon_lat(lit(0.0), grid_row * cell_size + offset)[1]
            for offset in (-1, cell_size + 1)
        )
        return struct(
            grid_row.alias("_row"), south.alias("_row_south"), north.alias("_row_north")
        )

    bbox = {f"_{name}": bound for name, bound in bounding_box("shape").items()}
    min_x, min_y = _project_vertex(col("_west"), col("_south"))
    max_x, max_y = _project_vertex(col("_east"), col("_north"))
    overlaps_row = (
        "greatest(e.y1, e.y2) >= _row_south AND least(e.y1, e.y2) <= _row_north"
    )
    return (
        zones_df.withColumns(bbox | {"_edges": geometry.polygon_edges("shape")})
        .select(
            "*",
            inline(
                transform(
                    cell_range(min_y, max_y, col("centre_y")), with_latitude_bounds
                )
            ),
        )
        .withColumn(
            "_edges",
            expr(f"transform(_edges, edges -> filter(edges, e -> {overlaps_row}))"),
        )
        .withColumn("_column", explode(cell_range(min_x, max_x, col("centre_x"))))
    )


def _project_vertex(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Project a polygon vertex to Web Mercator, clamping out-of-range coordinates first."""

    def clamp(degrees: Column, limit: float) -> Column:
        return least(greatest(degrees, lit(-limit)), lit(limit))

    return geometry.to_web_mercator(clamp(longitude, 360.0), clamp(latitude, 89.9))


def bounding_box(shape_col: str) -> dict[str, Column]:
    """Return the ``west``, ``east``, ``south`` and ``north`` bounds of each shape in a column."""
    vertices = f"flatten(flatten({shape_col}))"
    return {
        "west": expr(f"array_min({vertices}.x)"),
        "east": expr(f"array_max({vertices}.x)"),
        "south": expr(f"array_min({vertices}.y)"),
        "north": expr(f"array_max({vertices}.y)"),
    }


def _to_local_coordinates(zones_df: DataFrame) -> DataFrame:
    """Convert each shape to coordinates in metres relative to its zone's centre."""

    def offset_from_centre(
        longitude: Column, latitude: Column
    ) -> tuple[Column, Column]:
        x, y = _project_vertex(longitude, latitude)
        return x - col("centre_x"), y - col("centre_y")

    return zones_df.withColumn(
        "shape", geometry.transform_points("shape", offset_from_centre)
    )


def compute_wide_coverage_area(
    zones_df: DataFrame, key_col: str, radii: CoverageRadii
) -> DataFrame:
    """Compute the exact ``area_m2`` of each zone's wide coverage.

    The area is the near disc plus the part of the polygon between the two circles. A ring's area inside a circle
    is a signed sum over its edges: a triangle with the centre where the edge runs inside the circle, and a
    sector where it runs outside.
    """
    edges_df = (
        _to_local_coordinates(zones_df)
        .select(key_col, posexplode("shape").alias("piece_no", "piece"))
        .select(key_col, "piece_no", posexplode("piece").alias("ring_no", "ring"))
        .select(
            key_col, "piece_no", "ring_no", inline(geometry.ring_edges(col("ring")))
        )
        .withColumn("length", expr("nullif(hypot(x2 - x1, y2 - y1), 0)"))
    )
    # Each edge runs from `start` to `stop` along its own line, at signed distance `offset` from the centre.
    edges_df = edges_df.selectExpr(
        key_col,
        "piece_no",
        "ring_no",
        "(x1 * y2 - x2 * y1) / length AS offset",
        "(x1 * (x2 - x1) + y1 * (y2 - y1)) / length AS start",
        "(x2 * (x2 - x1) + y2 * (y2 - y1)) / length AS stop",
    )
    area_in_annulus = _swept_area(radii.core) - _swept_area(radii.near)
    ring_areas_df = edges_df.groupBy(key_col, "piece_no", "ring_no").agg(
        F.abs(zeroifnull(F.sum(when(col("offset") != 0, area_in_annulus)))).alias(
            "area"
        )
    )
    polygon_area = expr("greatest(sum(if(ring_no = 0, area, -area)), 0)")
    return ring_areas_df.groupBy(key_col).agg(
        (polygon_area + math.pi * radii.near**2).alias("area_m2")
    )


def _swept_area(radius: float) -> Column:
    radius_squared = f"{float(radius) ** 2}D"
    half_chord = f"sqrt(greatest({radius_squared} - offset * offset, 0))"

    def antiderivative(position: str) -> str:
        clamped = f"least(greatest({position}, -{half_chord}), {half_chord})"
        return f"(offset * {clamped} + {radius_squared} * (atan({position} / offset) - atan({clamped} / offset)))"

    return expr(f"({antiderivative('stop')} - {antiderivative('start')}) / 2")


def _trace_outlines(shapes: pa.Array, radii: CoverageRadii) -> pa.Array:
    """Compute the core and wide outlines of each shape. Points are converted to and from Arrow as flat arrays."""
    rings = shapes.flatten().flatten()
    x, y = (axis.to_numpy() for axis in rings.flatten().flatten())
    nested = (x + 1j * y).tolist()
    for list_array in (rings, shapes.flatten(), shapes):
        end_offsets = (
            list_array.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        )
        nested = [nested[start:end] for start, end in pairwise([0, *end_offsets])]

    def compute_outlines(polygons: list) -> list:
        core = clip_to_disc(polygons_to_region(polygons), radii.core)
        return [
            region_to_polygons(core),
            region_to_polygons(union_with_disc(core, radii.near)),
        ]

    nested, offsets = [
        compute_outlines(polygons) if polygons else [] for polygons in nested
    ], []
    for _ in ("rows", "outlines", "pieces", "rings"):
        offsets.append(np.cumsum([0, *map(len, nested)]))
        nested = list(chain.from_iterable(nested))
    points = np.array(nested, complex)
    outlines = pa.StructArray.from_arrays([points.real, points.imag], ["x", "y"])
    for level_offsets in reversed(offsets):
        outlines = pa.ListArray.from_arrays(level_offsets, outlines)
    return outlines


def _simple_outlines(radii: CoverageRadii) -> Column:
    """Return the core and wide outlines of a ``shape`` inside, between or outside the circles; otherwise null."""

    def disc_literal(radius: float) -> Column:
        (ring,) = union_with_disc([], radius)
        points = [{"x": point.real, "y": point.imag} for point in ring]
        return parse_json(lit(json.dumps([[points]]))).cast(geometry.SHAPE_TYPE)

    shape = col("shape")
    empty_shape = array().cast(geometry.SHAPE_TYPE)
    near_disc = disc_literal(radii.near)
    core_disc = disc_literal(radii.core)
    covers_centre = geometry.covers_point("edges", "0", "0")
    outlines_if_outside = when(covers_centre, array(core_disc, core_disc)).otherwise(
        array(empty_shape, near_disc)
    )
    outlines_if_between = array(
        shape, when(covers_centre, shape).otherwise(concat(shape, near_disc))
    )
    return (
        when(col("farthest") <= radii.near, array(shape, near_disc))
        .when(col("nearest") > radii.core, outlines_if_outside)
        .when(
            (col("nearest") > radii.near) & (col("farthest") <= radii.core),
            outlines_if_between,
        )
    )


def with_simple_outlines(zones_df: DataFrame, radii: CoverageRadii) -> DataFrame:
    """Convert each ``shape`` to metres from its centre, and add its outlines as ``plain`` if it needs no clipping."""
    edge_fraction = "try_divide(e.x1 * (e.x1 - e.x2) + e.y1 * (e.y1 - e.y2), pow(e.x2 - e.x1, 2) + pow(e.y2 - e.y1, 2))"
    edge_fraction = f"least(greatest({edge_fraction}, 0), 1)"
    edge_distance = f"hypot(e.x1 + {edge_fraction} * (e.x2 - e.x1), e.y1 + {edge_fraction} * (e.y2 - e.y1))"
    distances = {
        "nearest": expr(f"array_min(transform(flatten(edges), e -> {edge_distance}))"),
        "farthest": expr(
            "array_max(transform(flatten(edges), e -> hypot(e.x1, e.y1)))"
        ),
    }
    distances_df = (
        _to_local_coordinates(zones_df)
        .withColumn("edges", geometry.polygon_edges("shape"))
        .withColumns(distances)
    )
    return distances_df.withColumn("plain", _simple_outlines(radii)).drop(
        "edges", *distances
    )


def build_coverage_outlines(
    zones_df: DataFrame, key_col: str, radii: CoverageRadii
) -> DataFrame:
    """Return one row per zone and ``coverage`` (``core`` or ``wide``), with its ``coverage_wkt`` in degrees.

    Only shapes whose boundary lies on both sides of a circle are sent to the Python UDF for clipping.
    """

    @arrow_udf(f"array<{geometry.SHAPE_TYPE}>")
    def trace_outlines_udf(shapes: pa.Array) -> pa.Array:
        return _trace_outlines(shapes, radii)

    def to_degrees(x: Column, y: Column) -> tuple[Column, Column]:
        return geometry.to_lon_lat(x + col("centre_x"), y + col("centre_y"))

    return (
        with_simple_outlines(zones_df, radii)
        .withColumn(
            "both",
            coalesce(
                "plain", trace_outlines_udf(expr("if(plain IS NULL, shape, NULL)"))
            ),
        )
        .select(
            key_col,
            "centre_x",
            "centre_y",
            posexplode_outer("both").alias("kind", "outline"),
        )
        .withColumn("outline", geometry.transform_points("outline", to_degrees))
        .select(
            key_col,
            expr("if(kind = 0, 'core', 'wide') AS coverage"),
            geometry.format_wkt("outline").alias("coverage_wkt"),
        )
    )
