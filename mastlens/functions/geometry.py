"""Planar geometry as Spark expressions, without a geometry library.

A *shape* is an array of polygons. A polygon is an array of closed rings, the exterior ring first and then its
holes, and a ring is an array of ``(x, y)`` points. An *edge* is a struct ``(x1, y1, x2, y2)``.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    atan,
    col,
    concat,
    concat_ws,
    degrees,
    element_at,
    expr,
    flatten,
    forall,
    lit,
    ln,
    radians,
    regexp_extract_all,
    sinh,
    size,
    split,
    struct,
    tan,
    transform,
    when,
)

SHAPE_TYPE = "array<array<array<struct<x: double, y: double>>>>"
# Sphere radius used by the Web Mercator projection (EPSG:3857).
EARTH_RADIUS_M = 6_378_137.0
# Points within this distance of an edge (about ten nanometres) count as on it, to allow for floating-point error.
_EDGE_TOLERANCE_DEGREES = 1e-13


def _list_pattern(item_pattern: str) -> str:
    return rf"\s*+\({item_pattern}(?:,{item_pattern})*+\)\s*+"


# All quantifiers are possessive, so that matching a very large polygon neither backtracks nor recurses.
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_POLYGON_BODY_PATTERN = _list_pattern(
    _list_pattern(rf"\s*+{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}\s*+")
)
_POLYGON_WKT = rf"(?i)\A\s*+(?:POLYGON{_POLYGON_BODY_PATTERN}|MULTIPOLYGON{_list_pattern(_POLYGON_BODY_PATTERN)})\z"
EMPTY_POLYGON_WKT = r"(?i)\A\s*+(?:MULTI)?POLYGON\s++EMPTY\s*+\z"


def to_web_mercator(
    longitude: Column | str, latitude: Column | str
) -> tuple[Column, Column]:
    """Project longitude and latitude in degrees to Web Mercator metres."""
    mercator_y = ln(tan(math.pi / 4 + radians(latitude) / 2))
    return EARTH_RADIUS_M * radians(longitude), EARTH_RADIUS_M * mercator_y


def to_lon_lat(x: Column, y: Column) -> tuple[Column, Column]:
    """Project Web Mercator metres back to longitude and latitude."""
    return degrees(x / EARTH_RADIUS_M), degrees(atan(sinh(y / EARTH_RADIUS_M)))


def transform_points(
    shape: Column | str, transform_fn: Callable[[Column, Column], tuple[Column, Column]]
) -> Column:
    """Apply ``transform_fn(x, y)`` to every point of a shape."""

    def transform_ring(ring: Column) -> Column:
        return transform(ring, lambda point: struct(*transform_fn(point.x, point.y)))

    return transform(shape, lambda polygon: transform(polygon, transform_ring)).cast(
        SHAPE_TYPE
    )


def parse_wkt(wkt_col: str) -> Column:
    """Parse a column of WKT ``POLYGON`` or ``MULTIPOLYGON`` strings into an array of at most one shape.

    The array is empty unless the WKT is well-formed and two-dimensional and all its rings are closed, finite
    and at least four points long. Exploding it drops invalid WKT while parsing each string only once.
    """

    def parse_ring(ring: Column) -> Column:
        point_pattern = lit(rf"({_NUMBER_PATTERN})\s++({_NUMBER_PATTERN})")
        return arrays_zip(
            regexp_extract_all(ring, point_pattern, 1),
            regexp_extract_all(ring, point_pattern, 2),
        )

    def is_valid_ring(ring: Column) -> Column:
        is_finite = forall(
            ring, lambda point: F.abs(point.x) + F.abs(point.y) < math.inf
        )
        return (
            (size(ring) >= 4)
            & (element_at(ring, 1) == element_at(ring, -1))
            & is_finite
        )

    polygons = split(wkt_col, r"\)\s*+\)\s*+,")
    shape = transform(
        polygons, lambda polygon: transform(split(polygon, r"\)\s*+,"), parse_ring)
    )
    parsed = when(col(wkt_col).rlike(_POLYGON_WKT), shape.cast(SHAPE_TYPE))
    return F.filter(
        array(parsed), lambda candidate: forall(flatten(candidate), is_valid_ring)
    )


def format_wkt(shape_col: str) -> Column:
    """Format a column of shapes in degrees as WKT, to eight decimal places (about a millimetre)."""

    def format_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
        return concat(
            lit("("), array_join(transform(items, format_item), ", "), lit(")")
        )

    def format_point(point: Column) -> Column:
        return concat_ws(
            " ", point.x.cast("decimal(18, 8)"), point.y.cast("decimal(18, 8)")
        )

    def format_polygon(polygon: Column) -> Column:
        return format_list(polygon, lambda ring: format_list(ring, format_point))

    polygons = col(shape_col)
    return (
        when(size(polygons) == 0, "POLYGON EMPTY")
        .when(size(polygons) == 1, concat(lit("POLYGON "), format_polygon(polygons[0])))
        .otherwise(concat(lit("MULTIPOLYGON "), format_list(polygons, format_polygon)))
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges of a closed ring."""

    def build_edge(end: Column, index: Column) -> Column:
        start = ring[index]
        return struct(
            start.x.alias("x1"),
            start.y.alias("y1"),
            end.x.alias("x2"),
            end.y.alias("y2"),
        )

    return transform(F.slice(ring, 2, size(ring)), build_edge)


def polygon_edges(shape_col: str) -> Column:
    """Return one array per polygon of a shape, containing the edges of all its rings."""
    return transform(shape_col, lambda polygon: flatten(transform(polygon, ring_edges)))


def covers_point(edges_col: str, x: str, y: str) -> Column:
    """Test whether any polygon covers the point, given ``polygon_edges``. Includes boundaries and excludes holes.

    Uses ray casting with the even-odd rule, so winding order doesn't matter. A point on an edge makes the
    crossing count null. Edges that don't span the point's ``y`` may be omitted.
    """
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    crossing_sql = f"""CASE
        WHEN {y} < least(e.y1, e.y2) OR {y} > greatest(e.y1, e.y2) OR {x} > greatest(e.x1, e.x2) THEN 0
        WHEN {x} >= least(e.x1, e.x2)
         AND abs({cross_product}) <= {_EDGE_TOLERANCE_DEGREES} * (abs(e.x2 - e.x1) + abs(e.y2 - e.y1)) THEN NULL
        WHEN {y} < greatest(e.y1, e.y2) AND ({cross_product} > 0) = (e.y2 > e.y1) THEN 1
        ELSE 0 END"""
    count_sql = f"aggregate(edges, 0, (crossed, e) -> crossed + {crossing_sql})"
    return expr(f"exists({edges_col}, edges -> coalesce({count_sql} % 2 = 1, true))")
