"""Site coverage areas and spatial joins to outlets and minimarts.

A site's core coverage is its service polygon clipped to 5 km from the mast. Its wide coverage also includes
everything within 1 km, since subscribers that close are served even outside the polygon.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    explode_outer,
    expr,
    md5,
    struct,
    to_json,
    when,
)

from mastlens.functions.geometry import EMPTY_POLYGON_WKT, parse_wkt, to_web_mercator
from mastlens.functions.logic import first_match
from mastlens.operators import spatial
from mastlens.operators.joins import skew_join
from mastlens.runtime import repartition_evenly
from mastlens.sources.tables import read_table

log = logging.getLogger(__name__)

COVERAGE_RADII = spatial.CoverageRadii(core=5_000.0, near=1_000.0)
FOOTPRINT_COLUMNS = ("longitude_fix", "latitude_fix", "geometry_wkt")
COORDINATE_COLUMNS = ("longitude", "lattitude")
# Field staff enter 0 for unknown coordinates; Web Mercator is limited to 85 degrees of latitude.
HAS_VALID_COORDINATES = "longitude != 0 AND lattitude != 0 AND abs(longitude) <= 180 AND abs(lattitude) <= 85"
# The two minimart chains that sell recharges, spelled as in the places directory.
CHAIN_BY_COUNT_COLUMN = {"count_idm": "Indomaret", "count_alfa": "ALFAMART"}


def build_site_zones(sites: DataFrame) -> DataFrame:
    """Build a coverage zone for each site that has a centre and a parseable polygon."""
    return spatial.build_zones(repartition_evenly(sites), "site_id", *FOOTPRINT_COLUMNS)


def with_footprint(sites: DataFrame) -> DataFrame:
    """Add ``footprint``, a hash key shared by sites with the same centre and polygon."""
    return sites.withColumn("footprint", md5(to_json(struct(*FOOTPRINT_COLUMNS))))


def build_footprint_zones(keyed_sites: DataFrame) -> DataFrame:
    """Build one coverage zone per distinct ``footprint``."""
    return spatial.build_zones(
        keyed_sites.select("footprint", *FOOTPRINT_COLUMNS).distinct(),
        "footprint",
        *FOOTPRINT_COLUMNS,
    )


def log_outlets_without_coordinates(outlets: DataFrame) -> None:
    """Log the number of outlet rows excluded for missing or invalid coordinates."""
    total_count, valid_count = outlets.selectExpr(
        "count(*)", f"count_if({HAS_VALID_COORDINATES})"
    ).first()
    log.info(
        "Left out %d of %d outlet rows without usable coordinates",
        total_count - valid_count,
        total_count,
    )


def select_chain_stores(minimarts: DataFrame) -> DataFrame:
    """Select the stores of the two chains, with their coordinates and a 0/1 indicator column per chain."""
    chain = col("chain_name")
    return minimarts.filter(
        col("placeid").isNotNull() & chain.isin(*CHAIN_BY_COUNT_COLUMN.values())
    ).select(
        col("display_longitude").alias("longitude"),
        col("display_latitude").alias("lattitude"),
        *[
            (chain == name).cast("int").alias(column)
            for column, name in CHAIN_BY_COUNT_COLUMN.items()
        ],
    )


def aggregate_covered_points(
    sites: DataFrame, points: DataFrame, core_only_by_column: Mapping[str, bool]
) -> DataFrame:
    """Add each site's metric sums over the points it covers, or nulls if it covers none.

    ``core_only_by_column`` maps each metric column to whether it is summed over the core coverage only. Points
    are pre-aggregated by location and sites are deduplicated by footprint, so co-located outlets near
    a shared mast need one comparison instead of one per outlet and site.
    """
    location_totals = points.groupBy(*COORDINATE_COLUMNS).agg(
        *[F.sum(column).alias(column) for column in core_only_by_column]
    )
    keyed_sites = with_footprint(sites)
    zones = build_footprint_zones(keyed_sites)

    def sum_covered(column: str) -> Column:
        covered_value = (
            when(col("in_core"), col(column))
            if core_only_by_column[column]
            else col(column)
        )
        return F.sum(covered_value).alias(column)

    matches = spatial.join_points_to_zones(
        zones, "footprint", location_totals, *COORDINATE_COLUMNS, COVERAGE_RADII
    )
    footprint_totals = matches.groupBy("footprint").agg(
        *map(sum_covered, core_only_by_column)
    )
    return skew_join(keyed_sites, footprint_totals, ["footprint"], "left").drop(
        "footprint"
    )


def match_outlets(sites: DataFrame, outlets: DataFrame) -> DataFrame:
    """Spatially join outlet rows to the sites that cover them, regardless of their booked site."""
    valid_outlets = repartition_evenly(
        outlets.filter(HAS_VALID_COORDINATES).select("outlet_id", *COORDINATE_COLUMNS)
    )
    return spatial.join_points_to_zones(
        build_site_zones(sites),
        "site_id",
        valid_outlets,
        *COORDINATE_COLUMNS,
        COVERAGE_RADII,
    )


def inspect_polygons(sites: DataFrame) -> DataFrame:
    """Return each site's WKT parse status and, if valid, its polygon, hole and point counts and bounding box."""
    wkt = col("geometry_wkt")
    parsed = sites.select(
        "site_id", wkt, explode_outer(parse_wkt("geometry_wkt")).alias("shape")
    )
    status = first_match(
        [
            (col("shape").isNotNull(), "ok"),
            (wkt.rlike(EMPTY_POLYGON_WKT), "empty"),
            (wkt.rlike(r"\S"), "malformed"),
        ],
        "missing",
    )
    bounds = spatial.bounding_box("shape").values()
    return parsed.select(
        "site_id",
        status.alias("status"),
        expr("array_size(shape) AS polygon_count"),
        expr("array_size(flatten(shape)) - array_size(shape) AS hole_count"),
        expr("array_size(flatten(flatten(shape))) AS point_count"),
        *[
            bound.alias(name)
            for bound, name in zip(bounds, ("min_lon", "max_lon", "min_lat", "max_lat"))
        ],
    )


def site_polygon_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each site's WKT and report the structure and bounding box of the geometries that parse."""
    return inspect_polygons(read_table(spark, data_dir, "sites"))


def outlet_projected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project outlets with valid coordinates to Web Mercator metres."""
    outlets = read_table(spark, data_dir, "outlets")
    log_outlets_without_coordinates(outlets)
    x, y = to_web_mercator(*COORDINATE_COLUMNS)
    return outlets.filter(HAS_VALID_COORDINATES).select(
        "outlet_id", *COORDINATE_COLUMNS, x.alias("x_m"), y.alias("y_m")
    )


def outlet_coverage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outlets to every site whose wide coverage contains them, flagging those in the core coverage."""
    return match_outlets(
        read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "outlets")
    )


def outlets_in_several_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outlets that the site mart counts under multiple sites, with the IDs of those sites."""
    outlets = (
        read_table(spark, data_dir, "outlets")
        .select("outlet_id", *COORDINATE_COLUMNS)
        .distinct()
    )
    core_matches = match_outlets(read_table(spark, data_dir, "sites"), outlets).filter(
        "in_core"
    )
    sites_by_outlet = core_matches.groupBy("outlet_id").agg(
        array_sort(collect_set("site_id")).alias("site_ids")
    )
    site_counts = sites_by_outlet.selectExpr(
        "outlet_id", "bigint(size(site_ids)) AS site_count", "site_ids"
    )
    return site_counts.filter("site_count > 1")


def site_minimart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores of the two minimart chains in each site's wide coverage."""
    stores = select_chain_stores(read_table(spark, data_dir, "minimarts"))
    store_counts = aggregate_covered_points(
        read_table(spark, data_dir, "sites"),
        stores,
        dict.fromkeys(CHAIN_BY_COUNT_COLUMN, False),
    )
    return store_counts.select("site_id", *CHAIN_BY_COUNT_COLUMN).fillna(0)


def site_coverage_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's wide coverage area in square kilometres, or null if it has no coverage."""
    sites = read_table(spark, data_dir, "sites")
    areas = spatial.compute_wide_coverage_area(
        build_site_zones(sites), "site_id", COVERAGE_RADII
    )
    return sites.join(areas, "site_id", "left").selectExpr(
        "site_id", "area_m2 / 1e6 AS area_km2"
    )


def site_coverage_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's core and wide coverage as WKT, for maps and other GIS tools."""
    return spatial.build_coverage_outlines(
        build_site_zones(read_table(spark, data_dir, "sites")),
        "site_id",
        COVERAGE_RADII,
    )
