"""Reconciliation of each outlet's booked site, as assigned by sales, against site coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when, zeroifnull

from mastlens.functions.geometry import to_web_mercator
from mastlens.functions.logic import first_match
from mastlens.operators import spatial
from mastlens.operators.joins import skew_join
from mastlens.operators.nearest import (
    CENTRE_COLUMNS,
    POINT_COLUMNS,
    select_nearest,
    distance,
    find_nearest_centres,
)
from mastlens.plans.sites.coverage import (
    FOOTPRINT_COLUMNS,
    HAS_VALID_COORDINATES,
    COORDINATE_COLUMNS,
    COVERAGE_RADII,
    build_footprint_zones,
    with_footprint,
)
from mastlens.runtime import checkpoint, resolve_output_dir, repartition_evenly
from mastlens.sources.publishing import publish
from mastlens.sources.tables import read_table

# Distances that differ by at most this many metres are treated as ties.
DISTANCE_TOLERANCE_M = 0.001
HAS_VALID_CENTRE = "longitude_fix IS NOT NULL AND abs(latitude_fix) <= 85"


def reconcile_outlets(sites: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return a ``status``, a proposed site and the distance to that site's centre for every outlet row.

    The status is ``confirmed`` if the outlet is in its booked site's core coverage, ``elsewhere`` if it is only in
    that of other sites (the nearest of them is proposed), ``uncovered`` if it is in none (the nearest site overall
    is proposed), or ``no_location`` if it has no valid coordinates. The spatial join runs on distinct locations and
    footprints, so co-located outlets and shared masts do not multiply its cost.
    """
    keyed_sites = with_footprint(sites).withColumns(
        dict(zip(CENTRE_COLUMNS, to_web_mercator(*FOOTPRINT_COLUMNS[:2])))
    )
    footprints = keyed_sites.groupBy(
        "footprint", *CENTRE_COLUMNS, expr(HAS_VALID_CENTRE).alias("has_centre")
    ).agg(count("*").alias("sites"), F.min("site_id").alias("site_id"))
    projected_columns = [
        when(expr(HAS_VALID_COORDINATES), coordinate).alias(name)
        for name, coordinate in zip(POINT_COLUMNS, to_web_mercator(*COORDINATE_COLUMNS))
    ]
    outlet_points = outlets.select(
        "outlet_id",
        col("site_id").alias("booked_site_id"),
        *COORDINATE_COLUMNS,
        *projected_columns,
    )
    locations = (
        outlet_points.filter("x IS NOT NULL")
        .groupBy(POINT_COLUMNS)
        .agg(*(F.min(name).alias(name) for name in COORDINATE_COLUMNS))
    )
    locations = checkpoint(repartition_evenly(locations))

    matches = spatial.join_points_to_zones(
        build_footprint_zones(keyed_sites),
        "footprint",
        locations,
        *COORDINATE_COLUMNS,
        COVERAGE_RADII,
    ).filter("in_core")
    covered = checkpoint(
        skew_join(
            matches.select(*POINT_COLUMNS, "footprint"), footprints, ["footprint"]
        )
    )
    site_counts = covered.groupBy(POINT_COLUMNS).agg(
        F.sum("sites").alias("covering_sites")
    )
    uncovered = locations.join(site_counts, POINT_COLUMNS, "left_anti")
    proposed_sites = select_nearest(
        covered.filter("has_centre"), "site_id", DISTANCE_TOLERANCE_M
    ).unionByName(
        find_nearest_centres(
            uncovered,
            keyed_sites.filter(HAS_VALID_CENTRE),
            "site_id",
            COVERAGE_RADII.core,
            DISTANCE_TOLERANCE_M,
        )
    )

    outlet_points = skew_join(
        outlet_points,
        keyed_sites.selectExpr("site_id AS booked_site_id", "footprint"),
        ["booked_site_id"],
        "left",
    )
    footprint_distances = covered.select(
        *POINT_COLUMNS, "footprint", distance().alias("to_booked")
    )
    outlet_points = skew_join(
        outlet_points, footprint_distances, [*POINT_COLUMNS, "footprint"], "left"
    )
    outlet_points = skew_join(
        outlet_points,
        proposed_sites.join(site_counts, POINT_COLUMNS, "full"),
        POINT_COLUMNS,
        "left",
    )
    is_confirmed = col("to_booked").isNotNull()
    has_no_location = col("x").isNull()
    status_cases = [
        (has_no_location, "no_location"),
        (is_confirmed, "confirmed"),
        (col("covering_sites") > 0, "elsewhere"),
    ]
    return outlet_points.select(
        *["outlet_id", "booked_site_id", *COORDINATE_COLUMNS],
        zeroifnull("covering_sites").alias("covering_sites"),
        first_match(status_cases, "uncovered").alias("status"),
        when(is_confirmed, col("booked_site_id"))
        .otherwise(col("site_id"))
        .alias("proposed_site_id"),
        coalesce("to_booked", "distance").alias("distance_m"),
    )


def outlet_site_reconciliation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each outlet's booked site against coverage and publish a proposed site, even for uncovered outlets."""
    reconciled = reconcile_outlets(
        read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "outlets")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/outlet_site_reconciliation"
    publish(spark, path, reconciled.write.parquet)
    return spark.read.schema(reconciled.schema).parquet(path)
