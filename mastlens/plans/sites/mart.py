"""The site mart: one row per site with its market metrics, recharge channel mix, outlets and minimarts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastlens.operators.profiling import compute_correlations, format_null_report
from mastlens.plans.recharges.composition import (
    CHANNEL_CONDITIONS,
    SITE_MIX,
    channel_mix_from_recharges,
    read_recharge_inputs,
)
from mastlens.plans.sites import coverage
from mastlens.sources.schemas import SITE_FIGURES
from mastlens.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_MONTH = "202201"
MASTER_TABLES = ("sites", "outlets", "minimarts")
SITE_LABELS = ["site_id", "regional", "kabupaten", "archetype"]

# Per-outlet metrics that are summed by site. Outlets are classified as on a sales route (PJP) or off it.
OUTLET_REVENUE = "rech_reguler + rech_package + rech_vf + rech_nsb"
OUTLET_AMOUNTS = {
    "total_outlet": "int(pjp IN ('PJP', 'NON PJP'))",
    "out_pjp": "int(pjp = 'PJP')",
    "out_active": "int(revenue > 0)",
    "total_rev_out": "if(pjp IN ('PJP', 'NON PJP'), revenue, 0)",
    "rev_out_pjp": "if(pjp = 'PJP', revenue, 0)",
}
MEASURES = [
    *SITE_FIGURES,
    "total_rech",
    *CHANNEL_CONDITIONS,
    *OUTLET_AMOUNTS,
    "count_alfa",
    "count_idm",
]


def build_site_mart(
    sites: DataFrame,
    outlets: DataFrame,
    minimarts: DataFrame,
    channel_mix: DataFrame,
    wide: bool = False,
) -> DataFrame:
    """Join one month's ``channel_mix`` and the totals of covered outlets and minimarts to each site's metrics.

    Outlets are aggregated over the core coverage, or the wide coverage if ``wide`` is set; minimarts always use
    the wide coverage. Numeric nulls are filled with 0.
    """
    valid_outlets = outlets.filter(coverage.HAS_VALID_COORDINATES).withColumn(
        "revenue", F.expr(OUTLET_REVENUE)
    )
    metric_exprs = OUTLET_AMOUNTS | {"visited": "int(pjp IS NOT NULL)"}
    points = valid_outlets.selectExpr(
        *coverage.COORDINATE_COLUMNS,
        *[f"{expr} AS {name}" for name, expr in metric_exprs.items()],
    )
    points = points.unionByName(
        coverage.select_chain_stores(minimarts), allowMissingColumns=True
    )
    core_only_by_column = dict.fromkeys(metric_exprs, not wide) | dict.fromkeys(
        coverage.CHAIN_BY_COUNT_COLUMN, False
    )
    return (
        coverage.aggregate_covered_points(sites, points, core_only_by_column)
        # If sales staff have not classified any of a site's outlets, none of them counts as active.
        .withColumn("out_active", F.expr("if(visited > 0, out_active, 0)"))
        .join(channel_mix, "site_id", "left")
        .select(*SITE_LABELS, *MEASURES)
        .fillna(0)
    )


def build_mart(
    spark: SparkSession,
    data_dir: str,
    month: str,
    wide: bool = False,
    mix_dir: str | None = None,
) -> DataFrame:
    """Build the mart from the input tables, using the recharge channel mix for ``month``.

    If ``mix_dir`` is set, the mix is read from that ``site_recharge_composition`` output directory.
    """
    if mix_dir:
        channel_mix = SITE_MIX.read(spark, mix_dir, [month])
    else:
        channel_mix = channel_mix_from_recharges(
            *read_recharge_inputs(spark, data_dir, [month])
        )
    return build_site_mart(
        *[read_table(spark, data_dir, name) for name in MASTER_TABLES],
        channel_mix,
        wide,
    )


def site_coverage_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    mix_dir: str | None = None,
) -> DataFrame:
    """Build the site mart with the outlets in each site's core coverage, and log input data quality."""
    master_tables = {name: read_table(spark, data_dir, name) for name in MASTER_TABLES}
    log.info("Inputs of the site mart: %s", format_null_report(master_tables))
    coverage.log_outlets_without_coordinates(master_tables["outlets"])
    return build_mart(spark, data_dir, month, mix_dir=mix_dir)


def site_area_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    mix_dir: str | None = None,
) -> DataFrame:
    """Build the site mart with the outlets in each site's wide coverage."""
    coverage.log_outlets_without_coordinates(read_table(spark, data_dir, "outlets"))
    return build_mart(spark, data_dir, month, wide=True, mix_dir=mix_dir)


def site_mart_correlation(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the site mart."""
    return compute_correlations(build_mart(spark, data_dir, month), MEASURES).drop(
        "pair_count"
    )
