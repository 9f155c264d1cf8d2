"""Estimate the optimum number of active outlets per site.

Within a peer group (sites with the same city and archetype), the optimum is the active outlet count with
the highest average revenue per outlet. A site below the optimum has capacity for more outlets.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, expr, when

from mastlens.functions.logic import ratio_or_zero
from mastlens.operators.joins import materialize_lookup, skew_join
from mastlens.operators.quantiles import flag_outliers
from mastlens.operators.ranking import find_best_settings, first_per_group
from mastlens.plans.outlets.activity import (
    OUTLET_DATASET,
    SITE_TOTAL_COLUMNS,
    build_outlet_dataset,
    site_outlet_dataset,
)
from mastlens.runtime import checkpoint, resolve_output_dir
from mastlens.sources.monthly import MonthlyExport
from mastlens.sources.tables import Months

PEER_GROUP_KEYS = ["periode", "kabupaten", "archetype"]
REVENUE_COLUMN = "rev_active_traditional_channel"
# Sentinel value for a missing archetype in the site master table.
UNKNOWN_ARCHETYPE = "0"
# Outlet sales are right-skewed, so the upper outlier fence is based on the 0.90 quantile.
FENCE_QUANTILES = {"low": 0.25, "high": 0.90}

OPTIMUM_LABELS = MonthlyExport(
    "optimum_outlet_labels",
    f"""{OUTLET_DATASET.schema}, avg_rev double, optimum_outlet bigint, delta_to_optimum_outlet bigint,
    avg_rev_city_arch double, outlet_sub_category string, outlet_category string""",
    month_column="periode",
)


def _with_average_revenue(dataset: DataFrame) -> DataFrame:
    with_archetype = dataset.filter(col("archetype") != UNKNOWN_ARCHETYPE)
    return with_archetype.withColumn(
        "avg_rev", ratio_or_zero(REVENUE_COLUMN, "active_outlet_num")
    )


def compute_optimum_outlets(dataset: DataFrame) -> DataFrame:
    """Compute each peer group's optimum from sites with active outlets, excluding monthly outliers and keeping ties."""
    active_sites = _with_average_revenue(dataset).filter("active_outlet_num > 0")
    flagged_sites = flag_outliers(
        active_sites, [*SITE_TOTAL_COLUMNS, "avg_rev"], ["periode"], **FENCE_QUANTILES
    )
    inliers = flagged_sites.filter(
        "size(outside_columns) = 0 AND kabupaten IS NOT NULL"
    )
    return find_best_settings(
        inliers, PEER_GROUP_KEYS, "active_outlet_num", "avg_rev"
    ).withColumnsRenamed(
        {
            "active_outlet_num": "optimum_outlet",
            "mean_outcome": "mean_avg_rev",
            "row_count": "site_count",
        }
    )


def label_sites(dataset: DataFrame) -> DataFrame:
    """Label every site that has a city and an archetype against its peer group's optimum and mean revenue.

    A site appears once per tied optimum. The optimum defaults to 0 if its peer group has none.
    """
    sites = _with_average_revenue(dataset).filter("kabupaten IS NOT NULL")
    benchmarks = (
        sites.groupBy(*PEER_GROUP_KEYS)
        .agg(avg(REVENUE_COLUMN).alias("avg_rev_city_arch"))
        .join(compute_optimum_outlets(dataset), PEER_GROUP_KEYS, "left")
        .fillna({"optimum_outlet": 0})
    )
    outlet_gap = col("optimum_outlet") - col("active_outlet_num")
    category = when(outlet_gap > 0, "Non Optimum Outlet").otherwise("Optimum Outlet")
    revenue_label = when(
        col(REVENUE_COLUMN) > col("avg_rev_city_arch"), "Rev Above Avg"
    ).otherwise("Rev Below Avg")
    return skew_join(sites, materialize_lookup(benchmarks), PEER_GROUP_KEYS).select(
        *sites.columns,
        "optimum_outlet",
        outlet_gap.alias("delta_to_optimum_outlet"),
        "avg_rev_city_arch",
        concat_ws(" ", category, revenue_label).alias("outlet_sub_category"),
        category.alias("outlet_category"),
    )


def aggregate_gaps_by_region(labels: DataFrame) -> DataFrame:
    """Aggregate labelled sites by sales region, deduplicating each site to its lowest tied optimum."""
    region_keys = ["periode", "area_sales", "region_sales"]
    sites = first_per_group(labels, ["periode", "site_id"], ["optimum_outlet"])
    totals = sites.groupBy(*region_keys, "outlet_sub_category").agg(
        count("*").alias("site_count"),
        F.sum("active_outlet_num").alias("active_outlets"),
        expr("sum(greatest(delta_to_optimum_outlet, 0))").alias("missing_outlets"),
        F.sum(REVENUE_COLUMN).alias("revenue"),
    )
    region_site_count = F.sum("site_count").over(Window.partitionBy(*region_keys))
    return totals.withColumn(
        "percent_of_sites", 100 * col("site_count") / region_site_count
    )


def optimum_outlet_per_city(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Find the active outlet count with the highest revenue per outlet, by month, city and archetype."""
    return compute_optimum_outlets(
        checkpoint(build_outlet_dataset(spark, data_dir, months))
    )


def optimum_outlet_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    output_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Export monthly labels showing whether each site has enough active outlets for its city and archetype.

    Reads the exported site outlet dataset, which is built first unless ``reuse`` is set.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if reuse:
        dataset = OUTLET_DATASET.read(spark, output_dir, months)
    else:
        dataset = site_outlet_dataset(
            spark, data_dir, months=months, output_dir=output_dir
        )
    return OPTIMUM_LABELS.publish(label_sites(checkpoint(dataset)), output_dir, months)


def outlet_gap_by_region(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Report the number of sites below their optimum and the total outlet shortfall per sales region."""
    return aggregate_gaps_by_region(
        label_sites(checkpoint(build_outlet_dataset(spark, data_dir, months)))
    )
