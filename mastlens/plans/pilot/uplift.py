"""Measure purchase uplift at pilot sites against matched control sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from mastlens.operators.joins import skew_join
from mastlens.operators.neighbours import SearchFilters
from mastlens.plans.packages.features import build_offers
from mastlens.plans.packages.peers import (
    find_peers,
    aggregate_purchase_features,
    assemble_feature_vectors,
)
from mastlens.runtime import checkpoint
from mastlens.sources.tables import read_control_list

DEFAULT_BASE_MONTH = "202112"
DEFAULT_PILOT_MONTH = "202201"


def match_controls(base_offers: DataFrame, pilot_sites: DataFrame) -> DataFrame:
    """Match each pilot site that has sales to its ``control_site``, the non-pilot site with the most similar sales."""
    vectors = assemble_feature_vectors(
        checkpoint(aggregate_purchase_features(base_offers))
    )
    flagged_vectors = vectors.join(
        pilot_sites.withColumn("in_pilot", lit(True)), "site_id", "left"
    )
    matches = find_peers(
        flagged_vectors,
        1,
        roles=SearchFilters(seeks="in_pilot", hosts="in_pilot IS NULL"),
    )
    return matches.selectExpr(
        "site_id", "similar_site AS control_site", "similarity_score"
    )


def compute_uplift(
    pilot_sites: DataFrame, controls: DataFrame, site_totals: DataFrame
) -> DataFrame:
    """Compare each pilot site's ``trx_before`` and ``trx_after`` with those of its control site.

    ``uplift`` is the pilot site's after/before ratio minus the control's. It is null if either ratio is undefined.
    """
    pilot_totals = pilot_sites.join(controls, "site_id", "left").join(
        site_totals, "site_id", "left"
    )
    control_totals = site_totals.toDF(
        "control_site", "control_trx_before", "control_trx_after"
    )
    return skew_join(
        pilot_totals.fillna(0, ["trx_before", "trx_after"]),
        control_totals,
        ["control_site"],
        "left",
    ).selectExpr(
        *pilot_totals.columns,
        *["control_trx_before", "control_trx_after"],
        "try_divide(trx_after, trx_before) - try_divide(control_trx_after, control_trx_before) AS uplift",
    )


def pilot_control_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    base_month: str = DEFAULT_BASE_MONTH,
    pilot_month: str = DEFAULT_PILOT_MONTH
) -> DataFrame:
    """Match each pilot site with its most similar non-pilot site, and compare their purchase growth.

    Matching uses only the base month, so the pilot's effect can't bias control selection.
    """
    pilot_sites = read_control_list(spark, data_dir, "pilot_site", "site_id").dropna()
    offers = checkpoint(build_offers(spark, data_dir, [base_month, pilot_month]))
    month_col = col("yearmonth")
    site_totals = offers.groupBy("site_id").agg(
        *(
            zeroifnull(
                F.sum(when(month_col == target_month, col("site_prod_trx")))
            ).alias(name)
            for name, target_month in (
                ("trx_before", base_month),
                ("trx_after", pilot_month),
            )
        )
    )
    return compute_uplift(
        pilot_sites,
        match_controls(offers.filter(month_col == base_month), pilot_sites),
        site_totals,
    )
