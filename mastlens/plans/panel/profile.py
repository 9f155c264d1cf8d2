"""Exploratory profiling of the subscriber panel before modelling."""

from pyspark.sql import DataFrame, SparkSession

from mastlens.operators.profiling import compute_correlations
from mastlens.operators.quantiles import approximate_quantiles, describe
from mastlens.plans.panel.cleaning import (
    DEDUP_COLUMNS,
    NUMERIC_COLUMNS,
    PLACEHOLDER_LOS,
    read_panel,
)
from mastlens.runtime import checkpoint, repartition_if_few_files
from mastlens.sources.schemas import PANEL_MEASURES

# Every subscriber in the panel is assumed to be a paying app user with data usage, a tenure and a city.
ANOMALY_CONDITIONS = {
    "zero_m0_app_trx": "m0_app_trx = 0",
    "zero_m1_app_trx": "m1_app_trx = 0",
    "zero_m0_app_rev": "m0_app_rev = 0",
    "zero_m0_vol_broadband": "m0_vol_broadband = 0",
    "null_los": "los IS NULL",
    "null_city": "city IS NULL",
    "placeholder_los": f"los = {PLACEHOLDER_LOS}",
    "negative_arpu_dls": "least(m0_arpu_dls, m1_arpu_dls, m2_arpu_dls) < 0",
    "negative_arpu_all": "least(m0_arpu_all, m1_arpu_all, m2_arpu_all) < 0",
}
# Quantiles used for outlier fences and scoring.
ESTIMATED_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def panel_sanity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel rows that violate each assumption of the lapse study."""
    count_exprs = [
        f"count_if({condition}) AS {name}"
        for name, condition in ANOMALY_CONDITIONS.items()
    ]
    return read_panel(spark, data_dir).selectExpr("count(*) AS row_count", *count_exprs)


def panel_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of every measure after deduplication."""
    deduplicated = read_panel(spark, data_dir).select(*DEDUP_COLUMNS).distinct()
    return describe(checkpoint(deduplicated), NUMERIC_COLUMNS)


def approx_panel_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the quartiles and the 0.90 quantile of every measure in a single pass."""
    panel = repartition_if_few_files(read_panel(spark, data_dir))
    return approximate_quantiles(panel, PANEL_MEASURES, ESTIMATED_QUANTILES, rank_error)


def panel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the raw panel measures to identify redundant ones."""
    return compute_correlations(read_panel(spark, data_dir), PANEL_MEASURES)
