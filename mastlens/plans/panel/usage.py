"""The seven usage measures for comparing and segmenting subscribers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from mastlens.operators.quantiles import compute_box_plot_stats
from mastlens.operators.scaling import compute_scaling_stats
from mastlens.plans.panel.cleaning import KEY, LABEL, read_panel, fill_nulls_with_zero

USAGE_MEASURES = [
    "m0_vol_broadband",
    "m0_app_rev",
    "m0_app_trx",
    "m0_trx_voice",
    "m0_dur_voice",
    "m0_arpu_dls",
    "m0_app_recharge_trx",
]
AVERAGED_MEASURES = [
    "vol_broadband",
    "app_rev",
    "app_trx",
    "dur_voice",
    "trx_voice",
    "arpu_dls",
    "app_recharge_trx",
]


def average_two_months(panel: DataFrame) -> DataFrame:
    """Average each usage measure over the panel's current and previous month, treating nulls as 0."""
    average_exprs = [
        f"(m0_{measure} + m1_{measure}) / 2 AS avg_{measure}"
        for measure in AVERAGED_MEASURES
    ]
    return fill_nulls_with_zero(panel).selectExpr(KEY, *average_exprs)


def scale_usage(panel: DataFrame) -> DataFrame:
    """Unpivot the usage measures to long format, with raw, min-max scaled and standardised values."""
    filled = fill_nulls_with_zero(panel)
    measure_structs = [
        struct(
            lit(stats.column).alias("measure"),
            col(stats.column).alias("raw_value"),
            stats.to_unit_range().alias("minmax_value"),
            stats.to_standard_score().alias("standard_value"),
        )
        for stats in compute_scaling_stats(filled, USAGE_MEASURES)
    ]
    return filled.select(KEY, inline(array(*measure_structs)))


def usage_two_month_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each subscriber's usage over the last two months, as a more stable input for segmentation."""
    return average_two_months(read_panel(spark, data_dir))


def usage_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max scaling and z-score standardisation to the usage measures."""
    return scale_usage(read_panel(spark, data_dir))


def usage_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the usage of lapsed and retained subscribers by quartiles, whiskers and outlier counts."""
    return compute_box_plot_stats(
        fill_nulls_with_zero(read_panel(spark, data_dir)), USAGE_MEASURES, [LABEL]
    )
