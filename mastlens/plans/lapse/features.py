"""The 27 features of the lapse model, and the univariate predictive power of the raw measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mastlens.operators.evaluation import auc, roc_points
from mastlens.operators.joins import materialize_lookup, skew_join
from mastlens.operators.profiling import compute_correlations
from mastlens.operators.reshape import to_long
from mastlens.plans.panel.cleaning import (
    KEY,
    LABEL,
    clean_panel,
    read_panel,
    fill_nulls_with_zero,
)
from mastlens.runtime import checkpoint, create_local_df, repartition_if_few_files
from mastlens.sources.schemas import PANEL_MEASURES

# Measures used both as current-month values and as month-over-month changes.
TREND_MEASURES = [
    "arpu_dls",
    "app_rev",
    "app_trx",
    "app_recharge",
    "app_recharge_trx",
    "rev_voice",
    "trx_voice",
    "dur_voice",
    "vol_broadband",
]
# Measures whose change between the two prior months is also used.
EXTENDED_TREND_MEASURES = ["arpu_dls", "rev_voice", "trx_voice", "dur_voice"]
# Itemized components of monthly revenue.
REVENUE_ITEMS = ["arpu_dls", "app_rev", "rev_sms", "rev_voice"]
# Placeholder used to score subscribers whose city is null.
UNKNOWN_CITY = "0"


def _other_revenue_expressions(month: str) -> dict[str, str]:
    revenue_cols = [
        f"{month}_{item}"
        for item in REVENUE_ITEMS
        if f"{month}_{item}" in PANEL_MEASURES
    ]
    return {f"{month}_rev_others": " - ".join([f"{month}_arpu_all", *revenue_cols])}


def _decline_expressions(
    earlier_month: str, later_month: str, measures: list[str]
) -> dict[str, str]:
    return {
        f"{earlier_month}_{later_month}_{name}": f"{earlier_month}_{name} - {later_month}_{name}"
        for name in measures
    }


# Row-level features, mapped to their SQL expressions.
ROW_FEATURES = (
    {name: name for name in ["los", *(f"m0_{measure}" for measure in TREND_MEASURES)]}
    | _other_revenue_expressions("m0")
    | _other_revenue_expressions("m1")
    | _decline_expressions("m1", "m0", TREND_MEASURES)
    | _other_revenue_expressions("m2")
    | _decline_expressions("m2", "m1", EXTENDED_TREND_MEASURES)
)
FEATURES = [*ROW_FEATURES, "city_lapse_rate"]


def compute_city_lapse_rates(df: DataFrame) -> DataFrame:
    """Return the lapsed and retained row counts and the lapse rate for each city."""
    counts_df = df.groupBy("city").agg(
        count("*").alias("subscribers"),
        F.expr(f"count_if({LABEL} = 1)").alias("lapsed"),
    )
    return counts_df.selectExpr(
        "*", "subscribers - lapsed AS stayed", "lapsed / subscribers AS city_lapse_rate"
    )


def with_features(filled_df: DataFrame, rated_by: DataFrame | None = None) -> DataFrame:
    """Add the ``FEATURES`` columns to panel rows whose numeric nulls have been filled.

    ``city_lapse_rate`` is a target encoding computed from ``rated_by``, which defaults to ``filled_df``. Pass
    the training rows to avoid leaking other rows' labels into the features; unseen cities then get null.
    """
    rates_df = compute_city_lapse_rates(
        (filled_df if rated_by is None else rated_by).fillna({"city": UNKNOWN_CITY})
    )
    derived_exprs = [
        f"{expr} AS {name}" for name, expr in ROW_FEATURES.items() if name != expr
    ]
    features_df = filled_df.selectExpr(
        "*", *derived_exprs, f"coalesce(city, '{UNKNOWN_CITY}') AS rated_city"
    )
    rates_df = rates_df.selectExpr("city AS rated_city", "city_lapse_rate")
    return skew_join(
        features_df, materialize_lookup(rates_df), ["rated_city"], "left"
    ).drop("rated_city")


def build_training_features(panel_df: DataFrame) -> DataFrame:
    """Return the key, label and features of the cleaned panel."""
    return with_features(checkpoint(clean_panel(panel_df))).select(
        KEY, LABEL, *FEATURES
    )


def rank_measures_by_auc(panel_df: DataFrame) -> DataFrame:
    """Return each measure's AUC as a predictor of lapse, computed over its non-null rows."""
    auc_df = auc(
        to_long(panel_df, PANEL_MEASURES, [LABEL]), "value", LABEL, ["measure"]
    )
    measures_df = create_local_df(
        panel_df.sparkSession, [(name,) for name in PANEL_MEASURES], "measure string"
    )
    return measures_df.join(auc_df, "measure", "left").fillna(
        0, ["positives", "negatives"]
    )


def city_lapse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lapse rate per city in the cleaned panel, the lookup table for the model's city feature."""
    return compute_city_lapse_rates(clean_panel(read_panel(spark, data_dir)))


def lapse_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lapse features for the cleaned panel: usage, other revenue, monthly changes and city lapse rate."""
    return build_training_features(read_panel(spark, data_dir))


def lapse_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lapse features for scoring every panel row, including rows that cleaning would drop."""
    return with_features(fill_nulls_with_zero(read_panel(spark, data_dir))).select(
        KEY, LABEL, *FEATURES
    )


def lapse_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the training features and the label."""
    return compute_correlations(
        lapse_training_features(spark, data_dir), [LABEL, *FEATURES]
    )


def lapse_measure_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each panel measure, to find strong predictors and target leakage."""
    return rank_measures_by_auc(repartition_if_few_files(read_panel(spark, data_dir)))


def lapse_baseline_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of a baseline that scores rows by their month-over-month drop in data volume."""
    filled_df = fill_nulls_with_zero(read_panel(spark, data_dir))
    return roc_points(
        filled_df.selectExpr(LABEL, "m1_vol_broadband - m0_vol_broadband AS fall"),
        "fall",
        LABEL,
    )
