"""Outlet expansion planning: each site's optimum outlet count and expansion score, derived from the site mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, try_divide, zeroifnull

from mastlens.operators.joins import materialize_lookup, skew_join
from mastlens.operators.profiling import compute_histograms
from mastlens.operators.quantiles import (
    Quartiles,
    compute_box_plot_stats,
    describe,
    exact_quartiles,
    flag_outliers,
    quartile_bands,
    within_fences,
)
from mastlens.operators.ranking import find_best_settings
from mastlens.operators.reshape import to_long
from mastlens.plans.sites.index_groups import cluster_by_site_index
from mastlens.plans.sites.mart import DEFAULT_MONTH, SITE_LABELS, build_mart
from mastlens.runtime import checkpoint, resolve_output_dir
from mastlens.sources.csv_files import publish_csv
from mastlens.sources.tables import read_table

OUTLIER_MEASURES = [
    "out_active",
    "total_rev_out",
    "revenue_total",
    "demand_forecast",
    "total_rech",
    "pop",
]
PEER_GROUP_KEYS = ["kabupaten", "archetype", "site_index_group"]

# Map each quartile score column to its measure. A site scores high where demand is high, and where the
# operator's market share and traditional channel share are still low.
HIGHER_IS_BETTER = {
    "demand_forecast_score": "demand_forecast",
    "site_index_score": "site_index",
    "population_score": "pop",
}
LOWER_IS_BETTER = {
    "market_share_score": "market_share",
    "rech_traditional_score": "rech_traditional_prop",
}
SCORED_MEASURES = [*HIGHER_IS_BETTER.values(), *LOWER_IS_BETTER.values()]
SCORE_COLUMNS = [*HIGHER_IS_BETTER, *LOWER_IS_BETTER, "minimart_score"]
# Five quartile scores of up to 4 each, plus 2 for having no minimart.
MAX_TOTAL_SCORE = 22
INHABITANTS_PER_OUTLET = 500
# Sentinel value for unclassified sites in the site master table.
UNKNOWN_ARCHETYPE = "0"


def join_optimum_outlets(
    mart: DataFrame, quartiles: Quartiles | None = None
) -> DataFrame:
    """Add ``site_index_group`` and the ``optimum_outlet`` count for each site's city, archetype and group.

    The optimum is estimated from non-outlier sites with active outlets. A site appears once per tied optimum,
    or once with 0 if its peer group has none. Pass the mart's precomputed ``quartiles`` if available.
    """
    quartiles = quartiles or exact_quartiles(mart, OUTLIER_MEASURES)
    sites = cluster_by_site_index(mart).select(*mart.columns, "site_index_group")
    active_inliers = sites.filter(within_fences(quartiles, OUTLIER_MEASURES)).filter(
        "out_active > 0"
    )
    site_revenue = active_inliers.withColumn(
        "revenue_per_outlet", try_divide("total_rev_out", "out_active")
    )
    optimum = find_best_settings(
        site_revenue, PEER_GROUP_KEYS, "out_active", "revenue_per_outlet"
    )
    joined = skew_join(
        sites,
        materialize_lookup(
            optimum.selectExpr(*PEER_GROUP_KEYS, "out_active AS optimum_outlet")
        ),
        PEER_GROUP_KEYS,
        "left",
    )
    return joined.select(
        *sites.columns, zeroifnull("optimum_outlet").alias("optimum_outlet")
    )


def _with_score_inputs(mart: DataFrame) -> DataFrame:
    return mart.selectExpr(
        "*",
        "try_divide(rech_traditional, total_rech) AS rech_traditional_prop",
        "count_idm + count_alfa AS count_minimart",
    )


def score_sites(mart: DataFrame, quartiles: Quartiles | None = None) -> DataFrame:
    """Add the six ``SCORE_COLUMNS``, their inputs, and ``matrix_scoring``: their sum as a fraction of the maximum."""
    sites = _with_score_inputs(mart)
    bands = quartile_bands(quartiles or exact_quartiles(sites, SCORED_MEASURES))
    scored = sites.withColumns(
        {score: bands[measure] for score, measure in HIGHER_IS_BETTER.items()}
        | {score: 5 - bands[measure] for score, measure in LOWER_IS_BETTER.items()}
        | {"minimart_score": expr("if(count_minimart = 0, 2, 1)")}
    )
    return scored.withColumn(
        "matrix_scoring", expr(f"({' + '.join(SCORE_COLUMNS)}) / {MAX_TOTAL_SCORE}")
    )


def compute_decision_metrics(mart: DataFrame) -> DataFrame:
    """Return the mart columns with all derived metrics and scores, one row per site and tied optimum."""
    quartiles = exact_quartiles(
        _with_score_inputs(mart), [*SCORED_MEASURES, *OUTLIER_MEASURES]
    )
    return join_optimum_outlets(score_sites(mart, quartiles), quartiles).selectExpr(
        "*",
        "pop AS population",
        "rech_indomaret + rech_alfamart AS rech_minimart",
        "try_divide(rech_outlet, total_rech) AS rech_outlet_prop",
        "try_divide(rech_indomaret + rech_alfamart, total_rech) AS rech_minimart_prop",
        f"bigint(rint(pop / {INHABITANTS_PER_OUTLET})) AS outlet_universe",
    )


def build_decision_matrix(mart: DataFrame) -> DataFrame:
    """Select the metrics used for sales planning, one row per site and tied optimum."""
    return compute_decision_metrics(mart).select(
        *SITE_LABELS,
        *[
            "population",
            "cb_penetration",
            "market_share",
            "site_index",
            "revenue_total",
            "demand_forecast",
        ],
        *[
            "site_index_group",
            "total_rech",
            "rech_traditional_prop",
            "rech_outlet_prop",
            "rech_minimart_prop",
        ],
        *[
            "total_outlet",
            "out_active",
            "count_minimart",
            "outlet_universe",
            "optimum_outlet",
            "matrix_scoring",
        ],
    )


def _build_checkpointed_mart(
    spark: SparkSession, data_dir: str, month: str, **options
) -> DataFrame:
    return checkpoint(build_mart(spark, data_dir, month, **options))


def site_outlier_fence(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Flag the outlier sites excluded from the optimum estimate, and list their out-of-range measures."""
    flagged = flag_outliers(
        _build_checkpointed_mart(spark, data_dir, month), OUTLIER_MEASURES
    )
    return flagged.selectExpr(
        "site_id", "size(outside_columns) = 0 AS kept", "outside_columns"
    )


def site_mart_box_statistics(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the six mart measures used in outlier detection."""
    return compute_box_plot_stats(
        _build_checkpointed_mart(spark, data_dir, month), OUTLIER_MEASURES
    )


def site_mart_histograms(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH, bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms of the six mart measures used in outlier detection."""
    return compute_histograms(
        to_long(_build_checkpointed_mart(spark, data_dir, month), OUTLIER_MEASURES),
        bins,
    )


def site_quartile_scores(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Score every site on demand, site index, population, market share, channel mix and minimarts."""
    return score_sites(_build_checkpointed_mart(spark, data_dir, month)).select(
        "site_id", *SCORE_COLUMNS, "matrix_scoring"
    )


def optimum_outlet_by_index_group(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    wide: bool = False,
    mix_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the site mart with the optimum outlet count for each city, archetype and site-index group."""
    result = join_optimum_outlets(
        _build_checkpointed_mart(spark, data_dir, month, wide=wide, mix_dir=mix_dir)
    )
    return publish_csv(
        result, f"{resolve_output_dir(spark, output_dir)}/optimum_outlet_by_index_group"
    )


def site_decision_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    wide: bool = False,
    mix_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the decision matrix with each site's expansion score and optimum outlet count."""
    matrix = build_decision_matrix(
        _build_checkpointed_mart(spark, data_dir, month, wide=wide, mix_dir=mix_dir)
    )
    return publish_csv(
        matrix, f"{resolve_output_dir(spark, output_dir)}/site_decision_matrix"
    )


def site_decision_summary(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for each numeric decision matrix column."""
    matrix = checkpoint(
        build_decision_matrix(_build_checkpointed_mart(spark, data_dir, month))
    )
    return describe(
        matrix, [name for name, dtype in matrix.dtypes if dtype != "string"]
    )


def decision_matrix_summary(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compute summary statistics for all metrics and scores behind the decision matrix, for review before publishing."""
    metrics = checkpoint(
        compute_decision_metrics(_build_checkpointed_mart(spark, data_dir, month))
    )
    return describe(
        metrics, [name for name, dtype in metrics.dtypes if dtype != "string"]
    )


def site_archetype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites by archetype, grouping null archetypes under ``UNKNOWN_ARCHETYPE``."""
    sites = read_table(spark, data_dir, "sites").fillna(
        {"archetype": UNKNOWN_ARCHETYPE}
    )
    return sites.groupBy("archetype").agg(count("*").alias("site_count"))


def sites_per_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites and cities per archetype, to check which have enough peers to estimate an optimum."""
    grouped_sites = read_table(spark, data_dir, "sites").groupBy(
        expr(f"nullif(archetype, '{UNKNOWN_ARCHETYPE}') AS archetype")
    )
    return grouped_sites.agg(
        count("*").alias("site_count"), count_distinct("kabupaten").alias("city_count")
    )
