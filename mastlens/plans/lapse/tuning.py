"""Tune the number of segments and principal components, by default on subscribers labelled as lapsed.

With ``predicted``, a job uses the lapse classifier's predicted lapsers instead, the population that is segmented.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mastlens.functions.draws import DEFAULT_SEED
from mastlens.operators.clustering import ClusteringModel, fit_clusters, fit_pca
from mastlens.operators.scaling import min_max_scaled_vector
from mastlens.operators.silhouette import silhouettes, squared_silhouettes
from mastlens.plans.lapse.samples import ten_percent_sample_condition
from mastlens.plans.lapse.segments import (
    PCA_MEASURES,
    NUM_PCA_COMPONENTS,
    IS_PREDICTED_LAPSER,
    build_usage_predictions,
    with_principal_components,
)
from mastlens.plans.panel.cleaning import KEY, LABEL, read_panel, fill_nulls_with_zero
from mastlens.plans.panel.usage import USAGE_MEASURES
from mastlens.runtime import checkpoint, create_local_df

ELBOW_KS = range(1, 15)
SILHOUETTE_KS = range(2, 16)


def tabulate_inertia(
    spark: SparkSession, models: dict[int, ClusteringModel], point_count: int
) -> DataFrame:
    """Return the inertia for each k, skipping models with too few distinct points to form k clusters."""
    rows = [
        (k, point_count, model.inertia)
        for k, model in models.items()
        if model.count == k
    ]
    return create_local_df(spark, rows, "k int, point_count bigint, inertia double")


def sweep_inertia(points: DataFrame, k_values: Sequence[int] = ELBOW_KS) -> DataFrame:
    """Compute the k-means inertia of the ``point`` column for each k up to the number of distinct points."""
    return tabulate_inertia(
        points.sparkSession, fit_clusters(points, "point", k_values), points.count()
    )


def sweep_silhouette(
    points: DataFrame,
    k_values: Sequence[int] = SILHOUETTE_KS,
    seed: int = DEFAULT_SEED,
    squared: bool = False,
) -> DataFrame:
    """Compute silhouette scores on a 10% random sample of ``point``, for each k below the sample size.

    Scoring takes linear time with ``squared`` distances and quadratic time otherwise.
    """
    sample = checkpoint(
        points.filter(ten_percent_sample_condition(points, seed)).select("point")
    )
    sample_size = sample.count()
    models = fit_clusters(
        sample, "point", [k for k in k_values if k < sample_size], seed
    )
    if not models:
        return create_local_df(
            points.sparkSession, [], "k int, sample_size bigint, silhouette double"
        )
    for k, model in models.items():
        sample = model.assign(sample, "point", f"segment_of_{k}")
    score_fn = squared_silhouettes if squared else silhouettes
    scores = score_fn(sample, "point", {k: col(f"segment_of_{k}") for k in models})
    return scores.select(
        "k", lit(sample_size).cast("bigint").alias("sample_size"), "silhouette"
    )


def summarise_pca(lapsers: DataFrame) -> DataFrame:
    """Return the loadings and explained variance of the top principal components of min-max scaled usage."""
    points = lapsers.select(min_max_scaled_vector(lapsers, PCA_MEASURES).alias("point"))
    pca = fit_pca(points, "point", len(PCA_MEASURES))
    variance_ratios = (
        (pca.variances[:NUM_PCA_COMPONENTS] / pca.variances.sum()).tolist()
        if pca.variances.any()
        else []
    )
    return create_local_df(
        lapsers.sparkSession,
        [
            (i + 1, measure, loading, ratio, sum(variance_ratios[: i + 1]))
            for i, ratio in enumerate(variance_ratios)
            for measure, loading in zip(PCA_MEASURES, pca.axes[i].tolist())
        ],
        "component int, measure string, loading double, explained_variance_ratio double, cumulative_ratio double",
    )


def _read_lapsers(
    spark: SparkSession, data_dir: str, predicted: bool, model_dir: str | None
) -> DataFrame:
    if predicted:
        return build_usage_predictions(spark, data_dir, model_dir).filter(
            IS_PREDICTED_LAPSER
        )
    return fill_nulls_with_zero(read_panel(spark, data_dir).filter(col(LABEL) == 1))


def _build_usage_vectors(lapsers: DataFrame) -> DataFrame:
    return lapsers.select(
        KEY, min_max_scaled_vector(lapsers, USAGE_MEASURES).alias("point")
    )


def lapser_elbow_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    predicted: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the k-means inertia of lapsers' usage for each number of segments."""
    return sweep_inertia(
        _build_usage_vectors(_read_lapsers(spark, data_dir, predicted, model_dir))
    )


def lapser_silhouette_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    predicted: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the silhouette score for each number of usage segments, on a 10% random sample of lapsers."""
    return sweep_silhouette(
        _build_usage_vectors(_read_lapsers(spark, data_dir, predicted, model_dir)),
        seed=seed,
    )


def lapser_pca_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    predicted: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top four principal components of lapsers' usage and their explained variance."""
    return summarise_pca(_read_lapsers(spark, data_dir, predicted, model_dir))


def lapser_pca_elbow_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    predicted: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the k-means inertia of lapsers' principal components for each number of segments."""
    lapsers = _read_lapsers(spark, data_dir, predicted, model_dir)
    return sweep_inertia(with_principal_components(lapsers, lapsers))


def lapser_pca_silhouette_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    predicted: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the squared-distance silhouette score for each number of PCA segments, on a 10% sample of lapsers."""
    lapsers = _read_lapsers(spark, data_dir, predicted, model_dir)
    return sweep_silhouette(
        with_principal_components(lapsers, lapsers), seed=seed, squared=True
    )
