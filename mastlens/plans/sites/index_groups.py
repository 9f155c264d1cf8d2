"""Clustering of sites into comparable groups by ``site_index``, a measure of activity in the surrounding area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit

from mastlens.operators.intervals import (
    fit_interval_clusters,
    compute_interval_silhouettes,
)
from mastlens.operators.quantiles import QUARTILES, describe
from mastlens.runtime import create_local_df
from mastlens.sources.schemas import SITE_FIGURES
from mastlens.sources.tables import read_table

NUM_INDEX_GROUPS = 3
INERTIA_KS = range(1, 15)
SILHOUETTE_KS = range(2, 11)


def cluster_by_site_index(
    sites: DataFrame, groups: int = NUM_INDEX_GROUPS
) -> DataFrame:
    """Add ``site_index_group``, numbered by ascending site index, with its ``group_mean`` and ``group_size``."""
    model = fit_interval_clusters(sites, "site_index", [groups])[groups]
    cluster_index = model.cluster_of("site_index")
    return sites.withColumns(
        {
            "site_index_group": concat(lit("site_index "), cluster_index + 1),
            "group_mean": get(lit(model.means).cast("array<double>"), cluster_index),
            "group_size": get(lit(model.sizes).cast("array<bigint>"), cluster_index),
        }
    )


def sweep_group_counts(sites: DataFrame) -> DataFrame:
    """Compute inertia and silhouette score for each k, skipping any k above the number of distinct index values."""
    models = {
        k: model
        for k, model in fit_interval_clusters(sites, "site_index", INERTIA_KS).items()
        if len(model.sizes) == k
    }
    inertia = create_local_df(
        sites.sparkSession,
        [(k, model.inertia) for k, model in models.items()],
        "k int, inertia double",
    )
    silhouette_models = {k: model for k, model in models.items() if k in SILHOUETTE_KS}
    return inertia.join(
        compute_interval_silhouettes(sites, "site_index", silhouette_models),
        "k",
        "left",
    )


def _read_site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "sites").select("site_id", *SITE_FIGURES).fillna(0)
    )


def site_index_groups(
    spark: SparkSession, data_dir: str, *, groups: int = NUM_INDEX_GROUPS
) -> DataFrame:
    """Cluster sites by ``site_index``."""
    return cluster_by_site_index(
        _read_site_metrics(spark, data_dir).select("site_id", "site_index"), groups
    )


def site_index_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inertia and silhouette score for each k, to help choose the number of site-index groups."""
    return sweep_group_counts(_read_site_metrics(spark, data_dir))


def site_index_group_summary(
    spark: SparkSession, data_dir: str, *, groups: int = NUM_INDEX_GROUPS
) -> DataFrame:
    """Compute summary statistics of the market metrics for each site-index group."""
    clustered_sites = cluster_by_site_index(_read_site_metrics(spark, data_dir), groups)
    total_site_count = F.sum("value_count").over(Window.partitionBy("measure"))
    return describe(clustered_sites, SITE_FIGURES, ["site_index_group"]).select(
        "site_index_group",
        "measure",
        col("value_count").alias("site_count"),
        (100 * col("value_count") / total_site_count).alias("percent_of_sites"),
        *["mean", "std", "min_value", *QUARTILES, "max_value"],
    )
