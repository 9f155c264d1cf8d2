"""Find sites with similar purchase patterns, so that packages that sell at one can be tried at its peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when

from mastlens.functions.bands import price_bucket
from mastlens.operators.neighbours import SearchFilters, find_most_similar
from mastlens.operators.reshape import to_vectors, to_wide
from mastlens.plans.packages.features import build_offers
from mastlens.runtime import checkpoint, resolve_output_dir
from mastlens.sources.csv_files import publish_csv

DEFAULT_MONTH = "202112"
NUM_PEERS = 5


def aggregate_purchase_features(site_products: DataFrame) -> DataFrame:
    """Aggregate one month of purchases into long-format site features: ``kind``, ``feature`` and ``amount``.

    Kind ``total`` holds the distinct package count and the purchase count. Kinds ``category`` and ``price``
    break down the purchases of packages that have a category, omitting rows where the amount is 0.
    """
    bucketed = site_products.withColumn(
        "bucket", when(col("category").isNotNull(), price_bucket("price"))
    )
    unpivoted = bucketed.selectExpr(
        "site_id",
        """stack(4,
            'total', 'package_purchased', 0L, content_id,
            'total', 'tot_trx', site_prod_trx, NULL,
            'category', replace(category, ' '), site_prod_trx, NULL,
            'price', bucket, site_prod_trx, NULL
        ) AS (kind, feature, trx, package)""",
    )
    return (
        unpivoted.filter("feature IS NOT NULL")
        .groupBy("site_id", "kind", "feature")
        .agg(expr("zeroifnull(sum(trx)) + count(DISTINCT package) AS amount"))
        .filter("kind = 'total' OR amount != 0")
    )


def _with_feature_name(features: DataFrame) -> DataFrame:
    return features.withColumn("name", concat_ws("_", "kind", "feature"))


def pivot_features(features: DataFrame) -> DataFrame:
    """Pivot to one row per site, with a column per kind and feature."""
    return to_wide(_with_feature_name(features), "site_id", "name", "amount")


def assemble_feature_vectors(features: DataFrame) -> DataFrame:
    """Assemble one ``vector`` per site, with an element per kind and feature."""
    return to_vectors(_with_feature_name(features), "site_id", "name", "amount")[1]


def _wide_to_vectors(wide_features: DataFrame) -> DataFrame:
    positional_names = [f"_{i}" for i in range(1, len(wide_features.columns))]
    return wide_features.toDF("site_id", *positional_names).selectExpr(
        "site_id", f"array({', '.join(positional_names)}) AS vector"
    )


def find_peers(
    vectors: DataFrame,
    num_peers: int,
    recall: float = 1.0,
    roles: SearchFilters = SearchFilters(),
) -> DataFrame:
    """Find each site's nearest neighbours by cosine similarity of ``vector``, excluding the site itself."""
    vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    return find_most_similar(
        vectors, "site_id", "vector", num_peers, recall, roles=roles
    ).withColumnsRenamed(
        {"neighbour": "similar_site", "similarity": "similarity_score"}
    )


def _build_purchase_features(
    spark: SparkSession, data_dir: str, month: str
) -> DataFrame:
    return checkpoint(
        aggregate_purchase_features(build_offers(spark, data_dir, [month]))
    )


def _export_vectors(
    features: DataFrame, month: str, output_dir: str | None
) -> DataFrame:
    base_dir = resolve_output_dir(features.sparkSession, output_dir)
    return publish_csv(
        pivot_features(features),
        f"{base_dir}/site_purchase_vectors/month={month}",
        gzip=True,
    )


def site_purchase_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each site's purchase features by package category and price bucket, and export them in wide format."""
    features = _build_purchase_features(spark, data_dir, month)
    _export_vectors(features, month, output_dir)
    return features


def most_similar_site(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Find, for every site, the other site with the most similar purchase pattern."""
    wide_features = _export_vectors(
        _build_purchase_features(spark, data_dir, month), month, output_dir
    )
    nearest_peers = (
        find_peers(_wide_to_vectors(wide_features), 1)
        .drop("rn")
        .withColumnRenamed("similar_site", "most_similar_site")
    )
    return wide_features.select("site_id").join(nearest_peers, "site_id", "left")


def similar_sites_top5(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Find each site's five nearest neighbours by purchase pattern, using exact search."""
    return find_peers(
        assemble_feature_vectors(_build_purchase_features(spark, data_dir, month)),
        NUM_PEERS,
    )


def approx_similar_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    recall: float = 0.95,
) -> DataFrame:
    """Find five neighbours per site using a much cheaper approximate search with the given target ``recall``."""
    return find_peers(
        assemble_feature_vectors(_build_purchase_features(spark, data_dir, month)),
        NUM_PEERS,
        recall,
    )
