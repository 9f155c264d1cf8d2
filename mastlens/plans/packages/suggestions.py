"""Suggest packages sold by a site's peers but not by the site. The reorder model only covers packages already sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from mastlens.operators.joins import skew_join
from mastlens.operators.ranking import top_per_group
from mastlens.plans.packages.features import build_offers
from mastlens.plans.packages.peers import (
    DEFAULT_MONTH,
    NUM_PEERS,
    find_peers,
    aggregate_purchase_features,
    assemble_feature_vectors,
)
from mastlens.runtime import checkpoint, resolve_output_dir
from mastlens.sources.monthly import MonthlyTable

SUGGESTIONS_PER_SITE = 20
SUGGESTIONS = MonthlyTable(
    "peer_package_suggestions",
    "yearmonth string, site_id string, rn int, content_id string, peer_count bigint, peer_trx bigint",
)


def suggest_packages(
    offers: DataFrame, peers: DataFrame, top_n: int = SUGGESTIONS_PER_SITE
) -> DataFrame:
    """Rank the packages each site doesn't sell by the number of peers selling them, then by peer purchase count.

    Packages are identified by ``content_id``, regardless of price. Peers without positive similarity are ignored.
    """
    site_sales = offers.filter("content_id IS NOT NULL").groupBy(
        "site_id", "content_id"
    )
    site_sales = site_sales.agg(F.sum("site_prod_trx").alias("trx")).filter("trx > 0")
    # Similarity ties can make one site the peer of many others, which skews the join key.
    peer_sales = site_sales.withColumnRenamed("site_id", "similar_site")
    peer_sales = skew_join(
        peers.filter("similarity_score > 0"), peer_sales, ["similar_site"]
    )
    candidates = peer_sales.groupBy("site_id", "content_id").agg(
        count("*").alias("peer_count"), F.sum("trx").alias("peer_trx")
    )
    unsold_candidates = candidates.join(
        site_sales, ["site_id", "content_id"], "left_anti"
    )
    top_candidates = top_per_group(
        unsold_candidates,
        ["site_id"],
        [desc("peer_count"), desc("peer_trx"), "content_id"],
        top_n,
    )
    return top_candidates.select(
        "site_id", "rn", "content_id", "peer_count", "peer_trx"
    )


def peer_package_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    output_dir: str | None = None
) -> DataFrame:
    """Publish, for each site, up to 20 packages that its most similar sites sold in ``month`` and it did not."""
    offers = checkpoint(build_offers(spark, data_dir, [month]))
    peers = find_peers(
        assemble_feature_vectors(checkpoint(aggregate_purchase_features(offers))),
        NUM_PEERS,
    )
    suggestions = suggest_packages(offers, peers).select(
        lit(month).alias("yearmonth"), "*"
    )
    return SUGGESTIONS.publish(
        suggestions, resolve_output_dir(spark, output_dir), [month]
    ).drop("yearmonth")
