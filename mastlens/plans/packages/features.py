"""Monthly purchase and reorder features per site and package."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    dense_rank,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
    zeroifnull,
)

from mastlens.functions.text import label_title
from mastlens.operators.joins import skew_join
from mastlens.operators.ranking import ascending_nulls_last
from mastlens.plans.network.cells import attribute_to_sites, build_cell_site_pairs
from mastlens.plans.network.presence import aggregate_by_cell
from mastlens.runtime import checkpoint, resolve_output_dir
from mastlens.sources.monthly import MonthlyExport, MonthlyTable
from mastlens.sources.tables import Months, read_table

# New subscribers and welcome offers are excluded because they don't reflect regular purchase behaviour.
NEW_SUBSCRIBER_SEGMENTS = ("01. 0-1mo", "02. 1-3mo")
WELCOME_OFFER_GROUP = "02. Acquisition"
# Packages at or below this price are never recommended, but still count towards site totals.
NOMINAL_PRICE = 1_000

PRODUCT_KEYS = ["content_id", "category", "price"]
SITE_MONTH_KEYS = ["yearmonth", "site_id"]
COUNT_COLUMNS = [
    "site_prod_trx",
    "site_prod_reorder_trx",
    "num_package_purchased",
    "site_trx",
    "site_reorder_trx",
    "num_msisdn_purchaser",
    "prod_trx",
    "prod_reorder_trx",
]
FEATURES = MonthlyTable(
    "site_product_features",
    f"""yearmonth string, site_id string, content_id string, category string, price bigint,
    {", ".join(f"{name} bigint" for name in COUNT_COLUMNS)}, reordered int""",
)
RANKED_FEATURES = MonthlyExport("site_product_ranked", f"{FEATURES.schema}, rn int")


def count_repeat_purchases(purchases: DataFrame, presence: DataFrame) -> DataFrame:
    """Count purchases and reorders (purchases after the first) per established subscriber, month, cell and package."""
    eligible_purchases = purchases.filter(
        ~col("los_segment").isin(*NEW_SUBSCRIBER_SEGMENTS)
        & (col("package_group") != WELCOME_OFFER_GROUP)
    )
    category = concat(
        label_title("package_group"), lit(" _ "), label_title("package_subgroup")
    )
    facts = eligible_purchases.withColumn("category", category)
    facts = facts.withColumnsRenamed({"trx_date": "event_date", "harga": "price"})
    monthly_counts = aggregate_by_cell(
        facts, presence, ["msisdn", "los_segment", *PRODUCT_KEYS], ["trx"]
    )
    return monthly_counts.withColumn("reorder_trx", expr("if(trx = 0, 0, trx - 1)"))


def compute_site_product_features(
    purchase_counts: DataFrame, cell_site_pairs: DataFrame
) -> DataFrame:
    """Compute counts per site and package, with site totals, package totals and the ``reordered`` label.

    ``purchase_counts`` is the output of ``count_repeat_purchases``. It is read twice, so checkpoint it first.
    """
    product_totals = purchase_counts.groupBy("yearmonth", *PRODUCT_KEYS).agg(
        count_distinct("msisdn").alias("num_msisdn_purchaser"),
        F.sum("trx").alias("prod_trx"),
        F.sum("reorder_trx").alias("prod_reorder_trx"),
    )
    site_products = _with_site_totals(
        aggregate_site_products(purchase_counts, cell_site_pairs)
    )
    eligible_products = site_products.filter(col("price") > NOMINAL_PRICE)
    return skew_join(
        eligible_products, product_totals, ["yearmonth", *PRODUCT_KEYS], "left"
    ).selectExpr(
        *SITE_MONTH_KEYS,
        *PRODUCT_KEYS,
        *COUNT_COLUMNS,
        "if(site_prod_reorder_trx > 0, 1, 0) AS reordered",
    )


def aggregate_site_products(
    purchase_counts: DataFrame, cell_site_pairs: DataFrame
) -> DataFrame:
    """Sum purchases and reorders per month, site and package.

    Pre-aggregating by cell would add a shuffle of nearly all rows. The join already co-locates each cell's rows,
    or splits a skewed cell across tasks, and partial aggregation happens in those tasks.
    """
    return (
        attribute_to_sites(purchase_counts, cell_site_pairs)
        .groupBy(*SITE_MONTH_KEYS, *PRODUCT_KEYS)
        .agg(
            F.sum("trx").alias("site_prod_trx"),
            F.sum("reorder_trx").alias("site_prod_reorder_trx"),
        )
    )


def aggregate_offers(
    purchases: DataFrame, presence: DataFrame, cell_site_pairs: DataFrame
) -> DataFrame:
    """Return the feature table's rows with only the two site-package counts, which need no cross-site aggregation."""
    return aggregate_site_products(
        count_repeat_purchases(purchases, presence), cell_site_pairs
    ).filter(col("price") > NOMINAL_PRICE)


def _with_site_totals(site_products: DataFrame) -> DataFrame:
    # Each window partition has at most one row per price list entry, regardless of the site's volume.
    site_window = Window.partitionBy(*SITE_MONTH_KEYS)
    package_rank = dense_rank().over(
        site_window.orderBy(*ascending_nulls_last("content_id"))
    )
    ranked = site_products.withColumn(
        "package_no", when(col("content_id").isNotNull(), package_rank)
    )
    return ranked.withColumns(
        {
            "num_package_purchased": zeroifnull(
                F.max("package_no").over(site_window)
            ).cast("bigint"),
            "site_trx": F.sum("site_prod_trx").over(site_window),
            "site_reorder_trx": F.sum("site_prod_reorder_trx").over(site_window),
        }
    )


def rank_products(features: DataFrame) -> DataFrame:
    """Add ``rn``, ranking packages within each site and month by descending purchase count."""
    sort_order = [
        desc_nulls_last("site_prod_trx"),
        *ascending_nulls_last(*PRODUCT_KEYS),
    ]
    return features.withColumn(
        "rn",
        row_number().over(Window.partitionBy(*SITE_MONTH_KEYS).orderBy(*sort_order)),
    )


def build_features(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Build the site and package features from the input tables, without publishing them."""
    purchase_counts = checkpoint(
        subscriber_package_months(spark, data_dir, months=months).drop("los_segment")
    )
    return compute_site_product_features(
        purchase_counts,
        build_cell_site_pairs(read_table(spark, data_dir, "cell_sites", months)),
    )


def build_offers(spark: SparkSession, data_dir: str, months: Months) -> DataFrame:
    """Read the input tables and apply ``aggregate_offers``."""
    purchases, presence, cell_sites = (
        read_table(spark, data_dir, name, months)
        for name in ("package_purchases", "presence", "cell_sites")
    )
    return aggregate_offers(purchases, presence, build_cell_site_pairs(cell_sites))


def subscriber_package_months(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Count each established subscriber's monthly purchases and reorders per package and cell."""
    return count_repeat_purchases(
        read_table(spark, data_dir, "package_purchases", months),
        read_table(spark, data_dir, "presence", months),
    )


def site_product_features(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish the monthly site-package feature table, including the reorder label."""
    features = build_features(spark, data_dir, months)
    return FEATURES.publish(features, resolve_output_dir(spark, output_dir), months)


def site_product_ranked_export(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    output_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Rank each site's packages by purchases and export the monthly files that the recommender reads.

    Reads the published feature table, building it first unless ``reuse`` is set.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if reuse:
        features = FEATURES.read(spark, output_dir, months)
    else:
        features = site_product_features(
            spark, data_dir, months=months, output_dir=output_dir
        )
    return RANKED_FEATURES.publish(rank_products(features), output_dir, months)
