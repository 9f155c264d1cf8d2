"""Monthly package purchase reports that need no location data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from mastlens.functions.bands import price_bucket
from mastlens.functions.periods import yearmonth
from mastlens.runtime import checkpoint
from mastlens.sources.tables import Months, read_table

ALL_MONTHS = "ALL"
# A sketch retains 2 ** 13 hashes: it is exact up to that many buyers, with about 1.1% relative error above that.
SKETCH_SIZE_BITS = 13


def aggregate_price_buckets(purchases: DataFrame) -> DataFrame:
    """Count rows and distinct buyers, and sum purchases and revenue, per month and price bucket."""
    return purchases.groupBy(
        yearmonth("trx_date").alias("yearmonth"),
        price_bucket("harga").alias("price_bucket"),
    ).agg(
        count("*").alias("row_count"),
        count_distinct("msisdn").alias("buyers"),
        F.sum("trx").alias("trx"),
        F.sum("revenue").alias("revenue"),
    )


def build_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a theta sketch of buyers per package and month, which can be merged across months.

    Unlike HyperLogLog, the estimate doesn't depend on row order or partitioning.
    """
    # Sketches ignore empty strings, so hash the MSISDN first.
    buyer_hash = when(col("msisdn").isNotNull(), xxhash64("msisdn"))
    return purchases.groupBy(
        yearmonth("trx_date").alias("yearmonth"), "content_id"
    ).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(buyer_hash, SKETCH_SIZE_BITS).alias("buyers"),
    )


def estimate_buyers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and, by merging the monthly sketches, across all months."""
    merged_sketches = monthly_sketches.groupBy(
        lit(ALL_MONTHS).alias("yearmonth"), "content_id"
    ).agg(
        F.sum("row_count").alias("row_count"),
        theta_union_agg("buyers", SKETCH_SIZE_BITS).alias("buyers"),
    )
    estimate = theta_sketch_estimate("buyers").alias("approx_buyers")
    return monthly_sketches.unionByName(merged_sketches).select(
        "yearmonth", "content_id", "row_count", estimate
    )


def package_price_buckets(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Aggregate package purchases and buyers per month and price bucket."""
    return aggregate_price_buckets(
        read_table(spark, data_dir, "package_purchases", months)
    )


def approx_product_buyers(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Estimate each package's distinct buyers per month and overall, without shuffling subscriber-level rows."""
    return estimate_buyers(
        checkpoint(
            build_buyer_sketches(
                read_table(spark, data_dir, "package_purchases", months)
            )
        )
    )
