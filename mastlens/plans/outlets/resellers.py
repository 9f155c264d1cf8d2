"""Classify physical voucher sellers as resellers or dealers. Dealer voucher sales don't count as outlet activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, zeroifnull

from mastlens.functions.logic import first_match
from mastlens.functions.periods import yearmonth
from mastlens.functions.text import international_number
from mastlens.operators.joins import skew_join
from mastlens.sources.tables import Months, read_control_list, read_table


def get_latest_tokens(token_map: DataFrame) -> DataFrame:
    """Return the latest snapshot's distinct token-MSISDN pairs, adding the MSISDN in international format."""
    latest_snapshot = token_map.filter(
        col("event_date") == token_map.select(F.max("event_date")).scalar()
    )
    tokens = latest_snapshot.select("tokenized_msisdn", "msisdn").distinct()
    return tokens.withColumn("new_msisdn", international_number("msisdn"))


def count_reseller_numbers(tokens: DataFrame, dealers: DataFrame) -> DataFrame:
    """Count the MSISDNs per token (``no_rs``) with no exact match in the dealer list, omitting tokens with none."""
    resellers = skew_join(tokens, dealers, ["msisdn"], "left_anti").withColumnRenamed(
        "tokenized_msisdn", "no_rs"
    )
    return resellers.groupBy("no_rs").agg(count("*").alias("reseller_numbers"))


def classify_tokens(tokens: DataFrame, dealers: DataFrame) -> DataFrame:
    """Assign each token (``no_rs``) a ``status``: exact dealer match, match after normalisation, or reseller."""
    raw_dealers = dealers.withColumn("listed", lit(True))
    normalised_dealers = dealers.select(
        international_number("msisdn").alias("new_msisdn"), lit(True).alias("alike")
    )
    joined_df = skew_join(tokens, raw_dealers, ["msisdn"], "left")
    joined_df = skew_join(
        joined_df, normalised_dealers.distinct(), ["new_msisdn"], "left"
    )
    status = first_match(
        [(bool_or("listed"), "dealer"), (bool_or("alike"), "dealer_other_spelling")],
        "reseller",
    )
    return joined_df.groupBy(col("tokenized_msisdn").alias("no_rs")).agg(
        status.alias("status")
    )


def audit_vouchers(sales: DataFrame, tokens: DataFrame) -> DataFrame:
    """Aggregate voucher sale counts and amounts by month and token status."""
    per_token = (
        sales.filter("sale_kind = 'voucher'")
        .groupBy(yearmonth("event_date").alias("periode"), "no_rs")
        .agg(count("*").alias("sale_count"), F.sum(zeroifnull("denom")).alias("amount"))
    )
    return (
        per_token.join(tokens, "no_rs", "left")
        .fillna({"status": "unresolved"})
        .groupBy("periode", "status")
        .agg(F.sum("sale_count").alias("sale_count"), F.sum("amount").alias("amount"))
    )


def read_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dealer ``msisdn`` control list."""
    return read_control_list(spark, data_dir, "dealer_msisdn", "msisdn")


def read_reseller_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current tokens whose voucher sales count as outlet activity, with their ``reseller_numbers``."""
    return count_reseller_numbers(
        normalised_token_numbers(spark, data_dir), read_dealers(spark, data_dir)
    )


def normalised_token_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current reseller tokens with their phone numbers in international format."""
    return get_latest_tokens(read_table(spark, data_dir, "token_map"))


def voucher_dealer_audit(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Report voucher sales by resellers, dealers, and dealers that match only after MSISDN normalisation."""
    tokens = classify_tokens(
        normalised_token_numbers(spark, data_dir), read_dealers(spark, data_dir)
    )
    return audit_vouchers(read_table(spark, data_dir, "outlet_sales", months), tokens)
