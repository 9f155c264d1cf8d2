"""Classify recharges by sales channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, lit, upper, when

from mastlens.functions.logic import first_match
from mastlens.operators.joins import materialize_lookup, skew_join
from mastlens.operators.ranking import ascending_nulls_last, first_per_group
from mastlens.sources.tables import Months, read_table

# Source-system flags for the dealer network (which also covers null flags) and for the partner gateway.
DEALER_NETWORK_FLAGS = ("MKIOS", "NM", "M", "", "NA", "N/A")
PARTNER_FLAGS = ("URP", "NU", "U")
# Maps channel history source types to the flag used in recharge records, where the two differ.
FLAG_BY_SOURCE_TYPE = {"URP": "U", "NGRS": "NU"}
# Report types (case-insensitive) that classify a partner channel as traditional.
TRADITIONAL_REPORT_TYPES = ("DEALER", "FISIK")

# Fallback labels, by route, for sources missing from the channel history. The trailing space
# in "OTHERS " is intentional: it distinguishes unknown routes from unknown partners.
CHANNEL_LABELS = ["report_type", "channel_group", "channel_category", "channel_name"]
UNLISTED_PARTNER_LABELS = ["OTHERS", "OTHERS", "OTHERS", "OTHERS"]
DEALER_GATEWAY_LABELS = {
    "FINNETADOL": ["DEALER", "DEALER", "AD ONLINE", "FINNET"],
    "KISELADOL": ["DEALER", "DEALER", "AD ONLINE", "KISEL"],
    "ADOL": ["DEALER", "DEALER", "AD ONLINE", "OTHERS "],
}
RETAIL_OUTLET_LABELS = ["OUTLET", "OUTLET", "AUTHORIZED DEALER", "OUTLET"]
UNKNOWN_ROUTE_LABELS = ["OTHERS ", "OTHERS ", "OTHERS ", "OTHERS "]

REPORT_LABELS = ["report_group", *CHANNEL_LABELS]
# Channel attributes, in tie-breaking order for versions with the same date.
CHANNEL_ATTRIBUTES = [
    "channel_group",
    "channel_category",
    "channel_name",
    "merchant",
    "report_type",
    "report_group",
    "source_type",
]


def get_latest_versions(channel_history: DataFrame) -> DataFrame:
    """Return the latest version of each channel, breaking ties by ``CHANNEL_ATTRIBUTES`` in ascending order."""
    return first_per_group(
        channel_history,
        ["channel_id"],
        [desc("event_date"), *ascending_nulls_last(*CHANNEL_ATTRIBUTES)],
    )


def get_current_channels(channel_history: DataFrame) -> DataFrame:
    """Return the latest version of each channel, with the flag used in its recharge records as ``source_type_c``."""
    latest_channels = get_latest_versions(channel_history).select(
        "channel_id",
        *CHANNEL_ATTRIBUTES,
        col("source_type").alias("source_type_c"),
        "event_date",
    )
    return latest_channels.replace(FLAG_BY_SOURCE_TYPE, subset="source_type_c")


def label_channels(recharges: DataFrame, channel_history: DataFrame) -> DataFrame:
    """Add the five report labels to a DataFrame with ``ngrs_flag`` and ``upstream_name`` columns.

    The current version of the matching channel takes precedence. If its label is null or no channel matches,
    the label is derived from the source-system flag and the gateway name.
    """
    channels = get_current_channels(channel_history).selectExpr(
        "source_type_c AS ngrs_flag", "channel_id AS upstream_name", *CHANNEL_LABELS
    )
    flag = col("ngrs_flag")
    gateway = col("upstream_name")
    is_partner = flag.isin(*PARTNER_FLAGS)
    is_dealer = flag.isNull() | flag.isin(*DEALER_NETWORK_FLAGS)
    fallback_rules = [
        (is_partner, UNLISTED_PARTNER_LABELS),
        *[
            (is_dealer & gateway.contains(name), labels)
            for name, labels in DEALER_GATEWAY_LABELS.items()
        ],
        (is_dealer & gateway.isNotNull(), RETAIL_OUTLET_LABELS),
    ]
    fallback_labels = first_match(
        [(condition, lit(labels)) for condition, labels in fallback_rules],
        lit(UNKNOWN_ROUTE_LABELS),
    )
    label_exprs = {
        name: expr(f"coalesce({name}, by_route[{i}])")
        for i, name in enumerate(CHANNEL_LABELS)
    }
    is_traditional = is_dealer | (
        is_partner & upper("report_type").isin(*TRADITIONAL_REPORT_TYPES)
    )
    label_exprs["report_group"] = when(is_traditional, "TRADITIONAL").otherwise(
        "MODERN"
    )
    enriched = skew_join(
        recharges, materialize_lookup(channels), ["ngrs_flag", "upstream_name"], "left"
    )
    return (
        enriched.withColumn("by_route", fallback_labels)
        .withColumns(label_exprs)
        .drop("by_route")
    )


def latest_channel_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the channel history to the current version of each channel."""
    return get_current_channels(read_table(spark, data_dir, "channel_ref"))


def recharge_channel_labels(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return the report labels and row count for each recharge source."""
    source_keys = ["ngrs_flag", "upstream_name"]
    recharges = read_table(spark, data_dir, "recharges", months)
    source_counts = recharges.groupBy(*source_keys).agg(count("*").alias("row_count"))
    labelled = label_channels(source_counts, read_table(spark, data_dir, "channel_ref"))
    return labelled.select(*source_keys, *REPORT_LABELS, "row_count")
