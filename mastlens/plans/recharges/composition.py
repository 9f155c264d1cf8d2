"""Attribute recharges to the sites where their subscribers were seen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, expr, trunc, zeroifnull

from mastlens.functions.bands import denomination_band
from mastlens.functions.logic import first_match, sum_columns
from mastlens.functions.periods import yearmonth
from mastlens.operators.joins import skew_join
from mastlens.plans.network.cells import (
    CELL_MONTH_KEYS,
    attribute_to_sites,
    build_cell_site_pairs,
)
from mastlens.plans.network.presence import (
    SUBSCRIBER_DAY_KEYS,
    count_sightings,
    aggregate_by_cell,
)
from mastlens.plans.recharges.channels import REPORT_LABELS, label_channels
from mastlens.runtime import resolve_output_dir
from mastlens.sources.monthly import MonthlyExport, MonthlyTable
from mastlens.sources.tables import Months, read_table

COMPOSITION = MonthlyTable(
    "recharge_composition",
    """yearmonth string, period string, trx_date date, report_group string, report_type string,
    channel_group string, channel_category string, channel_name string, denom_interval string,
    lacci string, site_id string, total_trx bigint, total_amount double""",
)
TOTAL_COLUMNS = ["total_trx", "total_amount"]
# Separately reported subtotals of a site's recharge amount, and the filter condition for each.
CHANNEL_CONDITIONS = {
    "rech_traditional": "report_group = 'TRADITIONAL'",
    "rech_outlet": "report_type = 'OUTLET'",
    "rech_alfamart": "channel_name = 'ALFAMART'",
    "rech_indomaret": "channel_name = 'INDOMARET'",
}
CHANNEL_MIX_COLUMNS = [*CHANNEL_CONDITIONS, "total_rech"]
SITE_MIX = MonthlyExport(
    "site_recharge_composition",
    f"yearmonth string, site_id string, {', '.join(f'{name} double' for name in CHANNEL_MIX_COLUMNS)}",
    gzip=False,
)


def to_recharge_facts(recharges: DataFrame) -> DataFrame:
    """Rename the subscriber, transaction count and amount columns to the names used in reports."""
    return recharges.withColumnsRenamed(
        {"bnum_msisdn": "msisdn", "trx_rech": "total_trx", "rech": "total_amount"}
    )


def build_recharge_composition(
    recharges: DataFrame,
    channel_history: DataFrame,
    presence: DataFrame,
    cell_sites: DataFrame,
) -> DataFrame:
    """Aggregate recharges by load month, transaction date, channel, denomination band, cell and site.

    Recharges that can't be attributed are kept with a null cell or site.
    """
    facts = to_recharge_facts(label_channels(recharges, channel_history))
    facts = facts.withColumn("denom_interval", denomination_band("denom"))
    dimensions = ["trx_date", *REPORT_LABELS, "denom_interval"]
    by_cell = aggregate_by_cell(facts, presence, dimensions, TOTAL_COLUMNS)
    period = date_format("trx_date", "yyyy-MM").alias("period")
    by_site = attribute_to_sites(by_cell, build_cell_site_pairs(cell_sites), "left")
    return by_site.select(
        "yearmonth", period, *dimensions, "lacci", "site_id", *TOTAL_COLUMNS
    )


def channel_mix_from_composition(composition: DataFrame) -> DataFrame:
    """Break down each site's monthly recharge amount by channel, using a published composition table."""
    return _aggregate_by_site(
        _split_by_channel(composition.filter("site_id IS NOT NULL"))
    )


def channel_mix_from_recharges(
    recharges: DataFrame,
    channel_history: DataFrame,
    presence: DataFrame,
    cell_sites: DataFrame,
) -> DataFrame:
    """Compute the channel mix directly from recharges, shuffling five amount columns instead of all the labels."""
    facts = _split_by_channel(
        to_recharge_facts(label_channels(recharges, channel_history))
    )
    by_cell = aggregate_by_cell(facts, presence, [], CHANNEL_MIX_COLUMNS)
    return _aggregate_by_site(
        attribute_to_sites(by_cell, build_cell_site_pairs(cell_sites))
    )


def _split_by_channel(labelled: DataFrame) -> DataFrame:
    amount_exprs = [
        f"if({condition}, total_amount, 0) AS {name}"
        for name, condition in CHANNEL_CONDITIONS.items()
    ]
    return labelled.selectExpr("*", *amount_exprs, "total_amount AS total_rech")


def _aggregate_by_site(channel_amounts: DataFrame) -> DataFrame:
    return channel_amounts.groupBy("yearmonth", "site_id").agg(
        *sum_columns(*CHANNEL_MIX_COLUMNS)
    )


def audit_attribution(
    recharges: DataFrame, presence: DataFrame, cell_sites: DataFrame
) -> DataFrame:
    """Classify recharges by how many times they are attributed to a site, and aggregate per month and status."""
    sites_per_cell = (
        build_cell_site_pairs(cell_sites)
        .groupBy(*CELL_MONTH_KEYS)
        .agg(count("*").alias("sites"))
    )
    weights = (
        skew_join(count_sightings(presence), sites_per_cell, CELL_MONTH_KEYS, "left")
        .groupBy(*SUBSCRIBER_DAY_KEYS)
        .agg(expr("sum(sightings * zeroifnull(sites)) AS weight"))
    )
    daily_recharges = (
        to_recharge_facts(recharges)
        .groupBy(*SUBSCRIBER_DAY_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.sum(zeroifnull("total_amount")).alias("amount"),
        )
    )
    weight = col("weight")
    status = first_match(
        [
            (weight.isNull(), "no_presence"),
            (weight == 0, "no_site"),
            (weight == 1, "once"),
        ],
        "several",
    )
    return (
        daily_recharges.join(weights, SUBSCRIBER_DAY_KEYS, "left")
        .groupBy(yearmonth("event_date").alias("yearmonth"), status.alias("status"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("amount").alias("source_amount"),
            F.sum(col("amount") * zeroifnull(weight)).alias("attributed_amount"),
        )
    )


def read_recharge_inputs(
    spark: SparkSession, data_dir: str, months: Months
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Read recharges, channel history, presence and cell snapshots, filtering all but the history to ``months``."""
    return (
        read_table(spark, data_dir, "recharges", months),
        read_table(spark, data_dir, "channel_ref"),
        read_table(spark, data_dir, "presence", months),
        read_table(spark, data_dir, "cell_sites", months),
    )


def recharge_composition(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish the monthly table of recharges by day, channel, denomination band, cell and site."""
    composition = build_recharge_composition(
        *read_recharge_inputs(spark, data_dir, months)
    )
    return COMPOSITION.publish(
        composition, resolve_output_dir(spark, output_dir), months
    )


def site_recharge_composition(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    output_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Export each site's monthly recharge amount, broken down into traditional, outlet and minimart sales.

    Reads the published composition table, building it first unless ``reuse`` is set.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if reuse:
        composition = COMPOSITION.read(spark, output_dir, months)
    else:
        composition = recharge_composition(
            spark, data_dir, months=months, output_dir=output_dir
        )
    return SITE_MIX.publish(
        channel_mix_from_composition(composition), output_dir, months
    )


def recharge_denom_bands(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Aggregate recharges per transaction month and denomination band."""
    facts = to_recharge_facts(read_table(spark, data_dir, "recharges", months))
    totals = facts.groupBy(
        trunc("trx_date", "month").alias("period"),
        denomination_band("denom").alias("denom_interval"),
    ).agg(count("*").alias("row_count"), *sum_columns(*TOTAL_COLUMNS))
    return totals.withColumn("period", date_format("period", "yyyy-MM"))


def recharge_attribution_audit(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Reconcile recharges with site totals, reporting amounts that are unattributed or attributed more than once."""
    recharges, _, presence, cell_sites = read_recharge_inputs(spark, data_dir, months)
    return audit_attribution(recharges, presence, cell_sites)
