"""Maintain daily recharge totals per site from the recharge stream."""

from pyspark.sql import DataFrame, SparkSession

from mastlens.functions.logic import sum_skipping_nulls, sum_columns
from mastlens.functions.periods import on_days
from mastlens.plans.network.cells import attribute_to_sites, read_pairs_for_days
from mastlens.plans.network.presence import aggregate_by_cell
from mastlens.plans.recharges.composition import TOTAL_COLUMNS, to_recharge_facts
from mastlens.sources.tables import read_table
from mastlens.streaming.feeds import (
    FILES_PER_BATCH,
    StreamStore,
    list_event_dates,
    on_subscriber_days_of,
    read_input_stream,
)

SCHEMA = "trx_date date, site_id string, total_trx bigint, total_amount double"
KEYS = ("trx_date", "site_id")


def aggregate_daily_site_recharges(
    recharges: DataFrame, presence: DataFrame, cell_site_pairs: DataFrame
) -> DataFrame:
    """Aggregate recharges by transaction date and site, dropping those with no matching site."""
    cell_totals = aggregate_by_cell(
        to_recharge_facts(recharges), presence, ["trx_date"], TOTAL_COLUMNS
    )
    return (
        attribute_to_sites(cell_totals, cell_site_pairs)
        .groupBy(*KEYS)
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )


def follow_site_recharges(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each site's daily recharge totals, including late-arriving recharges.

    A stream-static join would scan the entire presence table for every micro-batch. Joining in ``foreachBatch``
    reads only the batch's load dates (``event_date``) and shuffles only its own subscribers.
    """
    store = StreamStore(spark, f"{output_dir}/site_daily_recharges")
    table = store.table(SCHEMA, KEYS)

    def merge_batch(recharges: DataFrame, label: str) -> None:
        days = list_event_dates(recharges)
        presence = read_table(spark, data_dir, "presence").filter(
            on_days("event_date", days)
        )
        presence = on_subscriber_days_of(presence, to_recharge_facts(recharges))
        increments = aggregate_daily_site_recharges(
            recharges, presence, read_pairs_for_days(spark, data_dir, days)
        )
        table.merge(increments, label, dict.fromkeys(TOTAL_COLUMNS, sum_skipping_nulls))

    store.catch_up(
        read_input_stream(spark, inbox_dir, "recharges", files_per_batch), merge_batch
    )
    return table.read()
