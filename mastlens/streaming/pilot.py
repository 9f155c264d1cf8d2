"""Maintain the pilot's daily sales per site from the purchase and presence streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mastlens.functions.logic import sum_skipping_nulls, sum_columns
from mastlens.functions.text import cell_key
from mastlens.plans.network.cells import attribute_to_sites, read_pairs_for_days
from mastlens.plans.network.presence import (
    SUBSCRIBER_DAY_KEYS,
    attribute_to_cells,
    aggregate_by_day,
)
from mastlens.plans.pilot.takeup import (
    AMOUNT_COLUMNS,
    filter_pilot_sites,
    filter_pilot_subscribers,
)
from mastlens.runtime import checkpoint
from mastlens.streaming.feeds import (
    FILES_PER_BATCH,
    StreamStore,
    list_event_dates,
    on_subscriber_days_of,
    read_input_stream,
)

SCHEMA = "trx_date date, site_id string, trx bigint, rev double"
KEYS = ("trx_date", "site_id")


def union_events(purchases: DataFrame, presence: DataFrame) -> DataFrame:
    """Union both feeds: purchase events have ``trx`` and ``rev``, presence events have a cell key and ``sightings``."""
    purchase_events = purchases.selectExpr(
        "msisdn",
        "trx_date AS event_date",
        "zeroifnull(trx) AS trx",
        "zeroifnull(revenue) AS rev",
    )
    presence_events = presence.select(
        *SUBSCRIBER_DAY_KEYS, cell_key().alias("lacci"), lit(1).alias("sightings")
    )
    return purchase_events.unionByName(
        presence_events.filter("lacci IS NOT NULL"), allowMissingColumns=True
    )


def aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Aggregate events by subscriber, day and cell; purchases are grouped under a null cell key."""
    return events.groupBy(*SUBSCRIBER_DAY_KEYS, "lacci").agg(
        *sum_columns(*AMOUNT_COLUMNS, "sightings")
    )


def aggregate_new_matches(
    new_events: DataFrame, prior_events: DataFrame, cell_site_pairs: DataFrame
) -> DataFrame:
    """Aggregate, by day and site, the purchase-presence matches in which at least one side is in ``new_events``."""

    def attribute_purchases(purchases: DataFrame, presence: DataFrame) -> DataFrame:
        daily_purchases = aggregate_by_day(
            purchases.filter("lacci IS NULL"), [], AMOUNT_COLUMNS
        )
        return attribute_to_cells(
            daily_purchases,
            presence.filter("lacci IS NOT NULL").drop(*AMOUNT_COLUMNS),
            AMOUNT_COLUMNS,
        )

    attributed_df = attribute_to_sites(
        attribute_purchases(new_events, new_events.unionByName(prior_events)).union(
            attribute_purchases(prior_events, new_events)
        ),
        cell_site_pairs,
    )
    return (
        attributed_df.withColumnRenamed("event_date", "trx_date")
        .groupBy(*KEYS)
        .agg(*sum_columns(*AMOUNT_COLUMNS))
    )


def follow_pilot_takeup(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update pilot subscribers' daily purchase totals at pilot sites.

    Either side of a match may arrive first, with an arbitrary delay between them. A stream-stream join would
    need unbounded state, so both streams are aggregated into the ledger, and each micro-batch looks up only
    its own subscriber-day keys.
    """
    store = StreamStore(spark, f"{output_dir}/pilot_daily_takeup")
    table = store.table(SCHEMA, KEYS)

    def merge_batch(events: DataFrame, label: str) -> None:
        days = list_event_dates(events)
        summary = checkpoint(
            filter_pilot_subscribers(aggregate_daily_events(events), data_dir)
        )
        prior_events = on_subscriber_days_of(
            store.recall(summary.schema.toDDL(), label, days), summary
        )
        pilot_pairs = filter_pilot_sites(
            read_pairs_for_days(spark, data_dir, days), data_dir
        )
        store.record(summary, label, days)
        table.merge(
            aggregate_new_matches(summary, prior_events, pilot_pairs),
            label,
            dict.fromkeys(AMOUNT_COLUMNS, sum_skipping_nulls),
        )

    streams = [
        read_input_stream(spark, inbox_dir, name, files_per_batch)
        for name in ("package_purchases", "presence")
    ]
    store.catch_up(union_events(*streams), merge_batch)
    return table.read()
