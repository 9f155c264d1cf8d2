"""Streaming distinct subscriber counts per site and day, computed from presence events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from mastlens.functions.logic import sum_skipping_nulls
from mastlens.functions.periods import on_days
from mastlens.plans.network.cells import (
    attribute_to_sites,
    read_pairs_for_days,
    with_cell_month,
)
from mastlens.streaming.feeds import (
    FILES_PER_BATCH,
    StreamStore,
    list_event_dates,
    on_subscriber_days_of,
    read_input_stream,
)

SCHEMA = """
    event_date date, site_id string,
    subscribers bigint, prepaid_subscribers bigint, postpaid_subscribers bigint"""
KEYS = ("event_date", "site_id")
# Maps each count column to the SQL predicate that selects its events.
COUNT_CONDITIONS = {
    "subscribers": "true",
    "prepaid_subscribers": "feed = 'prepaid'",
    "postpaid_subscribers": "feed = 'postpaid'",
}


def map_presence_to_sites(
    presence_df: DataFrame, cell_sites_df: DataFrame
) -> DataFrame:
    """Join presence events with a non-null MSISDN to their cell's sites; unmatched events get a null site.

    Duplicates are kept. The downstream count ignores them, which is cheaper than an extra shuffle to deduplicate.
    """
    joined_df = attribute_to_sites(
        with_cell_month(presence_df.filter("msisdn IS NOT NULL")), cell_sites_df, "left"
    )
    return joined_df.select(*KEYS, "msisdn", "feed")


def count_new_subscribers(events_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count distinct subscribers not already in ``history_df`` for each day and site, overall and per feed."""
    combined_df = events_df.withColumn("is_new", lit(True)).unionByName(
        history_df.withColumn("is_new", lit(False))
    )
    is_new_exprs = [
        expr(f"bool_and(is_new) FILTER (WHERE {condition}) AS {name}")
        for name, condition in COUNT_CONDITIONS.items()
    ]
    new_subscribers_df = (
        combined_df.groupBy(*KEYS, "msisdn")
        .agg(*is_new_exprs)
        .filter(" OR ".join(COUNT_CONDITIONS))
    )
    return new_subscribers_df.groupBy(*KEYS).agg(
        *[count_if(name).alias(name) for name in COUNT_CONDITIONS]
    )


def follow_site_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally maintain exact distinct subscriber counts per site and day, overall and per feed.

    Distinct counts are not additive, so each micro-batch adds only subscribers missing from the stored history.
    """
    store = StreamStore(spark, f"{output_dir}/site_daily_subscribers")
    table = store.table(SCHEMA, KEYS)

    def process_batch(presence_df: DataFrame, batch_label: str) -> None:
        event_dates = list_event_dates(presence_df)
        events_df = store.record(
            map_presence_to_sites(
                presence_df, read_pairs_for_days(spark, data_dir, event_dates)
            ),
            batch_label,
            event_dates,
        )
        history_df = on_subscriber_days_of(
            store.recall(events_df.schema.toDDL(), batch_label, event_dates), events_df
        )
        new_counts_df = count_new_subscribers(events_df, history_df)
        table.merge(
            new_counts_df,
            batch_label,
            dict.fromkeys(COUNT_CONDITIONS, sum_skipping_nulls),
            on_days("event_date", event_dates),
        )

    store.catch_up(
        read_input_stream(spark, inbox_dir, "presence", files_per_batch), process_batch
    )
    return table.read()
