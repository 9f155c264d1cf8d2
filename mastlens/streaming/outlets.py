"""Track monthly outlet activity from the outlet sales stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, coalesce, concat, expr, get

from mastlens.functions.logic import sum_skipping_nulls, sum_columns
from mastlens.operators.joins import materialize_lookup
from mastlens.plans.outlets.activity import (
    ACTIVE_SALES_THRESHOLD,
    IS_VOUCHER,
    MEASURES,
    add_sale_measures,
    apply_voucher_weights,
)
from mastlens.plans.outlets.resellers import read_reseller_tokens
from mastlens.streaming.feeds import FILES_PER_BATCH, StreamStore, read_input_stream

SCHEMA = "periode string, outlet_id string, total_trx bigint, total_rev double, first_sales array<date>"
KEYS = ("periode", "outlet_id")


def _earliest_sale_dates(sale_dates: Column) -> Column:
    return F.slice(array_sort(sale_dates), 1, ACTIVE_SALES_THRESHOLD)


MERGE_FUNCTIONS = {
    "total_trx": sum_skipping_nulls,
    "total_rev": sum_skipping_nulls,
    "first_sales": lambda stored, new: coalesce(
        _earliest_sale_dates(concat(stored, new)), new
    ),
}


def aggregate_outlet_activity(sales: DataFrame, tokens: DataFrame) -> DataFrame:
    """Aggregate sales by outlet and month, keeping the earliest sale dates up to the threshold in ``first_sales``.

    The aggregates can be merged across batches, so a late-arriving sale can move the activation date earlier. Sales
    are pre-aggregated before the token join, so a hot token does not cause row fan-out.
    """
    group_columns = [*KEYS, "event_date", "sale_kind", "no_rs"]
    measures_df = add_sale_measures(sales).select(*group_columns, *MEASURES)
    vouchers = apply_voucher_weights(
        measures_df.groupBy(*group_columns).agg(*sum_columns(*MEASURES)), tokens
    )
    daily_totals = (
        measures_df.filter(f"NOT {IS_VOUCHER}")
        .union(vouchers)
        .groupBy(*KEYS, "event_date")
        .agg(*sum_columns(*MEASURES))
    )
    sale_dates = expr(
        f"flatten(collect_list(array_repeat(event_date, int(least(trx, {ACTIVE_SALES_THRESHOLD})))))"
    )
    return daily_totals.groupBy(*KEYS).agg(
        F.sum("trx").alias("total_trx"),
        F.sum("rev").alias("total_rev"),
        _earliest_sale_dates(sale_dates).alias("first_sales"),
    )


def follow_outlet_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each outlet's monthly sales totals and the date it became active."""
    store = StreamStore(spark, f"{output_dir}/outlet_activity")
    table = store.table(SCHEMA, KEYS)
    tokens = materialize_lookup(read_reseller_tokens(spark, data_dir))

    def merge_batch(sales: DataFrame, label: str) -> None:
        table.merge(aggregate_outlet_activity(sales, tokens), label, MERGE_FUNCTIONS)

    store.catch_up(
        read_input_stream(spark, inbox_dir, "outlet_sales", files_per_batch),
        merge_batch,
    )
    return (
        table.read()
        .withColumn("active_since", get("first_sales", ACTIVE_SALES_THRESHOLD - 1))
        .drop("first_sales")
    )
