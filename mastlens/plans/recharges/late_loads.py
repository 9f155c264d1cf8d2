"""Incremental recharge totals by transaction date, with support for late-arriving data."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from mastlens.functions.logic import sum_skipping_nulls, sum_columns
from mastlens.runtime import checkpoint, resolve_output_dir
from mastlens.sources.keyed import UpsertTable
from mastlens.sources.publishing import publish
from mastlens.sources.tables import Months, list_table_months, read_table

log = logging.getLogger(__name__)

MERGE_KEYS = ("trx_date", "ngrs_flag", "upstream_name")
SCHEMA = """
    trx_date date, ngrs_flag string, upstream_name string, row_count bigint, late_rows bigint,
    total_trx bigint, total_amount double, last_event_date date"""
SUM_COLUMNS = ("row_count", "late_rows", "total_trx", "total_amount")
MERGE_FUNCTIONS = dict.fromkeys(SUM_COLUMNS, sum_skipping_nulls) | {
    "last_event_date": greatest
}


class SourceRowsDeletedError(RuntimeError):
    """Raised when rows included in the stored totals have been deleted from the source."""


def open_daily_totals_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Open the daily totals table, whose load labels identify the months and revisions merged so far."""
    return UpsertTable(spark, f"{output_dir}/recharge_daily_totals", SCHEMA, MERGE_KEYS)


def aggregate_load(recharges: DataFrame) -> DataFrame:
    """Aggregate one load of recharges by transaction date and source."""
    return recharges.groupBy(*MERGE_KEYS).agg(
        F.count("*").alias("row_count"),
        expr("count_if(event_date > trx_date)").alias("late_rows"),
        F.sum("trx_rech").alias("total_trx"),
        F.sum("rech").alias("total_amount"),
        F.max("event_date").alias("last_event_date"),
    )


def _compute_delta(current_totals: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Subtract a month's previously loaded totals from its current totals, returning only the changed keys."""
    signed_totals = current_totals.unionByName(
        previous_totals.withColumns({name: -col(name) for name in SUM_COLUMNS})
    )
    delta = signed_totals.groupBy(*MERGE_KEYS).agg(
        *sum_columns(*SUM_COLUMNS), F.max("last_event_date").alias("last_event_date")
    )
    return delta.filter(" OR ".join(f"round({name}, 2) != 0" for name in SUM_COLUMNS))


def _merge_month(table: UpsertTable, totals: DataFrame, month: str) -> bool:
    """Upsert a month's delta, saving a snapshot of its totals as the baseline for the next load."""

    def format_load_label(revision: int) -> str:
        return f"{month}.{revision}" if revision else month

    revision = next(
        number for number in count() if not table.has_loaded(format_load_label(number))
    )
    delta = totals = checkpoint(totals)
    if revision:
        previous_totals = table.spark.read.schema(SCHEMA).parquet(
            f"{table.path}_loads/{format_load_label(revision - 1)}"
        )
        delta = checkpoint(_compute_delta(totals, previous_totals))
        (min_row_count_delta,) = delta.agg(F.min("row_count")).first()
        if min_row_count_delta is None:
            return False
        if min_row_count_delta < 0:
            raise SourceRowsDeletedError(
                f"Top-ups of {month} were loaded and are now missing; rebuild {table.path}."
            )
    publish(
        table.spark,
        f"{table.path}_loads/{format_load_label(revision)}",
        totals.write.parquet,
    )
    return table.merge(delta, format_load_label(revision), MERGE_FUNCTIONS)


def recharge_late_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge monthly recharge loads, including late-arriving rows, into the totals by transaction date.

    The job is idempotent and resumable. Reloading a month merges only the delta since its last load,
    so incomplete months are safe to load. The job fails if previously loaded rows have been deleted.
    """
    table = open_daily_totals_table(spark, resolve_output_dir(spark, output_dir))
    for month in list_table_months(spark, data_dir, "recharges", months):
        merged = _merge_month(
            table,
            aggregate_load(read_table(spark, data_dir, "recharges", [month])),
            month,
        )
        log.info("Top-ups of %s: %s", month, "merged" if merged else "unchanged")
    return table.read()
