"""Load the four large fact tables into the bucketed daily store, which is optimised for monthly jobs."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from mastlens.functions.periods import DateWindow
from mastlens.runtime import run_concurrently, resolve_output_dir
from mastlens.sources.daily import DailyTable
from mastlens.sources.schemas import FACT_ID_COLUMNS
from mastlens.sources.tables import read_source

log = logging.getLogger(__name__)

# Target presence rows per day and bucket in a new store. A join task reads one bucket across its whole date window.
ROWS_PER_FILE = 1_000_000
# Approximate maximum rows per task when counting distinct ids, which the task holds in memory.
ROWS_PER_COUNT = 500_000


def choose_bucket_count(presence: DataFrame) -> int:
    """Return a power of two, at least 2, that splits the largest day into files of at most ``ROWS_PER_FILE`` rows."""
    max_daily_rows = (
        presence.groupBy("event_date").count().agg(F.max("count")).first()[0] or 0
    )
    return max(2, 1 << (max_daily_rows // ROWS_PER_FILE).bit_length())


def load_facts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    window: DateWindow = DateWindow(),
    buckets: int | None = None,
) -> list[DailyTable]:
    """Load a date window of every fact table into the store, overwriting the days present in the source.

    ``buckets`` applies only to a new store, because tables that are joined need the same bucket count.
    """
    existing_tables = {
        name: table
        for name in FACT_ID_COLUMNS
        if (table := DailyTable.find(spark, store_dir, name))
    }
    buckets = next((table.buckets for table in existing_tables.values()), buckets)
    buckets = buckets or choose_bucket_count(
        read_source(spark, data_dir, "presence", window)
    )

    def load_table(name: str) -> DailyTable:
        source_df = read_source(spark, data_dir, name, window)
        if name not in existing_tables:
            return DailyTable.create(store_dir, name, buckets, source_df)
        existing_tables[name].load(source_df)
        return existing_tables[name]

    return run_concurrently(spark, load_table, FACT_ID_COLUMNS)


def reload_latest_day(
    table: DailyTable, data_dir: str, window: DateWindow = DateWindow()
) -> None:
    """Reload the latest stored day in the window to pick up late-arriving rows."""
    for day in table.days(window)[-1:]:
        table.load(read_source(table.spark, data_dir, table.name, DateWindow(day, day)))
        log.info("Reloaded %s of %s", day, table.name)


def compute_daily_counts(
    table: DailyTable, window: DateWindow = DateWindow()
) -> DataFrame:
    """Count the rows and distinct ids for each stored day.

    A bucket spans all days in the window, so its ids may not fit in one task's memory. The data is repartitioned
    instead, with a partition count that scales with the row count.
    """
    id_column, date_column = table.keys
    df = table.read(window, by_bucket=False).select(id_column, date_column)
    per_id = (
        df.repartition(1 + df.count() // ROWS_PER_COUNT, id_column, date_column)
        .groupBy(id_column, date_column)
        .count()
    )
    per_day = per_id.groupBy(date_column).agg(
        F.sum("count").alias("row_count"), count(id_column).alias("id_count")
    )
    return per_day.select(
        lit(table.name).alias("table_name"),
        col(date_column).alias("fact_date"),
        "row_count",
        "id_count",
    )


def daily_fact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store presence, top-ups, outlet sales and package purchases by day, and return daily row and id counts.

    Only the days from ``first_day`` to ``last_day`` are loaded (all by default). Each table's latest day is
    reloaded at the end to pick up rows that arrived during the run. Jobs whose ``data_dir`` is this job's
    ``output_dir`` read the stored tables from then on.
    """
    window = DateWindow(first_day, last_day)
    tables = load_facts(
        spark, data_dir, resolve_output_dir(spark, output_dir), window, buckets
    )

    def reload_and_count(table: DailyTable) -> DataFrame:
        reload_latest_day(table, data_dir, window)
        return compute_daily_counts(table, window)

    return reduce(
        lambda acc, df: acc.union(df), run_concurrently(spark, reload_and_count, tables)
    )
