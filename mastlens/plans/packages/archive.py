"""Archive purchases as one catalog table per month, for analysts who query a month at a time."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, mask

from mastlens.runtime import run_concurrently, resolve_output_dir, create_local_df
from mastlens.sources.catalog import Namespace
from mastlens.sources.tables import list_table_months, read_table

log = logging.getLogger(__name__)

TABLE_PREFIX = "purchases_"
PREVIEW_ROWS = 50


def list_purchase_tables(namespace: Namespace) -> DataFrame:
    """List the namespace's purchase tables with their row counts and date ranges."""
    summary_df = create_local_df(
        namespace.spark,
        [],
        "table_name string, row_count bigint, first_day date, last_day date",
    )
    for name in namespace.table_names(f"{TABLE_PREFIX}*"):
        table_stats = namespace.table(name).agg(
            count("*"), F.min("trx_date"), F.max("trx_date")
        )
        summary_df = summary_df.union(table_stats.select(lit(name), "*"))
    return summary_df


def monthly_table_upkeep(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create a catalog table per month of purchases, drop the oldest and list the remaining tables.

    Each run creates its own namespace and logs its name, so it can only drop a table that it has
    just created.
    """
    namespace = Namespace.create(
        spark,
        f"purchase_archive_{uuid.uuid4().hex}",
        resolve_output_dir(spark, output_dir),
    )

    def archive_month(month: str) -> str:
        name = f"{TABLE_PREFIX}{month}"
        namespace.create_table(
            name, read_table(spark, data_dir, "package_purchases", [month])
        )
        return name

    created_tables = run_concurrently(
        spark, archive_month, list_table_months(spark, data_dir, "package_purchases")
    )
    log.info("Created %s in %s", created_tables, namespace.name)
    if created_tables:
        namespace.drop_table(created_tables.pop(0))
    if created_tables:
        preview = (
            namespace.table(created_tables[-1])
            .withColumn("msisdn", mask("msisdn"))
            .take(PREVIEW_ROWS)
        )
        log.info(
            "First rows of %s:\n%s", created_tables[-1], "\n".join(map(str, preview))
        )
    return list_purchase_tables(namespace)
