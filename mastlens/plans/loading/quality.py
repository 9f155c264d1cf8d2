"""Data quality checks for the four file-based tables, which have no upstream key or range constraints."""

from pyspark.sql import DataFrame, SparkSession

from mastlens.operators.duplicates import find_duplicate_keys
from mastlens.operators.profiling import compute_histograms, profile_nulls
from mastlens.operators.reshape import to_long
from mastlens.sources.tables import read_table

FILE_INPUTS = ("sites", "outlets", "minimarts", "subscriber_panel")
SKEWED_SITE_METRICS = ["pop", "revenue_total", "demand_forecast", "site_index"]


def input_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, row count and null count of every column in the four file inputs."""
    return profile_nulls(
        {name: read_table(spark, data_dir, name) for name in FILE_INPUTS}
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate subscriber and outlet ids, distinguishing exact duplicates from conflicting records."""

    def report_duplicates(table_name: str, key: str) -> DataFrame:
        return find_duplicate_keys(
            read_table(spark, data_dir, table_name).drop("row_no"), key
        ).selectExpr(
            f"'{table_name}' AS table_name",
            f"string({key}) AS id_value",
            "row_count",
            "row_count - 1 AS later_rows",
            "variants",
            "variants > 1 AS conflicting",
        )

    return report_duplicates("subscriber_panel", "subscriber_id").union(
        report_duplicates("outlets", "outlet_id")
    )


def measure_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms of the site and subscriber measures suspected of having outliers."""
    sites = to_long(read_table(spark, data_dir, "sites").fillna(0), SKEWED_SITE_METRICS)
    tenure = to_long(read_table(spark, data_dir, "subscriber_panel"), ["los"])
    return compute_histograms(sites.union(tenure), bins)
