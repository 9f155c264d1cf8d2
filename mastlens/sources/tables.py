"""Readers for the input tables, stored as ``<data_dir>/<table>.parquet``: a file or a (date-partitioned) directory.

If a fact table also exists as a ``DailyTable`` in ``<data_dir>``, jobs read that instead.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from mastlens.functions.periods import DateWindow, yearmonth
from mastlens.sources.daily import DailyTable
from mastlens.sources.schemas import DATE_COLUMNS, SCHEMAS

Months = Sequence[str] | None


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, so missing values have one representation and never compare greatest."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in double_columns}
    )


def read_source(
    spark: SparkSession, data_dir: str, name: str, window: DateWindow = DateWindow()
) -> DataFrame:
    """Read a raw input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        df
        if window == DateWindow()
        else df.filter(window.condition(DATE_COLUMNS[name]))
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    months: Months = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, optionally filtered by month or date range."""
    window = DateWindow(first_day, last_day, months)
    daily_table = DailyTable.find(spark, data_dir, name)
    return replace_nan_with_null(
        daily_table.read(window)
        if daily_table
        else read_source(spark, data_dir, name, window)
    )


def list_table_months(
    spark: SparkSession, data_dir: str, name: str, months: Months = None
) -> list[str]:
    """Return the sorted months in which a dated table has rows, optionally restricted to ``months``."""
    date_column = DATE_COLUMNS[name]
    months_df = (
        read_table(spark, data_dir, name, months)
        .select(yearmonth(date_column))
        .distinct()
    )
    return sorted(month for (month,) in months_df.collect())


def read_control_list(
    spark: SparkSession, data_dir: str, list_name: str, column: str
) -> DataFrame:
    """Read the distinct values of a manually maintained control list as ``column``."""
    entries = read_table(spark, data_dir, "control_lists").filter(
        col("list_name") == list_name
    )
    return entries.select(col("list_value").alias(column)).distinct()
