"""Top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc

# Means within this tolerance, relative to the larger, are tied: they differ only by summation order.
TIE_TOLERANCE = 1e-9


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last, the project's standard tie-breaker."""
    return [asc_nulls_last(column) for column in columns]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rn",
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def mode_per_group(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Keep each group's most frequent value combination, given their counts. Ties go to the smallest."""
    return first_per_group(
        counts_df, group_cols, [desc(count_col), *ascending_nulls_last(*value_cols)]
    )


def find_best_settings(
    df: DataFrame, group_cols: Sequence[str], setting_col: str, outcome_col: str
) -> DataFrame:
    """Find the values of ``setting_col`` with the highest mean ``outcome_col`` per group, keeping all ties.

    Returns ``group_cols``, ``setting_col``, ``mean_outcome`` and ``row_count``. Rows are aggregated first, so
    the window processes one row per distinct setting regardless of group size.
    """
    means_df = df.groupBy(*group_cols, setting_col).agg(
        avg(outcome_col).alias("mean_outcome"), count("*").alias("row_count")
    )
    means_df = means_df.withColumn(
        "_best", F.max("mean_outcome").over(Window.partitionBy(*group_cols))
    )
    return means_df.filter(
        f"_best - mean_outcome <= {TIE_TOLERANCE} * abs(_best)"
    ).drop("_best")
