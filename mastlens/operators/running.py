"""Scalable running totals and row numbers that avoid moving a large series into a single partition."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, spark_partition_id

from mastlens.functions.logic import sum_columns
from mastlens.runtime import checkpoint

# A series known to have at most this many rows is cheaper to sort in one window than to range-partition.
SHORT_SERIES_ROWS = 500_000


def add_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    longest_series: float = math.inf,
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<col>`` and the series total ``total_<col>`` per value column.

    ``group_cols`` identify a series. Group and value columns must be non-null, and ``order_by`` should have no ties.
    The rows are range-partitioned into slices of similar size. Each slice is summed by its own task and offset
    by the total of the preceding slices. Pass ``longest_series`` if an upper bound on rows per series is known.
    """
    if group_cols and longest_series <= SHORT_SERIES_ROWS:
        return rows.withColumns(
            _window_sums(value_cols, group_cols, order_by, "running")
            | _window_sums(value_cols, group_cols, None, "total")
        )

    # Range boundaries come from a sample, so checkpoint to make both branches see the same partitioning.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sums_df = partitioned_df.join(
        _slice_offsets(partitioned_df, value_cols, group_cols), [*group_cols, "_slice"]
    )
    sums_df = sums_df.withColumns(
        _window_sums(value_cols, [*group_cols, "_slice"], order_by, "_within")
    )
    return sums_df.select(
        *rows.columns,
        *[
            expr(f"zeroifnull(_before_{name}) + _within_{name} AS running_{name}")
            for name in value_cols
        ],
        *[f"total_{name}" for name in value_cols],
    )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the column ``name`` with consecutive global row numbers, starting at 1 and following ``order_by``."""
    numbered_df = add_running_totals(
        rows.withColumn("_one", lit(1)), order_by, ["_one"]
    )
    return numbered_df.select(*rows.columns, col("running__one").alias(name))


def _slice_offsets(
    partitioned_df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute, per series and slice, the sum of the preceding slices and the series total."""
    slice_sums_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *sum_columns(*value_cols)
    )
    if group_cols:
        preceding_sums = _window_sums(
            value_cols, group_cols, ["_slice"], "_before", last_row=-1
        )
        return slice_sums_df.withColumns(
            preceding_sums | _window_sums(value_cols, group_cols, None, "total")
        ).drop(*value_cols)
    # A single series has only one row per shuffle partition here, so it is safe to collect.
    slice_sums_table = slice_sums_df.toArrow().sort_by("_slice")
    offsets = {"_slice": slice_sums_table["_slice"]}
    for name in value_cols:
        sums = slice_sums_table[name].to_numpy()
        offsets |= {
            f"_before_{name}": sums.cumsum() - sums,
            f"total_{name}": np.full_like(sums, sums.sum()),
        }
    return broadcast(partitioned_df.sparkSession.createDataFrame(pa.table(offsets)))


def _window_sums(
    value_cols: Sequence[str],
    group_cols: Sequence[str],
    order_by: Sequence[Column | str] | None,
    prefix: str,
    last_row: int = Window.currentRow,
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols)
    if order_by is not None:
        window = window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, last_row
        )
    return {
        f"{prefix}_{value_col}": F.sum(value_col).over(window)
        for value_col in value_cols
    }
