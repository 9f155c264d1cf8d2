"""Data profiling: null counts, histograms and correlations."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, get, lit, posexplode, xxhash64

from mastlens.operators.joins import join_group_stats
from mastlens.runtime import create_local_df


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and null count of every column, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = arrays_zip(
            lit(df.columns), lit([dtype for _, dtype in df.dtypes]), "filled"
        )
        column_stats = column_stats.cast(
            "array<struct<name: string, kind: string, filled: bigint>>"
        )
        non_null_counts = ", ".join(f"count(`{name}`)" for name in df.columns)
        counts_df = df.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts}) AS filled"
        )
        return counts_df.select(
            lit(table_name).alias("table_name"), "row_count", posexplode(column_stats)
        )

    return reduce(
        DataFrame.union, [profile_table(name, df) for name, df in tables.items()]
    ).selectExpr(
        "table_name",
        "col.name AS column_name",
        "pos + 1 AS column_no",
        "col.kind AS data_type",
        "row_count",
        "row_count - col.filled AS null_count",
        "col.filled AS filled_count",
    )


def format_null_report(tables: Mapping[str, DataFrame]) -> str:
    """Format the null profile as a log message with each table's row count and the columns that contain nulls."""
    profiles = profile_nulls(tables).collect()
    row_counts = {profile.table_name: profile.row_count for profile in profiles}
    null_counts = {name: {} for name in tables}
    for profile in profiles:
        if profile.null_count:
            null_counts[profile.table_name][profile.column_name] = profile.null_count
    return "; ".join(
        f"{name}: {row_counts[name]} rows, nulls {null_counts[name]}" for name in tables
    )


def compute_content_hash(df: DataFrame) -> str:
    """Return a checksum string of the DataFrame's contents, independent of row order and partitioning."""
    columns = [df[index] for index in range(len(df.columns))]
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(28, 0)"
    )
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count} rows, {int(hash_sum or 0) % 2**64:016x}"


def compute_histograms(values_df: DataFrame, num_bins: int) -> DataFrame:
    """Count a long-format table's non-null ``value`` per ``measure`` in equal-width bins, including empty bins."""
    values_df = values_df.filter("value IS NOT NULL")
    ranges_df = values_df.groupBy("measure").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_no = expr(
        f"if(high = low, 0, least(floor({num_bins} * (value - low) / (high - low)), {num_bins - 1}))"
    )
    counts = expr(
        f"array({', '.join(f'count_if(bin_no = {i})' for i in range(num_bins))}) AS counts"
    )
    binned_df = join_group_stats(values_df, ranges_df, ["measure"]).withColumn(
        "bin_no", bin_no
    )
    return (
        binned_df.groupBy("measure", "low", "high")
        .agg(counts)
        .selectExpr("*", "posexplode(counts) AS (bin_no, row_count)")
        .selectExpr(
            "measure",
            "bin_no",
            f"low + bin_no * (high - low) / {num_bins} AS lower_edge",
            f"low + (bin_no + 1) * (high - low) / {num_bins} AS upper_edge",
            "row_count",
        )
    )


_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of every ordered pair of columns, over the rows where both are non-null.

    ``pair_count`` is the number of those rows. The coefficient is null if either column is constant over them.
    Each task aggregates its partition into one set of moments per pair using matrix products, and Spark merges
    them (Chan, Golub and LeVeque, 1979). Thousands of separate ``corr`` aggregates would be far slower.
    """
    schema = "a int, b int, " + ", ".join(f"{name} double" for name in _MOMENTS)
    moments_df = df.selectExpr(*[f"double(`{name}`)" for name in columns]).mapInArrow(
        _pair_moments, schema
    )
    # Add a placeholder row per pair so that every pair appears in the result, even for empty input.
    all_pairs_df = create_local_df(
        df.sparkSession, np.ndindex(len(columns), len(columns)), "a int, b int"
    )
    moments_df = moments_df.filter("n > 0").unionByName(
        all_pairs_df, allowMissingColumns=True
    )

    pair_window = Window.partitionBy("a", "b")
    for side in "ab":
        overall_mean = F.sum(col("n") * col(f"mean_{side}")).over(pair_window) / F.sum(
            "n"
        ).over(pair_window)
        moments_df = moments_df.withColumn(
            f"shift_{side}", col(f"mean_{side}") - overall_mean
        )
    coefficient = """try_divide(
        sum(products + n * shift_a * shift_b),
        sqrt(greatest(sum(squares_a + n * shift_a * shift_a), 0))
            * sqrt(greatest(sum(squares_b + n * shift_b * shift_b), 0)))"""
    merged_df = moments_df.groupBy("a", "b").agg(
        expr("bigint(zeroifnull(sum(n))) AS pair_count"),
        expr(
            f"if(min(min_a) < max(max_a) AND min(min_b) < max(max_b), {coefficient}, NULL) AS correlation"
        ),
    )
    column_names = lit(list(columns))
    return merged_df.select(
        get(column_names, "a").alias("column_a"),
        get(column_names, "b").alias("column_b"),
        "pair_count",
        "correlation",
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into pairwise moments. Matrix entry [a, b] describes column a where b is also non-null."""
    origin = None
    count = sums = squares = products = 0.0
    minima = maxima = np.nan
    for batch in filter(len, batches):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        if origin is None:
            # Centre on the first batch's medians to avoid catastrophic cancellation in the sums of squares.
            origin = np.array(
                [
                    [np.median(column[mask]) if mask.any() else 0.0]
                    for column, mask in zip(values, not_null)
                ]
            )
        offsets = np.where(not_null, values - origin, 0.0)
        weights = not_null.astype(float)
        count = count + weights @ weights.T
        sums = sums + offsets @ weights.T
        squares = squares + offsets**2 @ weights.T
        products = products + offsets @ offsets.T
        minima = np.fmin(minima, _pairwise_extremes(np.fmin, values, not_null))
        maxima = np.fmax(maxima, _pairwise_extremes(np.fmax, values, not_null))
    if origin is None:
        return
    shift = sums / np.maximum(count, 1)
    mean = origin + shift
    squares = squares - sums * shift
    products = products - sums * shift.T
    a, b = np.indices(count.shape, dtype=np.int32)
    matrices = (
        a,
        b,
        count,
        mean,
        mean.T,
        squares,
        squares.T,
        products,
        minima,
        maxima,
        minima.T,
        maxima.T,
    )
    yield pa.record_batch(
        [matrix.ravel() for matrix in matrices], names=["a", "b", *_MOMENTS]
    )


def _pairwise_extremes(
    reducer: np.ufunc, values: np.ndarray, not_null: np.ndarray
) -> np.ndarray:
    """Return the minimum or maximum of each column a over the rows where column b is non-null."""
    is_complete = not_null.all(axis=0)
    complete_extremes = reducer.reduce(values[:, is_complete], axis=1, initial=np.nan)
    incomplete_extremes = [
        reducer.reduce(values[:, mask & ~is_complete], axis=1, initial=np.nan)
        for mask in not_null
    ]
    return reducer(complete_extremes, incomplete_extremes).T
