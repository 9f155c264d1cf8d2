"""Pivot and unpivot between wide format (one column per measure) and long format (one row per measure)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from mastlens.operators.joins import materialize_lookup, skew_join
from mastlens.runtime import create_local_df


def to_long(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``id_cols``, ``measure`` (the column name) and a double ``value``."""
    doubles_df = df.selectExpr(
        *id_cols, *[f"double(`{name}`) AS `{name}`" for name in measures]
    )
    return doubles_df.unpivot(list(id_cols), list(measures), "measure", "value")


def pad_missing_measures(long_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Append one null-valued row per measure, so every measure has a group even if the input is empty."""
    measures_df = create_local_df(
        long_df.sparkSession, [(name,) for name in measures], "measure string"
    )
    return long_df.unionByName(measures_df, allowMissingColumns=True)


def to_vectors(
    df: DataFrame, key_col: str, pivot_col: str, value_col: str
) -> tuple[list[str], DataFrame]:
    """Return the sorted pivot values, and a dense ``vector`` per key of summed ``value_col``, 0 where missing."""
    pivot_values = sorted(df.select(pivot_col).distinct().toArrow()[0].to_pylist())
    positions_df = create_local_df(
        df.sparkSession, enumerate(pivot_values), f"position int, {pivot_col} string"
    )
    sums_df = skew_join(df, materialize_lookup(positions_df), [pivot_col]).groupBy(
        key_col, "position"
    )
    sums_df = sums_df.agg(zeroifnull(F.sum(value_col)).alias("amount"))
    entries_df = sums_df.groupBy(key_col).agg(
        expr("array_sort(collect_list((position, amount))) AS entries")
    )
    gap_zeros = "array_repeat(0, entry.position - coalesce(get(entries, i - 1).position, -1) - 1)"
    padded_entries = (
        f"flatten(transform(entries, (entry, i) -> {gap_zeros} || array(entry.amount)))"
    )
    trailing_zeros = (
        f"array_repeat(0, {len(pivot_values) - 1} - element_at(entries, -1).position)"
    )
    return pivot_values, entries_df.selectExpr(
        key_col, f"{padded_entries} || {trailing_zeros} AS vector"
    )


def to_wide(df: DataFrame, key_col: str, pivot_col: str, value_col: str) -> DataFrame:
    """Pivot to one row per key and one column per pivot value, summing ``value_col`` and filling gaps with 0.

    Pivoted columns are sorted by name. Spark column names are case-insensitive, so underscores are appended
    to any name that would collide with an earlier one.
    """
    pivot_values, vectors_df = to_vectors(df, key_col, pivot_col, value_col)
    wide_df = vectors_df.selectExpr(
        key_col,
        *[
            f"vector[{position}] AS _{position}"
            for position in range(len(pivot_values))
        ],
    )
    return wide_df.toDF(*_disambiguate_names([key_col, *pivot_values]))


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    seen = {}
    for name in names:
        while name.casefold() in seen:
            name += "_"
        seen[name.casefold()] = name
    return list(seen.values())
