"""Exact and approximate quantiles, and the statistics built on them.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here a quantile sketch first
finds a narrow range that must contain each quantile. Values outside the ranges are then only counted, and the
few inside are ranked exactly. The input is read twice, so checkpoint it if it is expensive to compute.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    size,
    stddev_samp,
)

from mastlens.functions.logic import first_match, matching_condition_names
from mastlens.operators.joins import (
    join_group_stats,
    null_safe_join,
    materialize_and_collect_lookup,
)
from mastlens.operators.reshape import to_long, pad_missing_measures
from mastlens.operators.running import add_running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Maps each measure to its three quartiles, which are ``None`` if it has no values.
Quartiles = Mapping[str, Sequence[float | None]]
# Tukey's rule: an outlier fence lies this many interquantile ranges beyond the quantile.
IQR_MULTIPLIER = 1.5

# The sketch's relative rank error is at most 1 / accuracy. With at least _SMALL_INPUT_THRESHOLD values, the
# margin covers that error and the two ranks on either side of an interpolated position.
_SKETCH_ACCURACY = 1_000
_RANK_ERROR_MARGIN = 4 / _SKETCH_ACCURACY
_SMALL_INPUT_THRESHOLD = 2 * _SKETCH_ACCURACY


def describe(
    rows: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute summary statistics for each measure per group, ignoring nulls.

    Returns ``group_cols``, ``measure``, ``value_count``, ``mean``, ``std`` (sample), ``min_value``, one column
    per entry of ``quantiles`` and ``max_value``. Quantiles are exact, interpolated at position p * (n - 1).
    """
    keys = [*group_cols, "measure"]
    long_df = (
        to_long(rows, measures, group_cols)
        if group_cols
        else pad_missing_measures(to_long(rows, measures), measures)
    )
    bound_probs = [
        min(max(p + sign * _RANK_ERROR_MARGIN, 0.0), 1.0)
        for p in quantiles.values()
        for sign in (-1, 1)
    ]
    summary_df = long_df.groupBy(*keys).agg(
        count("value").alias("value_count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        percentile_approx("value", bound_probs, _SKETCH_ACCURACY).alias("_edges"),
    )
    summary_df, summary_table = materialize_and_collect_lookup(
        summary_df.withColumn("_series", monotonically_increasing_id())
    )
    max_value_count = (
        math.inf
        if summary_table is None
        else max(summary_table["value_count"].to_pylist(), default=0)
    )
    quantiles_df = _rank_within_ranges(
        null_safe_join(long_df, summary_df, keys), quantiles, max_value_count
    )
    return quantiles_df.join(summary_df, "_series").select(
        *keys, "value_count", "mean", "std", "min_value", *quantiles, "max_value"
    )


def _rank_within_ranges(
    values: DataFrame, quantiles: Mapping[str, float], max_value_count: float
) -> DataFrame:
    """Compute exact quantiles per ``_series``, given the bounds of their ranges in each row's ``_edges``."""
    # Rounding a value down to the nearest range preserves the order and leaves values inside a range unchanged.
    clamp_exprs = [
        f"if(value >= _edges[{2 * i}], least(value, _edges[{2 * i + 1}]), NULL)"
        for i in range(len(quantiles))
    ]
    level_expr = f"if(value IS NULL OR value_count < {_SMALL_INPUT_THRESHOLD}, value, greatest(min_value, {', '.join(clamp_exprs)}))"
    counts_df = (
        values.selectExpr("_series", "value", f"{level_expr} AS level")
        .groupBy("_series", "level", expr("level < value AS lowered"))
        .agg(count("value").alias("copies"))
    )
    max_levels = (
        _SMALL_INPUT_THRESHOLD
        + 3 * _RANK_ERROR_MARGIN * len(quantiles) * max_value_count
    )
    ranked_df = add_running_totals(
        counts_df,
        ["level", "lowered"],
        ["copies"],
        ["_series"],
        longest_series=max_levels,
    )
    return ranked_df.groupBy("_series").agg(
        *[_interpolate_quantile(p).alias(name) for name, p in quantiles.items()]
    )


def _interpolate_quantile(probability: float) -> Column:
    """Interpolate a quantile from cumulative level counts. The position is a decimal, so 0.9 * 10 is exactly 9."""
    position = f"{probability:.9f}BD * (total_copies - 1)"
    exact_level = "if(lowered, raise_error('A quantile lies outside the range of its sketch.'), level)"
    lower, upper = (
        f"max(if({round_fn}({position}) BETWEEN running_copies - copies AND running_copies - 1, {exact_level}, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * double(max({position} % 1))")


def exact_quantiles(
    rows: DataFrame, measures: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Collect each measure's exact quantiles over all rows; they are ``None`` if it has no values."""
    named_probs = {f"q{i}": probability for i, probability in enumerate(probabilities)}
    summary_rows = describe(rows, measures, quantiles=named_probs).collect()
    return {row["measure"]: [row[name] for name in named_probs] for row in summary_rows}


def approximate_quantiles(
    rows: DataFrame,
    measures: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in one pass, with a relative rank error of at most ``rank_error``."""
    accuracy = round(1 / rank_error)
    estimates_df = (
        pad_missing_measures(to_long(rows, measures), measures)
        .groupBy("measure")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", list(probabilities), accuracy).alias(
                "estimates"
            ),
        )
    )
    exploded_df = estimates_df.select(
        "*", posexplode(lit(list(probabilities))).alias("position", "probability")
    )
    return exploded_df.selectExpr(
        "measure", "probability", "value_count", "estimates[position] AS approx_value"
    )


def _is_outside_fence(value: str, low: str, high: str) -> Column:
    """Return whether a value lies strictly outside the Tukey fences of the quantiles ``low`` and ``high``."""
    # The epsilon prevents floating-point error from flagging a value that is exactly on the fence.
    margin = f"({high} - {low}) * ({IQR_MULTIPLIER} + 1e-12)"
    return expr(f"{value} < {low} - {margin} OR {value} > {high} + {margin}")


def flag_outliers(
    rows: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
    low: float = 0.25,
    high: float = 0.75,
) -> DataFrame:
    """Add ``outside_columns``, the measures outside their group's Tukey fences. Nulls are never outliers."""
    quantiles_df = describe(rows, measures, group_cols, {"low": low, "high": high})
    group_stats_df = quantiles_df.groupBy(*group_cols).agg(
        expr("map_from_entries(collect_list((measure, (low, high))))").alias(
            "_quantiles"
        )
    )
    joined_df = join_group_stats(rows, group_stats_df, group_cols)
    conditions = {
        name: _is_outside_fence(
            name, f"_quantiles.{name}.low", f"_quantiles.{name}.high"
        )
        for name in measures
    }
    return joined_df.select(
        *rows.columns, matching_condition_names(conditions).alias("outside_columns")
    )


def exact_quartiles(rows: DataFrame, measures: Sequence[str]) -> Quartiles:
    """Compute each measure's quartiles over all rows, for reuse across outlier filters and quartile bands."""
    return exact_quantiles(
        rows, list(dict.fromkeys(measures)), list(QUARTILES.values())
    )


def within_fences(quartiles: Quartiles, measures: Sequence[str]) -> Column:
    """Return whether every measure is within the Tukey fences of its quartiles. Nulls are never outliers."""

    def is_outlier(measure: str) -> Column:
        low, _, high = (
            "double(NULL)" if value is None else f"double('{value}')"
            for value in quartiles[measure]
        )
        return _is_outside_fence(measure, low, high)

    return (
        size(
            matching_condition_names(
                {measure: is_outlier(measure) for measure in measures}
            )
        )
        == 0
    )


def quartile_bands(quartiles: Quartiles) -> dict[str, Column]:
    """Return an expression per measure that buckets it into quartiles 1 to 4. Nulls go to quartile 4."""
    return {
        measure: first_match(
            [
                (col(measure) <= bound, band)
                for band, bound in enumerate(upper_bounds, 1)
            ],
            4,
        )
        for measure, upper_bounds in quartiles.items()
    }


def compute_box_plot_stats(
    rows: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics per group and measure: quartiles, whiskers and outlier count."""
    keys = [*group_cols, "measure"]
    quartiles_df = describe(rows, measures, group_cols).select(
        *keys, col("value_count").alias("row_count"), *QUARTILES
    )
    long_df = join_group_stats(to_long(rows, measures, group_cols), quartiles_df, keys)
    long_df = long_df.withColumn("outlier", _is_outside_fence("value", "q25", "q75"))
    return long_df.groupBy(*quartiles_df.columns).agg(
        expr("min(value) FILTER (WHERE NOT outlier)").alias("whisker_low"),
        expr("max(value) FILTER (WHERE NOT outlier)").alias("whisker_high"),
        count_if("outlier").alias("outlier_count"),
    )
