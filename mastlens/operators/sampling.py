"""Exact-size random sampling. The same seed and rows give the same sample regardless of partitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, shiftright, zeroifnull

from mastlens.functions.draws import (
    DEFAULT_SEED,
    random_fraction,
    random_int,
    seeded_hash,
)
from mastlens.operators.neighbours import find_nearest_neighbours
from mastlens.operators.running import add_row_numbers, add_running_totals
from mastlens.runtime import checkpoint

# The cutoff for the random key is found 12 bits at a time, most significant bits first.
_RANDOM_KEY_SHIFTS = (52, 40, 28, 16, 4, 0)


def sample_condition(
    df: DataFrame,
    key_col: str,
    size_fn: Callable[[int], int],
    salt: str,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a predicate that selects exactly ``size_fn(n)`` of the n rows, sampled without replacement.

    Each row's unique ``key_col`` is hashed to a random key, and the lowest keys are selected. The cutoff is
    found by radix selection on histograms of at most 4096 buckets, so no input row is sorted or shuffled.
    """
    random_key = seeded_hash(seed, salt, key_col)
    candidates_df, remaining = df, None
    for shift in _RANDOM_KEY_SHIFTS:
        prefix = shiftright(random_key, shift)
        histogram = (
            candidates_df.groupBy(prefix.alias("prefix"))
            .count()
            .toArrow()
            .sort_by("prefix")
        )
        counts = histogram["count"].to_numpy()
        if remaining is None:
            remaining = min(size_fn(int(counts.sum())), int(counts.sum()))
        if remaining <= 0:
            return lit(False)
        bucket = int(counts.cumsum().searchsorted(remaining))
        cutoff_prefix = histogram["prefix"][bucket].as_py()
        remaining -= int(counts[:bucket].sum())
        if remaining == counts[bucket]:
            break
        candidates_df = df.filter(prefix == cutoff_prefix)
    return prefix <= cutoff_prefix


def count_classes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Count the rows labelled 0 and those labelled 1."""
    return tuple(
        df.selectExpr(
            f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
        ).first()
    )


def undersample_condition(
    df: DataFrame, key_col: str, label_col: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects all positive rows and equally many negative rows, if there are enough."""
    _, num_positives = count_classes(df, label_col)
    is_negative = col(label_col) == 0
    is_sampled = sample_condition(
        df.filter(is_negative), key_col, lambda _: num_positives, "undersample", seed
    )
    return (col(label_col) == 1) | (is_negative & is_sampled)


def oversample(
    df: DataFrame, key_cols: Sequence[str], label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``copies``: each row's count after oversampling the minority class to the size of the majority class.

    The minority class is sampled with replacement, so some of its rows get 0; all other rows get 1. Draws are
    counted per row instead of duplicating rows, and a model uses the counts as sample weights.
    """
    class_counts = count_classes(df, label_col)
    num_minority, num_majority = sorted(class_counts)
    if num_minority in (0, num_majority):
        return df.withColumn("copies", lit(1).cast("bigint"))
    is_minority = col(label_col).eqNullSafe(class_counts.index(num_minority))
    draws_df = (
        df.sparkSession.range(num_majority)
        .groupBy(random_int(num_minority, seed, "oversample", "id").alias("_slot"))
        .count()
    )
    minority_df = add_row_numbers(df.filter(is_minority), key_cols, "_slot").join(
        draws_df, "_slot", "left"
    )
    minority_df = minority_df.select(*df.columns, zeroifnull("count").alias("copies"))
    return minority_df.unionByName(df.filter(~is_minority).withColumn("copies", lit(1)))


def assign_stratified_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    weight_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``fold``, 0 or 1, so that each fold has half of every label's total integer ``weight_col``.

    A row's copies stay in one fold to prevent leakage between training and test data. Only the one row
    per label that straddles the midpoint is split across folds.
    """
    cumulative_df = add_running_totals(
        df,
        [seeded_hash(seed, "halves", *key_cols), *key_cols],
        [weight_col],
        [label_col],
    )
    second_fold_weight = f"least(greatest(running_{weight_col} - total_{weight_col} DIV 2, 0), {weight_col})"
    other_cols = [name for name in df.columns if name != weight_col]
    folds_expr = f"posexplode(array({weight_col} - {second_fold_weight}, {second_fold_weight})) AS (fold, {weight_col})"
    return cumulative_df.selectExpr(*other_cols, folds_expr).filter(col(weight_col) > 0)


def smote(
    df: DataFrame,
    key_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    num_neighbours: int = 5,
    recall: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the synthetic minority rows needed to balance the classes (Chawla et al., 2002).

    Each is interpolated, by a random fraction ``gap``, between a random minority row and one of its
    ``num_neighbours`` nearest neighbours in that class. ``recall`` is passed on to the neighbour search.
    """
    class_counts = count_classes(df, label_col)
    num_minority, num_majority = sorted(class_counts)
    minority_df = df.filter(col(label_col) == class_counts.index(num_minority)).select(
        key_col, array(*feature_cols).alias("vector")
    )
    minority_df = checkpoint(add_row_numbers(minority_df, [key_col], "slot"))
    neighbours_df = find_nearest_neighbours(
        minority_df, key_col, "vector", num_neighbours, recall
    )

    draws_df = df.sparkSession.range(
        1, num_majority - num_minority + 1 if num_minority > 1 else 1
    ).select(
        col("id").alias("sample_no"),
        random_int(max(num_minority, 1), seed, "smote base", "id").alias("slot"),
        random_int(
            max(min(num_neighbours, num_minority - 1), 1), seed, "smote neighbour", "id"
        ).alias("rn"),
        random_fraction(seed, "smote gap", "id").alias("gap"),
    )
    pairs_df = draws_df.join(minority_df, "slot").join(neighbours_df, [key_col, "rn"])
    return pairs_df.join(
        minority_df.selectExpr(f"{key_col} AS neighbour", "vector AS far"), "neighbour"
    ).selectExpr(
        "sample_no",
        f"{class_counts.index(num_minority)} AS {label_col}",
        f"{key_col} AS base_{key_col}",
        f"neighbour AS neighbour_{key_col}",
        "gap",
        *[
            f"vector[{i}] + gap * (far[{i}] - vector[{i}]) AS {name}"
            for i, name in enumerate(feature_cols)
        ],
    )
