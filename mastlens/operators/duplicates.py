"""Duplicate detection and deduplication. All comparisons are null-safe.

A single duplicate group may be a large fraction of a table, so rows are always pre-aggregated before a shuffle to
avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from mastlens.runtime import checkpoint

# Each group is salted into this many buckets so that its rows can be spread across tasks.
_SALT_BUCKETS = 1024


def deduplicate_keep_first(
    df: DataFrame, subset: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate on the ``subset`` columns, keeping the row with the lowest ``order_col``, which must be unique."""
    other_cols = [name for name in df.columns if name not in subset]
    deduplicated_df = df.groupBy(*subset).agg(
        *[min_by(name, order_col).alias(name) for name in other_cols]
    )
    return deduplicated_df.select(*df.columns)


def find_duplicate_rows(
    df: DataFrame, subset: Sequence[str], order_col: str
) -> DataFrame:
    """Return all rows that are duplicated on ``subset``, with their group's ``first_<order_col>`` and ``group_size``.

    Hashes are counted first, so only rows with a repeated hash are compared in full.
    """
    # Adding zero normalises -0.0 to 0.0, so that these equal values have the same hash.
    dtypes = dict(df.dtypes)
    hash_args = ", ".join(
        f"{name} + 0" if dtypes[name] == "double" else name for name in subset
    )
    hashed_df = df.selectExpr(
        "*",
        f"xxhash64({hash_args}) AS _hash",
        f"pmod(xxhash64({order_col}), {_SALT_BUCKETS}) AS _salt",
    )
    candidates_df = hashed_df.join(
        _find_duplicate_groups(hashed_df, ["_hash"], order_col),
        ["_hash", "_salt"],
        "left_semi",
    )
    candidates_df = checkpoint(candidates_df).selectExpr(
        "*", f"struct({', '.join(subset)}) AS _content"
    )
    groups_df = _find_duplicate_groups(candidates_df, ["_hash", "_content"], order_col)
    return candidates_df.join(groups_df, ["_hash", "_salt", "_content"]).drop(
        "_hash", "_salt", "_content"
    )


def _find_duplicate_groups(
    salted_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return one row per salt bucket of each duplicate group, with the whole group's minimum ``order_col`` and size."""
    group_window = Window.partitionBy(*group_cols)
    buckets_df = salted_df.groupBy(*group_cols, "_salt").agg(
        F.min(F.min(order_col)).over(group_window).alias(f"first_{order_col}"),
        F.sum(count("*")).over(group_window).alias("group_size"),
    )
    return buckets_df.filter("group_size > 1")


def find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the duplicated non-null keys, with their ``row_count`` and number of distinct rows (``variants``)."""
    variants_df = (
        df.filter(col(key_col).isNotNull())
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    key_counts_df = variants_df.groupBy(key_col).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("variants")
    )
    return key_counts_df.filter("row_count > 1")
