"""Helpers for sampling and filtering a corpus with minimal shuffling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, row_number, struct, xxhash64

from mastlens.llm.batches import unused_column_name
from mastlens.operators.joins import materialize_lookup
from mastlens.runtime import checkpoint

# Maximum number of ID rows to broadcast: 16 MB before the hash table is built.
BROADCAST_IDS = 1_000_000


def bounded_sample(rows: DataFrame, by: str, key: str | Column, size: int) -> DataFrame:
    """Sample at most ``size`` rows per non-null value of ``by``, taking those with the smallest hash of ``key``.

    Groups are counted and prefiltered map-side, so only slightly more than the sample is shuffled.
    """
    uniform_hash = xxhash64(key) / 2.0**64 + 0.5
    with_counts = rows.join(
        materialize_lookup(rows.groupBy(by).agg(count("*").alias("_group_rows"))), by
    )
    candidates = with_counts.filter(
        uniform_hash * col("_group_rows") <= size + 5 * size**0.5 + 10
    )
    ranked = candidates.withColumn(
        "_place",
        row_number().over(Window.partitionBy(by).orderBy(uniform_hash, *rows.columns)),
    )
    return ranked.filter(col("_place") <= size).select(*rows.columns)


def build_id_lookup(ids: DataFrame) -> DataFrame:
    """Checkpoint one or two integer columns for a join. Broadcast up to ``BROADCAST_IDS`` rows; more are shuffled."""
    checkpointed = checkpoint(ids)
    return (
        broadcast(checkpointed)
        if checkpointed.count() <= BROADCAST_IDS
        else checkpointed
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows listed in the single integer column of ``ids``."""
    (key,), lookup = ids.columns, build_id_lookup(ids.toDF(unused_column_name(rows)))
    return rows.join(lookup, rows[key] == lookup[0], how)


def filter_by_text(
    rows: DataFrame, text: str, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn`` to a ``text`` column, nesting the input columns in a struct so it can't overwrite them."""
    return filter_fn(
        rows.select(struct("*").alias("row"), col(text).alias("text"))
    ).select("row.*")
