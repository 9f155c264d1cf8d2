"""Join helpers for skewed or null join keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from mastlens.runtime import checkpoint, repartition_evenly

# Maximum row count and size in bytes of a broadcast lookup table.
BROADCAST_ROWS, BROADCAST_BYTES = 50_000, 16 << 20
# Maximum number of eight-byte key hashes to broadcast.
MAX_BROADCAST_HASHES = 2_000_000
# Bloom filter sizing: keys per 64-bit word, and bits set per key.
_KEYS_PER_WORD, _BITS_PER_KEY = 8, 3
# Fraction of each side sampled to detect skew, and the joined row count at which a key counts as skewed.
_PROBED_SHARE, _HEAVY_ROWS = 0.005, 800


def skew_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split a skewed key across tasks.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise it splits skewed partitions, but only when both
    sides are shuffled for the join itself. A lookup just aggregated by the join key is not reshuffled, so all rows
    of a skewed key would go to one task. Adding a hash as an extra join key forces that shuffle. Putting it first
    also speeds up the join's sort, which is slow on phone numbers with a common prefix.
    """
    key_hash = xxhash64(*on)
    joined_df = fact_df.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *on], how
    )
    return joined_df.drop("_digest")


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Inner equi-join that counts fact rows per key, then salts skewed keys into buckets of about ``rows_per_salt``.

    Use it for joins with a high per-row cost. AQE detects skew by compressed size, so it would leave millions of
    similar rows in one task.
    """
    num_salts = ceil(count("*") / rows_per_salt).alias("_salts")
    skewed_df, collected = materialize_and_collect_lookup(
        fact_df.groupBy(*on).agg(num_salts).filter("_salts > 1")
    )
    if collected is not None and not len(collected):
        return fact_df.join(lookup_df, list(on))

    # Duplicate rows differ only by position, so the salt is non-deterministic. Checkpoint it before shuffling on it.
    salt = expr("pmod(xxhash64(monotonically_increasing_id()), _salts)")
    salted_df = checkpoint(
        fact_df.join(skewed_df, list(on)).withColumn("_salt", salt).drop("_salts")
    )
    fact_df = salted_df.unionByName(
        fact_df.join(skewed_df, list(on), "left_anti").withColumn("_salt", lit(0))
    )
    exploded_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    lookup_df = (
        lookup_df.join(skewed_df, list(on), "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    keys = [*on, "_salt"]
    return (
        repartition_evenly(fact_df, *keys)
        .join(repartition_evenly(lookup_df, *keys).hint("merge"), keys)
        .drop("_salt")
    )


def find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame | None:
    """Return the hashes of keys that are skewed in a left join, for ``split_by_skewed_keys``, or ``None`` if none are.

    A key's output size is the product of its row counts on the two sides, so both are sampled. Any key can be sampled
    once by chance, so the first occurrence is ignored. A frequent null key on the left also counts as skewed.
    """
    samples = [
        df.select(xxhash64(*on).alias("_digest"), lit(side).alias("side")).sample(
            _PROBED_SHARE, seed=side
        )
        for side, df in enumerate([left, right.dropna(subset=list(on))])
    ]
    count_exprs = [
        f"(1 + greatest(count_if(side = {side}) - 1, 0) / {_PROBED_SHARE}D)"
        for side in (0, 1)
    ]
    estimates_df = (
        samples[0]
        .union(samples[1])
        .groupBy("_digest")
        .agg(expr(" * ".join(count_exprs)).alias("joined"))
    )
    skewed_df, collected = materialize_and_collect_lookup(
        estimates_df.filter(col("joined") >= _HEAVY_ROWS).select("_digest")
    )
    return skewed_df if collected is None or len(collected) else None


def split_by_skewed_keys(
    rows: DataFrame, skewed_keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-skewed, skewed) using the result of ``find_skewed_keys``."""
    hashed_df = rows.withColumn("_digest", xxhash64(*on))
    return tuple(
        hashed_df.join(skewed_keys_df, "_digest", how).drop("_digest")
        for how in ("left_anti", "left_semi")
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` before a join with a semi-join on all columns of ``keys``.

    Keys are compared by hash, so false positives may remain for the join to drop. Up to ``MAX_BROADCAST_HASHES`` keys
    are broadcast, which filters the rows without a shuffle; with more keys, the rows are shuffled.
    """
    key_hash = xxhash64(*keys.columns).alias("_digest")
    hashes_df = checkpoint(keys.dropna().select(key_hash).distinct())
    if hashes_df.count() <= MAX_BROADCAST_HASHES:
        hashes_df = broadcast(hashes_df)
    return (
        rows.select("*", key_hash)
        .join(hashes_df, "_digest", "left_semi")
        .drop("_digest")
    )


def prefilter_with_bloom(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Prefilter ``rows`` before a join with a Bloom filter of ``keys``, sized for about ``key_count`` keys.

    The filter has at most ``MAX_BROADCAST_HASHES`` words and is broadcast, so the rows are never shuffled. Every
    matching row is kept. The false positive rate is about 4%, and rises once the filter reaches its maximum size.
    """
    key_hash = xxhash64(*keys.columns)
    num_words = min(1 + key_count // _KEYS_PER_WORD, MAX_BROADCAST_HASHES)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_digest, {58 - 6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_cols = {
        "_word": pmod("_digest", num_words),
        "_bits": expr(" | ".join(bit_exprs)),
    }
    key_bits_df = (
        keys.dropna().select(key_hash.alias("_digest")).withColumns(bloom_cols)
    )
    bloom_df = checkpoint(
        key_bits_df.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    joined_df = (
        rows.withColumn("_digest", key_hash)
        .withColumns(bloom_cols)
        .join(broadcast(bloom_df), "_word")
    )
    return joined_df.filter("(_set & _bits) = _bits").select(rows.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left equi-join that treats null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in on}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, with a broadcast hint if it is small or as a checkpoint otherwise."""
    return materialize_and_collect_lookup(lookup_df)[0]


def materialize_and_collect_lookup(
    lookup_df: DataFrame,
) -> tuple[DataFrame, pa.Table | None]:
    """Materialize a lookup table, and also return it as an Arrow table if it is small enough to broadcast."""
    checkpointed_df = checkpoint(lookup_df)
    if (
        checkpointed_df.count() > BROADCAST_ROWS
        or (collected := checkpointed_df.toArrow()).nbytes > BROADCAST_BYTES
    ):
        return checkpointed_df, None
    return (
        broadcast(lookup_df.sparkSession.createDataFrame(collected, lookup_df.schema)),
        collected,
    )


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's statistics. ``stats_df`` must have one row per group."""
    if by:
        return null_safe_join(rows, materialize_lookup(stats_df), by)
    return rows.withColumn("_summary", stats_df.select(struct("*")).scalar()).select(
        *rows.columns, "_summary.*"
    )
