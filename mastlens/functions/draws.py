"""Deterministic pseudo-random numbers derived by hashing a row's key.

Unlike ``rand``, they don't depend on row order or partitioning, so a task that is retried after an
executor is lost produces the same values. ``salt`` keeps the values of different steps independent
even when they share a seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash. Distinct bigint keys never collide."""
    return xxhash64(lit(f"{salt} {seed}"), *key_cols)


def random_int(
    max_value: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return an integer from 1 to ``max_value``, inclusive."""
    return pmod(seeded_hash(seed, salt, *key_cols), max_value) + 1


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a double in the range [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 11) / float(2**53)
