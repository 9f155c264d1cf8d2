"""The amount bands used in sales reports."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col

from mastlens.functions.logic import first_match

# Top-up bands as (inclusive integer upper bound, report label); each standard face value has its own band.
DENOMINATION_BANDS = (
    (4_999, "01. <5k"),
    (5_000, "02. 5k"),
    (9_999, "03. 6-9k"),
    (10_000, "04. 10k"),
    (19_999, "05. 11-19k"),
    (20_000, "06. 20k"),
    (24_999, "07. 21-24k"),
    (25_000, "08. 25k"),
    (49_999, "09. 26-49k"),
    (50_000, "10. 50k"),
    (99_999, "11. 51-99k"),
    (100_000, "12. 100k"),
)
TOP_DENOMINATION_BAND = "13. >100k"

# Package price bucket boundaries, and the fallback label for out-of-range prices.
PRICE_EDGES = (
    1_000,
    2_500,
    5_000,
    7_500,
    10_000,
    12_500,
    15_000,
    20_000,
    25_000,
    30_000,
    35_000,
    40_000,
    45_000,
    50_000,
    75_000,
    100_000,
    125_000,
    150_000,
    175_000,
    200_000,
    300_000,
)
OTHER_PRICE_BUCKET = "deno_abv_300000"


def denomination_band(face_value: str) -> Column:
    """Return the report band for a top-up's face value, or null if the value is null."""
    value = col(face_value)
    bands = [(value <= upper_bound, label) for upper_bound, label in DENOMINATION_BANDS]
    return first_match([*bands, (value.isNotNull(), TOP_DENOMINATION_BAND)])


def price_bucket(price: str) -> Column:
    """Return the bucket for a package price. Upper bounds are inclusive, as is the first bucket's lower bound.

    For consistency with existing reports, null prices and prices below the first boundary go in the highest bucket.
    """
    value = col(price)
    buckets = [
        (value <= high, f"deno_{low}_{high}") for low, high in pairwise(PRICE_EDGES)
    ]
    return first_match(
        [(value < PRICE_EDGES[0], OTHER_PRICE_BUCKET), *buckets], OTHER_PRICE_BUCKET
    )
