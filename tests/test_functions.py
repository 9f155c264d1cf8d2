"""Tests for column expressions and date helpers, using hand-computed expected values."""

from datetime import date

import pytest

from mastlens.functions import bands, draws, periods, text
from mastlens.runtime import create_local_df
from tests.support import to_pandas


def evaluate(spark, expression, data_type, inputs):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", expression("value")).collect())


def test_denomination_bands(spark):
    expected = {
        -5: "01. <5k",
        4_999: "01. <5k",
        5_000: "02. 5k",
        5_001: "03. 6-9k",
        25_000: "08. 25k",
        99_999: "11. 51-99k",
        100_000: "12. 100k",
        100_001: "13. >100k",
        None: None,
    }
    assert evaluate(spark, bands.denomination_band, "bigint", expected) == expected


def test_price_buckets(spark):
    expected = {
        999: "deno_abv_300000",
        1_000: "deno_1000_2500",
        2_500: "deno_1000_2500",
        2_501: "deno_2500_5000",
        300_000: "deno_200000_300000",
        300_001: "deno_abv_300000",
        None: "deno_abv_300000",
    }
    assert evaluate(spark, bands.price_bucket, "bigint", expected) == expected


def test_international_numbers(spark):
    # The phone numbers are synthetic.
    expected = {
        "0811": "62811",
        "811": "62811",
        "62811": "62811",
        "00811": "620811",
        "888": "62888",
        "+62811": "+62811",
        " 0811": " 0811",
        "": "",
        None: None,
    }
    assert evaluate(spark, text.international_number, "string", expected) == expected


def test_label_titles(spark):
    expected = {
        "01. Core": "Core",
        "01. A. B": "A",
        "01. ": "",
        "PROMO": None,
        "01.Core": None,
        None: None,
    }
    assert evaluate(spark, text.label_title, "string", expected) == expected


def test_yearmonth_is_zero_padded(spark):
    expected = {date(2022, 1, 31): "202201", date(2021, 12, 1): "202112", None: None}
    assert evaluate(spark, periods.yearmonth, "date", expected) == expected


@pytest.mark.parametrize(
    ("run_date", "first", "last"),
    [
        (date(2022, 3, 31), date(2022, 2, 1), date(2022, 2, 28)),
        (date(2024, 3, 1), date(2024, 2, 1), date(2024, 2, 29)),
        (date(2022, 1, 15), date(2021, 12, 1), date(2021, 12, 31)),
    ],
)
def test_previous_month_boundaries(run_date, first, last):
    month = periods.shift_month(periods.month_of(run_date), -1)
    assert (periods.month_start(month), periods.month_end(month)) == (first, last)


@pytest.mark.parametrize("month", ["20221", "2022-01", "202213", "../x"])
def test_rejects_invalid_month_format(month):
    with pytest.raises(ValueError, match="yyyyMM"):
        periods.month_start(month)


def test_random_values_are_uniform_and_independent_across_streams(spark):
    samples = to_pandas(
        spark.range(60_000).select(
            draws.random_fraction(1, "first", "id").alias("first"),
            draws.random_fraction(1, "second", "id").alias("second"),
            draws.random_int(6, 1, "die", "id").alias("die"),
        )
    )
    assert 0 <= samples["first"].min() and samples["first"].max() < 1
    assert samples["first"].mean() == pytest.approx(0.5, abs=0.01)
    assert abs(samples["first"].corr(samples["second"])) < 0.02
    assert samples.die.value_counts().to_dict() == pytest.approx(
        dict.fromkeys(range(1, 7), 10_000), rel=0.05
    )
