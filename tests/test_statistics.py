"""Test quantiles, outlier fences, correlations, scaling and model metrics against NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from mastlens.operators import evaluation, quantiles, running
from mastlens.operators.profiling import compute_correlations, compute_histograms
from mastlens.operators.scaling import standardised_vector, min_max_scaled_vector
from mastlens.plans.packages.purchases import (
    approx_product_buyers,
    estimate_buyers,
    build_buyer_sketches,
)
from mastlens.plans.panel.profile import approx_panel_quantiles
from mastlens.runtime import create_local_df
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    to_pandas,
    read_pandas_table,
    collect_rows,
    run_duckdb_sql,
)


def to_spark(spark, pdf):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(5)


@pytest.mark.parametrize("sliced", [False, True])
def test_quantiles_are_exact_beyond_sketch_accuracy(spark, monkeypatch, sliced):
    if sliced:
        monkeypatch.setattr(running, "SHORT_SERIES_ROWS", 0)
    rng, num_rows = np.random.default_rng(1), 40_003
    pdf = pd.DataFrame(
        {
            "side": rng.choice(["left", "right", None], num_rows, p=[0.9, 0.06, 0.04]),
            "smooth": rng.lognormal(0, 3, num_rows),
            "heaped": np.where(
                rng.random(num_rows) < 0.49, 0.0, rng.integers(-3, 50, num_rows)
            ),
            "sparse": np.where(
                rng.random(num_rows) < 0.999, np.nan, rng.normal(size=num_rows)
            ),
        }
    )
    measures = ["smooth", "heaped", "sparse"]
    probabilities = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.9, "e": 1.0}
    expected = []
    for side, group_pdf in pdf.groupby("side", dropna=False):
        for measure in measures:
            values = group_pdf[measure]
            stats = [
                values.mean(),
                values.std(),
                values.min(),
                *values.quantile(list(probabilities.values())),
                values.max(),
            ]
            row = (side, measure, int(values.count()), *stats)
            expected.append([None if pd.isna(value) else value for value in row])
    assert_rows_equal(
        quantiles.describe(to_spark(spark, pdf), measures, ["side"], probabilities),
        expected,
    )


def test_quantiles_are_exact_across_many_sorted_partitions(spark):
    squares_df = spark.range(0, 300_001, 1, 300).selectExpr("id * id AS x")
    actual = quantiles.exact_quantiles(squares_df, ["x"], [0.1, 0.5, 0.9])
    assert actual == {"x": [30_000.0**2, 150_000.0**2, 270_000.0**2]}


def test_exact_quantiles_raises_when_quantile_is_outside_sketch_bounds(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "_SKETCH_ACCURACY", 3)
    with pytest.raises(Exception, match="outside the range"):
        quantiles.exact_quantiles(spark.range(50_000), ["id"], [0.25, 0.5])


def test_describe_returns_row_for_empty_measure(spark):
    assert_rows_equal(
        quantiles.describe(create_local_df(spark, [], "x double"), ["x"]),
        [("x", 0, *[None] * 7)],
    )


def test_flag_outliers_ignores_boundary_values_and_nulls(spark):
    # The quantiles are 1 and 8.2, which puts the upper fence at exactly 19.
    rows = [(value, value) for value in [1.0] * 10 + [8.0] * 7] + [
        (9.0, 9.0),
        (19.0, 19.5),
        (None, None),
    ]
    flagged_df = quantiles.flag_outliers(
        create_local_df(spark, rows, "a double, b double"), ["a", "b"], high=0.9
    )
    assert_rows_equal(
        flagged_df.where("size(outside_columns) > 0"), [(19.0, 19.5, ["b"])]
    )


def test_within_fences_keeps_boundary_values_and_nulls(spark):
    # Q1 is 2 and Q3 is 4, so the IQR fences are -1 and 7.
    values = [-1.5, -1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 7.0, 7.5, None]
    df = create_local_df(
        spark, [(value, None) for value in values], "x double, unset double"
    )
    quartiles = quantiles.exact_quartiles(df, ["x", "unset", "x"])
    assert quartiles == {"x": [2, 3, 4], "unset": [None] * 3}
    assert_rows_equal(
        df.where(~quantiles.within_fences(quartiles, ["x", "unset"])).select("x"),
        [(-1.5,), (7.5,)],
    )


def test_quartile_bands_are_right_closed_with_nulls_in_last_band(spark):
    df = create_local_df(
        spark,
        [(x, None) for x in (1.0, 2.0, 3.0, 4.0, 5.0, None)],
        "x double, unset double",
    )
    bands = quantiles.quartile_bands(quantiles.exact_quartiles(df, ["x", "unset"]))
    expected = [
        (1.0, 1, 4),
        (2.0, 1, 4),
        (3.0, 2, 4),
        (4.0, 3, 4),
        (5.0, 4, 4),
        (None, 4, 4),
    ]
    assert_rows_equal(df.select("x", bands["x"], bands["unset"]), expected)


def test_histograms_handle_constant_measure_and_maximum_value(spark):
    rows = [
        ("flat", 3.0),
        ("flat", 3.0),
        ("x", 0.0),
        ("x", 4.0),
        ("x", None),
        ("unset", None),
    ]
    assert_rows_equal(
        compute_histograms(
            create_local_df(spark, rows, "measure string, value double"), 2
        ),
        [
            ("flat", 0, 3.0, 3.0, 2),
            ("flat", 1, 3.0, 3.0, 0),
            ("x", 0, 0.0, 2.0, 1),
            ("x", 1, 2.0, 4.0, 1),
        ],
    )


def test_correlations_use_pairwise_complete_rows(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = np.random.default_rng(2)
    base = rng.normal(size=1_000)
    pdf = pd.DataFrame(
        {"base": base, "offset": 1e9 + base + rng.normal(size=1_000), "flat": 0.1}
    )
    pdf["half"] = np.where(base > 0, -(base**2), np.nan)
    pdf["flat_there"] = np.where(base > 0, 0.3, base)
    pdf["unset"] = np.nan
    for col_a, col_b, count, actual in collect_rows(
        compute_correlations(to_spark(spark, pdf), list(pdf.columns))
    ):
        complete_pdf = pdf[pdf[col_a].notna() & pdf[col_b].notna()]
        has_variance = (
            complete_pdf[col_a].nunique() > 1 and complete_pdf[col_b].nunique() > 1
        )
        assert count == len(complete_pdf)
        assert actual == (
            pytest.approx(complete_pdf[col_a].corr(complete_pdf[col_b]), abs=1e-7)
            if has_variance
            else None
        )


def test_scaling_maps_constant_column_to_zero(spark):
    df = create_local_df(spark, [(1.0, 0.1), (3.0, 0.1)], "x double, flat double")
    scaled_df = df.select(
        min_max_scaled_vector(df, df.columns).alias("a"),
        standardised_vector(df, df.columns),
    )
    assert_rows_equal(scaled_df, [([0.0, 0.0], [-1.0, 0.0]), ([1.0, 0.0], [1.0, 0.0])])


def test_auc_counts_ties_as_half_and_applies_frequency_weights(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"label": rng.integers(2, size=400), "copies": rng.integers(4, size=400)}
    )
    pdf = pdf.assign(score=(pdf.label + rng.integers(6, size=400)) / 7, group="both")
    single_class_pdf = pdf[pdf.label == 1].assign(group="one")
    auc_df = evaluation.auc(
        to_spark(spark, pd.concat([pdf, single_class_pdf])),
        "score",
        "label",
        ["group"],
        "copies",
    )
    expanded_pdf = pdf.loc[pdf.index.repeat(pdf.copies)]
    expected = brute_force.auc(
        expanded_pdf.score.to_numpy(), expanded_pdf.label.to_numpy()
    )
    assert_rows_equal(
        auc_df.select("group", "auc"), [("both", expected), ("one", None)]
    )


def test_classification_report(spark):
    df = create_local_df(
        spark,
        [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, None)] * 6,
        "guess int, label int",
    )
    assert_rows_equal(
        evaluation.classification_report(
            evaluation.confusion(df, "guess", "label"), []
        ),
        [
            ("0", 7, 8, 6, 0.75, 6 / 7, 0.8, 0.75),
            ("1", 5, 4, 3, 0.75, 0.6, 2 / 3, 0.75),
            ("macro avg", 12, 12, 9, 0.75, (6 / 7 + 0.6) / 2, (0.8 + 2 / 3) / 2, 0.75),
            ("weighted avg", 12, 12, 9, 0.75, 0.75, (7 * 0.8 + 5 * 2 / 3) / 12, 0.75),
        ],
    )


def test_approximate_quantiles_stay_within_rank_error(spark, messy_dir):
    panel_pdf = read_pandas_table(messy_dir, "subscriber_panel")
    estimates = collect_rows(approx_panel_quantiles(spark, messy_dir))
    assert len(estimates) == 35 * 4
    for measure, probability, count, estimate in estimates:
        assert count == panel_pdf[measure].count()
        assert (panel_pdf[measure] < estimate).sum() <= (
            probability + 0.001
        ) * count + 1
        assert (panel_pdf[measure] <= estimate).sum() >= (
            probability - 0.001
        ) * count - 1


def test_buyer_estimates_are_exact_at_low_cardinality(spark, messy_dir):
    exact_counts_sql = """
        SELECT coalesce(month, 'ALL'), content_id, count(*), count(DISTINCT msisdn)
        FROM (SELECT *, strftime(trx_date, '%Y%m') AS month FROM package_purchases)
        GROUP BY GROUPING SETS ((month, content_id), (content_id))"""
    assert_rows_equal(
        approx_product_buyers(spark, messy_dir),
        collect_rows(run_duckdb_sql(exact_counts_sql, messy_dir)),
    )


def test_buyer_estimates_at_high_cardinality_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    purchases_df = spark.range(120_000).selectExpr(
        "string(id % 90000) AS msisdn",
        "'001' AS content_id",
        "make_date(2021, 9 + int(id >= 60000), 1) AS trx_date",
    )
    estimates, estimates_with_duplicates = (
        to_pandas(estimate_buyers(build_buyer_sketches(df)))
        .set_index("yearmonth")
        .approx_buyers.to_dict()
        for df in (
            purchases_df.coalesce(1),
            purchases_df.union(purchases_df).repartition(7),
        )
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx({"202109": 60_000, "202110": 60_000, "ALL": 90_000}, rel=0.04)
    )
