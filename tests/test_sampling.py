"""Tests that samples are exactly sized, unbiased and independent of input order and partitioning."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from mastlens.operators import sampling
from mastlens.plans.lapse import samples
from mastlens.plans.lapse.features import FEATURES
from mastlens.plans.sql_text import load_sql
from mastlens.runtime import create_local_df
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    to_pandas,
    read_pandas_table,
    collect_rows,
    run_duckdb_sql,
)


def get_sampled_ids(df, size, seed=42):
    return {
        row[0]
        for row in collect_rows(
            df.where(sampling.sample_condition(df, "id", lambda _: size, "test", seed))
        )
    }


@pytest.mark.parametrize("size", [0, 1, 12_345, 50_000, 60_000])
def test_sample_has_exact_size(spark, size):
    assert len(get_sampled_ids(spark.range(50_000), size)) == min(size, 50_000)


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(20_000)
    sampled_ids = get_sampled_ids(df, 2_000)
    assert sampled_ids == get_sampled_ids(df.orderBy(desc("id")).repartition(3), 2_000)
    assert len(sampled_ids & get_sampled_ids(df, 2_000, seed=1)) == pytest.approx(
        200, abs=60
    )
    assert np.histogram(list(sampled_ids), bins=4)[0] == pytest.approx(
        [500] * 4, abs=90
    )


def test_oversample_matches_minority_to_majority_class_size(spark):
    df = spark.range(10_000).selectExpr("id", "int(id >= 2000) AS label")
    balanced_df = sampling.oversample(df, ["id"], "label")
    balanced_pdf = to_pandas(balanced_df)
    minority_copies = balanced_pdf.copies[balanced_pdf.label == 0]
    assert len(balanced_pdf) == 10_000 and set(
        balanced_pdf.copies[balanced_pdf.label == 1]
    ) == {1}
    assert minority_copies.sum() == 8_000 and minority_copies.min() == 0
    assert minority_copies.var() == pytest.approx(4, rel=0.15)
    assert_rows_equal(
        sampling.oversample(df.repartition(3), ["id"], "label"),
        collect_rows(balanced_df),
    )


@pytest.mark.parametrize("label", ["1", "int(id < 5)"])
def test_oversample_is_noop_for_single_class_or_balanced_input(spark, label):
    df = spark.range(10).selectExpr("id", f"{label} AS label")
    assert (
        to_pandas(sampling.oversample(df, ["id"], "label")).copies.tolist() == [1] * 10
    )


def test_stratified_folds_are_balanced_and_keep_copies_together(spark):
    df = spark.range(600).selectExpr(
        "id", "int(id % 3 = 0) AS label", "1 + id % 5 AS copies"
    )
    folds_pdf = to_pandas(
        sampling.assign_stratified_folds(df, ["id"], "label", "copies")
    )
    assert folds_pdf.groupby(["label", "fold"]).copies.sum().tolist() == [
        600,
        600,
        300,
        300,
    ]
    assert folds_pdf.groupby("id").copies.sum().tolist() == [
        1 + row_id % 5 for row_id in range(600)
    ]
    assert len(folds_pdf) <= 602


@pytest.mark.parametrize(("rare", "made"), [(0, 0), (1, 0), (2, 6), (5, 0)])
def test_smote_handles_tiny_or_absent_minority_class(spark, rare, made):
    df = create_local_df(
        spark,
        [(i, int(i < rare), 1.0) for i in range(10)],
        "id bigint, label int, x double",
    )
    synthetic_pdf = to_pandas(sampling.smote(df, "id", "label", ["x"]))
    assert (
        len(synthetic_pdf) == made
        and (synthetic_pdf.base_id != synthetic_pdf.neighbour_id).all()
    )


def test_lapse_smote_interpolates_between_nearest_neighbours(spark, messy_dir):
    features_pdf = (
        run_duckdb_sql(load_sql("lapse_training_features"), messy_dir)
        .to_pandas()
        .set_index("row_no")
    )
    minority_pdf = features_pdf[features_pdf.app_lapse == 1][FEATURES]
    synthetic_pdf = to_pandas(samples.lapse_smote(spark, messy_dir))
    assert sorted(synthetic_pdf.sample_no) == list(
        range(1, len(features_pdf) - 2 * len(minority_pdf) + 1)
    )
    assert (
        set(synthetic_pdf.app_lapse) == {1}
        and synthetic_pdf.gap.between(0, 1, "left").all()
    )

    base, neighbour = (
        minority_pdf.loc[synthetic_pdf[f"{prefix}_row_no"]].to_numpy()
        for prefix in ("base", "neighbour")
    )
    assert np.allclose(
        synthetic_pdf[FEATURES],
        base + synthetic_pdf[["gap"]].to_numpy() * (neighbour - base),
    )
    fifth_neighbour_distances = np.sort(
        brute_force.distances(minority_pdf.to_numpy()), axis=1
    )[:, 5]
    max_distances = fifth_neighbour_distances[
        minority_pdf.index.get_indexer(synthetic_pdf.base_row_no)
    ]
    assert (
        np.linalg.norm(neighbour - base, axis=1) <= max_distances * (1 + 1e-9)
    ).mean() >= 0.9
    assert (synthetic_pdf.base_row_no != synthetic_pdf.neighbour_row_no).all()


def test_panel_samples_have_expected_sizes(spark, messy_dir):
    clean_row_numbers = sorted(
        run_duckdb_sql(load_sql("lapse_clean_panel"), messy_dir)["row_no"].to_pylist()
    )
    split_pdf = to_pandas(samples.lapse_train_test_split(spark, messy_dir))
    assert sorted(split_pdf.row_no) == clean_row_numbers and (
        split_pdf.dataset == "test"
    ).sum() == np.ceil(len(clean_row_numbers) / 5)

    balanced_pdf = to_pandas(samples.lapse_undersample(spark, messy_dir))
    assert sorted(balanced_pdf.row_no) == clean_row_numbers
    assert (
        balanced_pdf.groupby("app_lapse").selected.sum().tolist()
        == [balanced_pdf.app_lapse.sum()] * 2
    )

    sample_pdf = to_pandas(samples.panel_tenth_sample(spark, messy_dir))
    assert len(sample_pdf) == len(read_pandas_table(messy_dir, "subscriber_panel"))
    assert sample_pdf.selected.sum() == len(sample_pdf) // 10
