"""Tests for histogram-based gradient boosting, checked against a brute-force split search on raw rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from mastlens.operators import blocks, boosting
from mastlens.operators.binning import BINS, Binning, feature_array
from mastlens.operators.blocks import BlockDataset
from mastlens.operators.boosting import (
    BoostingParams,
    Classifier,
    TrainingDataset,
    FitSpec,
    rounds_until_stop,
    predict_margins,
)
from mastlens.operators.rank_sums import compute_exact_aucs
from mastlens.operators.trees import (
    PairCells,
    PairTables,
    GrowingTrees,
    TreeEnsemble,
    quantize,
)
from mastlens.runtime import checkpoint
from mastlens.sources.journal import Journal
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    track_calls,
    to_pandas,
    collect_rows,
    capture_shuffle_read_counts,
)

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def noisy():
    """Weighted rows with a noisy label that depends on ``a``, ``b`` and whether ``a`` is missing."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.integers(-4, 8, (600, 3)).astype(float), columns=FEATURES)
    pdf.loc[rng.random(600) < 0.15, "a"] = np.nan
    label = pdf.a.fillna(6) / 2 - pdf.b.abs() / 2 + rng.logistic(size=600) > 0
    return pdf.assign(
        label=label.astype(int), copies=rng.integers(1, 4, 600), fold=np.arange(600) % 2
    )


@pytest.fixture(scope="module")
def noisy_examples(spark, noisy):
    return TrainingDataset.prepare(
        spark.createDataFrame(noisy), FEATURES, "label", col("fold"), "copies"
    )


@pytest.fixture(scope="module")
def toy_rows(spark):
    """Rows labelled 1 where ``x`` is above 70 or null. The ``noise`` feature is uninformative."""
    return checkpoint(
        spark.range(2_000).selectExpr(
            "if(id % 100 < 10, NULL, id % 100) AS x",
            "id % 7 AS noise",
            "int(x IS NULL OR x > 70) AS label",
            "int(id >= 1000) AS fold",
            "1 AS copies",
        )
    )


def weighted_auc(pdf, scores):
    return brute_force.auc(
        np.repeat(scores, pdf.copies), np.repeat(pdf.label.to_numpy(), pdf.copies)
    )


@pytest.mark.parametrize("overlap", [False, True])
def test_predictions_and_auc_curves_match_brute_force(
    spark, noisy, noisy_examples, monkeypatch, overlap
):
    monkeypatch.setattr(boosting, "_PASSES_PER_STRETCH", 5)
    init_calls = track_calls(monkeypatch, GrowingTrees, "plant")
    passes = track_calls(monkeypatch, BlockDataset, "total")
    params = BoostingParams(
        0.3, 3, max_trees=5, min_gain=1.5, min_child_weight=8, overlap_rounds=overlap
    )
    classifier = noisy_examples.fit(params, train_auc=True)
    assert (len(init_calls), len(passes)) == (5, 7 if overlap else 15)
    monkeypatch.undo()

    is_train = noisy.fold.to_numpy() == 0
    arrays = (noisy[name].to_numpy() for name in (FEATURES, "label", "copies"))
    margins = brute_force.boosted_margins(*arrays, is_train, params, 5)
    curve = [
        [weighted_auc(noisy[mask], scores[mask]) for mask in (is_train, ~is_train)]
        for scores in margins
    ]
    assert np.allclose(classifier.curve, curve, atol=1e-9)
    assert [classifier.train_rows, classifier.holdout_rows] == noisy.groupby(
        "fold"
    ).copies.sum().tolist()
    scored = to_pandas(classifier.score(spark.createDataFrame(noisy), "p"))
    assert np.allclose(
        scored.p, 1 / (1 + np.exp(-margins[classifier.tree_count - 1])), atol=1e-6
    )


@pytest.mark.parametrize("features", [["a"], ["b", "a"]])
def test_trees_with_one_or_two_features_take_one_pass_without_stale_gradients(
    spark, noisy, monkeypatch, features
):
    monkeypatch.setattr(boosting, "_PASSES_PER_STRETCH", 3)
    dataset = TrainingDataset.prepare(
        spark.createDataFrame(noisy), features, "label", col("fold"), "copies"
    )
    passes = track_calls(monkeypatch, BlockDataset, "total")
    params = BoostingParams(0.3, 4, max_trees=5, min_gain=0.5, min_child_weight=4)
    classifier = dataset.fit(params, train_auc=True)
    assert len(passes) == 5

    is_train = noisy.fold.to_numpy() == 0
    arrays = (noisy[name].to_numpy() for name in (features, "label", "copies"))
    margins = brute_force.boosted_margins(
        *arrays, is_train, replace(params, overlap_rounds=False), 5
    )
    curve = [
        [weighted_auc(noisy[mask], scores[mask]) for mask in (is_train, ~is_train)]
        for scores in margins
    ]
    assert np.allclose(classifier.curve, curve, atol=1e-9)


@pytest.mark.parametrize("feature_share", [0.1, 0.25])
def test_joint_histograms_match_histograms_of_sampled_rows(feature_share):
    rng = np.random.default_rng(3)
    bins = rng.integers(BINS, size=(7, 900), dtype=np.uint8)
    row_hashes = rng.integers(0, 1 << 32, 900, np.uint32)
    histogram_args = (
        bins,
        row_hashes,
        quantize(np.array([rng.normal(size=900), rng.random(900)])),
        0.5,
    )
    trees = GrowingTrees.plant(12, 7, feature_share, rng)
    joint_histograms = trees.tabulate(*histogram_args)
    for _ in range(5):
        histograms = trees.measure(*histogram_args)
        assert all(
            map(np.array_equal, trees.measure_tables(joint_histograms), histograms)
        )
        trees, _ = trees.split(*histograms, 3.0, 4.0, 1.0)
    assert 0 < trees.levels[3].is_split.mean() < 1 and any(
        level.low.any() for level in trees.levels[:4]
    )


def test_batched_fits_share_passes_and_match_single_fit_under_any_partitioning(
    spark, noisy, noisy_examples, monkeypatch
):
    params = BoostingParams(
        0.1, 2, max_trees=12, row_share=0.5, feature_share=0.5, trees_per_round=3
    )
    specs = [
        FitSpec(params),
        FitSpec(replace(params, seed=1)),
        FitSpec(params, held_out=0),
        FitSpec(BoostingParams(0.3, 1, max_trees=2)),
    ]
    passes = track_calls(monkeypatch, BlockDataset, "total")
    classifiers = noisy_examples.fit_together(specs)
    assert (
        len(passes) == 4 and len({classifier.curve for classifier in classifiers}) == 4
    )

    monkeypatch.setattr(boosting, "_MOST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    repartitioned = TrainingDataset.prepare(
        spark.createDataFrame(noisy[::-1]), FEATURES, "label", col("fold"), "copies"
    )
    assert (
        repartitioned.blocks.tasks == 6
        and repartitioned.fit(params).curve == classifiers[0].curve
    )
    assert repartitioned.checksum == noisy_examples.checksum != 0


@pytest.mark.parametrize("feature_share", [0.3, 0.6])
def test_lookup_tables_match_trees_with_one_or_two_features(
    noisy_examples, monkeypatch, feature_share
):
    monkeypatch.setattr(boosting, "_PASSES_PER_STRETCH", 5)
    params = BoostingParams(
        0.1, 3, max_trees=24, feature_share=feature_share, trees_per_round=4
    )
    order_calls = track_calls(monkeypatch, boosting._Run, "order")
    lookup_model = noisy_examples.fit(params, train_auc=True)
    assert isinstance(order_calls[0][0].tabulated, PairTables)

    original_order = boosting._Run.order
    monkeypatch.setattr(
        boosting._Run, "order", lambda run, by_round=True: original_order(run, by_round)
    )
    assert (
        noisy_examples.fit(params, train_auc=True).curve == lookup_model.curve
        and len(set(lookup_model.curve)) == 6
    )


@pytest.mark.parametrize("feature_share", [0.5, 1.0])
def test_interrupted_training_resumes_from_journal(
    spark, noisy_examples, tmp_path, monkeypatch, feature_share
):
    monkeypatch.setattr(boosting, "_PASSES_PER_STRETCH", 4)
    params = BoostingParams(
        0.1,
        3,
        max_trees=12,
        row_share=0.5,
        feature_share=feature_share,
        trees_per_round=2,
    )
    specs = [FitSpec(params), FitSpec(BoostingParams(0.3, 1, max_trees=2))]
    journal = Journal(spark, str(tmp_path))
    init_calls = track_calls(monkeypatch, GrowingTrees, "plant")
    original_append = Journal.append
    uninterrupted = noisy_examples.fit_together(specs)

    def append_and_interrupt(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", append_and_interrupt)
        noisy_examples.fit_together(specs, journal=journal)
    assert len(init_calls) == 8 + 6
    for _ in range(2):
        resumed = noisy_examples.fit_together(specs, journal=journal)
        assert [model.curve for model in resumed] == [
            model.curve for model in uninterrupted
        ] and len(init_calls) == 8 + 8

    replace(noisy_examples, checksum=0).fit_together(specs, journal=journal)
    assert len(init_calls) == 8 + 8 + 8


def test_each_tree_subsamples_rows_and_features_independently():
    rng = np.random.default_rng(2)
    trees = GrowingTrees.plant(40, 7, 0.25, rng)
    row_hashes = rng.integers(1 << 32, size=10_000, dtype=np.uint32)
    (sample_sizes, _), _ = trees.measure(
        np.ones((7, 10_000), np.uint8), row_hashes, np.ones((2, 10_000)), 0.5
    )
    assert trees.features.shape == (40, 2) and set(trees.features.ravel()) == set(
        range(7)
    )
    assert 4_800 < sample_sizes.min() < sample_sizes.max() < 5_200


def test_sliced_auc_is_exact_with_many_ties(noisy, noisy_examples):
    def score_block(block):
        yield (0,), block["bins"][1].clip(5).astype(float)
        yield (1, block["fold"]), np.zeros(len(block["labels"]))

    expected = {
        (0,): weighted_auc(noisy, noisy.b.clip(0).to_numpy()),
        (1, 0): 0.5,
        (1, 1): 0.5,
    }
    assert compute_exact_aucs(
        noisy_examples.blocks, len(noisy), score_block, slice_rows=100
    ) == pytest.approx(expected)


def test_binning_isolates_frequent_value_and_balances_remaining_bins(spark):
    exprs = (
        "if(id < 5000, 0, exp(id / 500)) AS skewed",
        "id % 3 - 1 AS few",
        "double(NULL) AS absent",
        "1D AS weight",
    )
    df = spark.range(10_000).selectExpr(*exprs)
    features = ["skewed", "few", "absent"]
    binning = Binning.fit(
        df.withColumn("values", feature_array(features)), features, "values", "weight"
    )
    skewed, few, absent = (
        np.bincount(bins)
        for bins in binning.apply(to_pandas(df)[features].to_numpy(float))
    )
    assert (few.tolist(), absent.tolist()) == ([0, 3334, 3333, 3333], [10_000])
    assert (
        skewed[:2].tolist() == [0, 5_000]
        and len(skewed) == BINS
        and np.ptp(skewed[2:]) < 10
    )


def test_classifier_learns_from_nulls_and_round_trips_through_save_and_load(
    spark, toy_rows, tmp_path
):
    dataset = TrainingDataset.prepare(
        toy_rows, ["noise", "x"], "label", col("fold") == 1
    )
    classifier = dataset.fit(
        BoostingParams(learning_rate=0.3, max_depth=1, max_trees=1)
    )
    assert classifier.split_counts() == {"noise": 0, "x": 1}
    scored = to_pandas(classifier.score(toy_rows, "p"))
    assert ((scored.p > 0.5) == scored.label).mean() > 0.97

    assert Classifier.load(spark, str(tmp_path)) is None
    classifier.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert (loaded.binning, loaded.settings, loaded.curve) == (
        dataset.binning,
        classifier.settings,
        classifier.curve,
    )
    assert_rows_equal(
        loaded.score(toy_rows, "p"), collect_rows(classifier.score(toy_rows, "p"))
    )


def test_holdout_rows_trigger_early_stopping_without_leaking_into_training(toy_rows):
    flipped_holdout_df = toy_rows.withColumn("label", expr("label ^ fold"))
    dataset = TrainingDataset.prepare(
        flipped_holdout_df, ["x"], "label", col("fold") == 1
    )
    classifier = dataset.fit(BoostingParams(learning_rate=0.3, max_depth=2, patience=2))
    scored = to_pandas(classifier.score(toy_rows, "p"))
    assert (classifier.tree_count, len(classifier.curve)) == (1, 3) and (
        (scored.p > 0.5) == scored.label
    ).mean() > 0.97


def test_early_stopping_runs_no_passes_beyond_patience(toy_rows, monkeypatch):
    dataset = TrainingDataset.prepare(
        toy_rows.withColumn("x", col("label")), ["x"], "label", col("fold")
    )
    passes = track_calls(monkeypatch, BlockDataset, "total")
    classifier = dataset.fit(
        BoostingParams(learning_rate=0.3, max_depth=1, patience=18)
    )
    assert (classifier.tree_count, len(classifier.curve), len(passes)) == (1, 19, 19)


def test_single_class_fold_gives_empty_auc_curve(toy_rows):
    dataset = TrainingDataset.prepare(
        toy_rows.where("fold = 0 OR label = 1"), ["x"], "label", col("fold")
    )
    specs = [
        FitSpec(BoostingParams(0.3, 1, patience=2), holdout_fold)
        for holdout_fold in (0, 1)
    ]
    assert [
        (model.tree_count, model.curve) for model in dataset.fit_together(specs)
    ] == [(2, ())] * 2


@pytest.mark.parametrize(("patience", "rounds"), [(1, 3), (2, 4), (3, 8), (4, None)])
def test_early_stopping_tolerates_plateaus_shorter_than_patience(patience, rounds):
    assert (
        rounds_until_stop([0.6, 0.7, 0.7, 0.69, 0.8, 0.8, 0.79, 0.8], patience)
        == rounds
    )


@pytest.mark.parametrize("slice_rows", [100, 1_000])
def test_auc_is_exact_at_any_score_scale(noisy, noisy_examples, slice_rows):
    def score_block(block):
        for i, scale in enumerate([1, 0.3, 1 << 10, 1 << 28, 1 << 40]):
            yield (i,), (block["bins"][1] - 6.0) * scale

    aucs = compute_exact_aucs(
        noisy_examples.blocks, len(noisy), score_block, slice_rows
    )
    assert list(aucs.values()) == pytest.approx(
        [weighted_auc(noisy, noisy.b.to_numpy())] * 5, abs=1e-12
    )


def test_large_histograms_stay_on_executors_and_give_same_trees(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_MOST_ROWS_PER_TASK", 250)
    features = [f"x{i}" for i in range(27)]
    feature_exprs = [f"hash(id, '{name}') % 100 AS {name}" for name in features]
    df = spark.range(2_000).selectExpr(
        *feature_exprs, "int(x0 + x1 > hash(id) % 300) AS label", "id % 5 = 0 AS fold"
    )
    dataset = TrainingDataset.prepare(df, features, "label", col("fold"))
    params = BoostingParams(0.1, 6, max_trees=2)
    collected_bytes = []
    original_to_arrow = type(df).toArrow

    def to_arrow_spy(self):
        collected_bytes.append((table := original_to_arrow(self)).nbytes)
        return table

    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    executor_model = dataset.fit(params)
    assert max(collected_bytes) < 1.1e6

    monkeypatch.setattr(boosting, "_MOST_BYTES_TO_DRIVER", 1 << 30)
    driver_model = dataset.fit(params)
    assert max(collected_bytes) > 2e6
    assert (executor_model.curve, executor_model.split_counts()) == (
        driver_model.curve,
        driver_model.split_counts(),
    )


@pytest.mark.parametrize(("row_share", "is_pooled"), [(1.0, True), (0.5, False)])
def test_rows_with_identical_bins_are_aggregated_unless_subsampling(
    spark, noisy, monkeypatch, row_share, is_pooled
):
    pdf = pd.concat([noisy] * 3).assign(number=range(3 * len(noisy)))
    dataset = TrainingDataset.prepare(
        spark.createDataFrame(pdf), FEATURES, "label", col("fold"), "copies"
    )
    params = BoostingParams(0.3, 3, max_trees=3, row_share=row_share)
    baseline = dataset.fit(params, train_auc=True)

    monkeypatch.setattr(boosting, "_LEAST_ROWS_TO_POOL", 1_000, raising=False)
    passes = track_calls(monkeypatch, BlockDataset, "total")
    actual = dataset.fit(params, train_auc=True)
    assert (actual.curve, actual.train_rows) == (baseline.curve, baseline.train_rows)
    assert [trees.values.tolist() for trees in actual.rounds] == [
        trees.values.tolist() for trees in baseline.rounds
    ]
    rows_scanned = passes[0][0].total(lambda block: {"rows": len(block["labels"])})[
        "rows"
    ]
    assert rows_scanned == len(
        pdf.drop_duplicates([*FEATURES, "label", "fold"]) if is_pooled else pdf
    )


def test_rows_are_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_LEAST_ROWS_TO_POOL", 1_000)
    exprs = (
        "id % 2 AS a",
        "id % 3 AS b",
        "id % 5 AS c",
        "int(a + b > c) AS label",
        "id % 7 = 0 AS fold",
    )
    df = spark.range(0, 35_000, 1, 4).selectExpr(*exprs)

    def fit_and_check_row_counts():
        classifier = TrainingDataset.prepare(df, FEATURES, "label", col("fold")).fit(
            BoostingParams(0.3, 2, max_trees=2)
        )
        return (classifier.train_rows, classifier.holdout_rows) == (30_000, 5_000)

    assert sum(capture_shuffle_read_counts(spark, fit_and_check_row_counts)) < 1_000


@pytest.mark.parametrize(("depth", "is_walked"), [(2, False), (6, False), (7, True)])
def test_shallow_trees_give_same_margins_without_traversal(
    monkeypatch, depth, is_walked
):
    rng, rounds = np.random.default_rng(4), []
    bins = rng.integers(BINS, size=(7, 5_000), dtype=np.uint8)
    row_hashes = np.zeros(5_000, np.uint32)
    for _ in range(4):
        trees = GrowingTrees.plant(3, 7, 0.7, rng)
        grad_hess = np.array([rng.normal(size=5_000), np.ones(5_000)])
        for _ in range(depth):
            trees, leaves = trees.split(
                *trees.measure(bins, row_hashes, grad_hess, 1.0), 1.0, 20.0, 1.0
            )
        rounds.append(trees.finished(leaves, 0.3, 1.0))
    classifier = Classifier(
        Binning(tuple("abcdefg"), ()),
        BoostingParams(0.3, depth, trees_per_round=3),
        rounds,
        (),
        0,
        0,
    )
    expected = predict_margins(rounds, PairCells(bins))
    traversal_calls = track_calls(monkeypatch, TreeEnsemble, "look_up")
    for row_count in (0, 1, 5_000):
        assert np.array_equal(
            predict_margins(classifier.terms(), PairCells(bins[:, :row_count])),
            expected[:row_count],
        )
    assert bool(traversal_calls) == is_walked
