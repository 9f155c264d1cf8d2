"""Tests for the two classifiers and their downstream jobs: holdout performance and consistency across outputs."""

import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from mastlens.operators.boosting import Classifier, TrainingDataset
from mastlens.plans.lapse import campaign, model, segments
from mastlens.plans.lapse import tuning as lapse_tuning
from mastlens.plans.lapse.features import FEATURES, with_features
from mastlens.plans.panel.cleaning import read_panel, fill_nulls_with_zero
from mastlens.plans.panel.usage import USAGE_MEASURES
from mastlens.plans.sql_text import load_sql
from mastlens.runtime import create_local_df
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    track_calls,
    to_pandas,
    read_export,
    read_pandas_table,
    run_duckdb_sql,
)


def test_city_lapse_rate_can_be_computed_from_separate_dataframe(spark, messy_dir):
    panel = fill_nulls_with_zero(read_panel(spark, messy_dir))
    rates_df = (
        with_features(panel, rated_by=panel.where("app_lapse = 1"))
        .select("city_lapse_rate")
        .distinct()
    )
    assert_rows_equal(rates_df, [(1.0,), (None,)])


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    """Return the directory for the lapse classifier trained on the sample panel."""
    return str(tmp_path_factory.mktemp("lapse") / "model")


@pytest.fixture(scope="module")
def lapse_model(spark, sample_dir, model_dir):
    return model.train_lapse_model(read_panel(spark, sample_dir), model_dir)


@pytest.fixture
def saved(lapse_model, model_dir):
    """Return job options that reuse the classifier trained on the sample panel."""
    return {"model_dir": model_dir}


@pytest.fixture(scope="module")
def saved_messy(tmp_path_factory):
    """Return job options that share one classifier across jobs run on the messy panel."""
    return {"model_dir": str(tmp_path_factory.mktemp("lapse") / "model")}


def assert_early_stopping(curve, patience):
    best_round = curve.holdout_auc.idxmax()
    assert curve.index[curve.is_best].tolist() == [best_round]
    assert curve.index.tolist() == list(range(1, min(best_round + patience, 100) + 1))


def test_lapse_learning_curve_peaks_at_tree_count_and_stops_30_rounds_later(
    spark, sample_dir, lapse_model, saved
):
    result = model.lapse_learning_curve(spark, sample_dir, **saved)
    assert [dtype for _, dtype in result.dtypes] == [
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "boolean",
    ]
    curve = to_pandas(result).set_index("round_no").sort_index()
    assert_early_stopping(curve, 30)
    assert (
        curve.holdout_auc.max() >= 0.6
        and curve.train_auc.iloc[-1] > curve.train_auc.iloc[0]
    )

    best = curve.loc[lapse_model.classifier.tree_count]
    scored = to_pandas(lapse_model.classifier.score(lapse_model.study.examples, "p"))
    for split, rows in (
        ("train", scored[~scored.held_out]),
        ("holdout", scored[scored.held_out]),
    ):
        expected_auc = brute_force.auc(rows.p.to_numpy(), rows.app_lapse.to_numpy())
        assert (best[f"{split}_rows"], best[f"{split}_auc"], best.is_best) == (
            len(rows),
            pytest.approx(expected_auc),
            True,
        )


def test_saved_classifier_is_reused_only_if_panel_features_and_settings_match(
    spark, lapse_model, tmp_path, monkeypatch
):
    classifier = lapse_model.classifier
    panel = lapse_model.study.panel
    modified_panel = panel.withColumn("city", expr("if(row_no = 7, 'elsewhere', city)"))
    reordered_classifier = replace(
        classifier,
        binning=classifier.binning._replace(features=tuple(reversed(FEATURES))),
    )
    assert model.LapseTrainingSpec(panel.repartition(3)).differences(classifier) == []
    assert model.LapseTrainingSpec(modified_panel).differences(
        reordered_classifier
    ) == ["panel", "features"]

    classifier.save(spark, str(tmp_path / "model"))
    shallow_params = replace(model.BOOSTING_PARAMS, max_depth=1, max_trees=1)
    fit_calls = track_calls(monkeypatch, TrainingDataset, "fit")
    for params, expected_fit_count in (
        (model.BOOSTING_PARAMS, 0),
        (shallow_params, 1),
        (shallow_params, 1),
    ):
        assert (
            model.train_lapse_model(
                panel, str(tmp_path / "model"), params
            ).classifier.settings
            == params
        )
        assert len(fit_calls) == expected_fit_count
    with pytest.raises(FileExistsError):
        model.train_lapse_model(panel, str(tmp_path))


def test_lapse_predictions_score_and_export_all_rows(
    spark, sample_dir, saved, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "mastlens")
    panel = read_pandas_table(sample_dir, "subscriber_panel")
    scored = to_pandas(
        model.lapse_predictions(spark, sample_dir, output_dir=str(tmp_path), **saved)
    )
    assert sorted(scored.row_no) == sorted(panel.row_no)
    assert (
        scored.lapse_probability.between(0, 1).all()
        and (scored.preds == (scored.lapse_probability > 0.5)).all()
    )
    assert (
        brute_force.auc(
            scored.lapse_probability.to_numpy(), scored.app_lapse.to_numpy()
        )
        >= 0.7
    )

    exported = read_export(tmp_path / "lapse_predictions")
    assert exported.columns.tolist() == [*panel.columns, "lapse_probability", "preds"]
    assert dict(zip(exported.row_no, exported.preds)) == dict(
        zip(scored.row_no, scored.preds)
    )
    assert "'holdout', 'tp'" in caplog.text and "'all', 'tp'" in caplog.text


def test_lapse_report_covers_20_percent_holdout_of_balanced_rows_and_full_panel(
    spark, sample_dir, saved
):
    report = to_pandas(model.lapse_model_report(spark, sample_dir, **saved)).set_index(
        ["dataset", "class_name"]
    )
    clean_lapser_count = sum(
        run_duckdb_sql(load_sql("lapse_clean_panel"), sample_dir)[
            "app_lapse"
        ].to_pylist()
    )
    labels = read_pandas_table(sample_dir, "subscriber_panel").app_lapse.fillna(0)
    assert len(report) == 8
    assert report.support["holdout", "macro avg"] == np.ceil(2 * clean_lapser_count / 5)
    assert [report.support["all", name] for name in "01"] == [
        (labels == 0).sum(),
        (labels == 1).sum(),
    ]
    assert (
        report.accuracy["holdout", "1"] >= 0.55 and report.accuracy["all", "1"] >= 0.6
    )


def test_feature_importance_ranks_all_features(spark, sample_dir, saved):
    ranking = to_pandas(model.lapse_feature_importance(spark, sample_dir, **saved))
    ranking = ranking.sort_values("rn").set_index("feature")
    assert sorted(ranking.index) == sorted(FEATURES) and ranking.rn.tolist() == list(
        range(1, 28)
    )
    assert (
        ranking.split_count.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert (
        ranking.split_count[["los", "city_lapse_rate", "m1_m0_vol_broadband"]].min() > 0
    )


def check_and_get_lapser_usage(data_dir, result, measures):
    """Assert that all predicted lapsers, and no other rows, have a segment; return their rows and usage matrix."""
    panel = read_pandas_table(data_dir, "subscriber_panel").set_index("row_no")
    assert (
        sorted(result.row_no) == sorted(panel.index)
        and (result.segment.notna() == (result.preds == 1)).all()
    )
    lapsers = result[result.preds == 1]
    return lapsers, panel.loc[lapsers.row_no, measures].fillna(0).to_numpy()


def test_usage_segments_converge_to_kmeans_optimum(spark, messy_dir, saved_messy):
    result = to_pandas(segments.lapser_segments(spark, messy_dir, **saved_messy))
    lapsers, usage = check_and_get_lapser_usage(messy_dir, result, USAGE_MEASURES)
    points = brute_force.min_max_scale(usage)
    labels = lapsers.segment.to_numpy()
    assert (
        set(labels) == {0, 1, 2, 3}
        and brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
    )
    assert brute_force.inertia(points, labels) <= 0.6 * brute_force.inertia(
        points, 0 * labels
    )


def test_pca_segments(spark, messy_dir, saved_messy, tmp_path):
    result = to_pandas(
        segments.lapser_pca_segments(
            spark, messy_dir, output_dir=str(tmp_path), **saved_messy
        )
    )
    lapsers, usage = check_and_get_lapser_usage(
        messy_dir, result, segments.PCA_MEASURES
    )
    points = lapsers.filter(like="component").to_numpy()
    labels = lapsers.segment.to_numpy()
    leading_variances = np.linalg.eigvalsh(np.corrcoef(usage.T))[::-1][:4]
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(
        np.cov(points.T, ddof=0), np.diag(leading_variances)
    )
    assert (
        set(labels) == {0, 1, 2}
        and brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
    )
    assert dict(read_export(tmp_path / "lapser_pca_segments").to_numpy()) == dict(
        zip(lapsers.row_no, labels)
    )


def test_segment_profiles_match_pandas(spark, messy_dir):
    panel = fill_nulls_with_zero(read_panel(spark, messy_dir))
    segmented_df = panel.selectExpr(
        *USAGE_MEASURES, "app_lapse AS preds", "int(los > 50) AS segment"
    )
    lapsers = to_pandas(segmented_df).query("preds == 1")
    expected = [
        (
            segment,
            name,
            len(rows),
            100 * len(rows) / len(lapsers),
            (rows[name].mean() - lapsers[name].min()) / np.ptp(lapsers[name]),
            rows[name].mean(),
            *rows[name].quantile([0.25, 0.5, 0.75]),
        )
        for segment, rows in lapsers.groupby("segment")
        for name in USAGE_MEASURES
    ]
    assert_rows_equal(segments.profile_segments(segmented_df, USAGE_MEASURES), expected)


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (segments.lapser_segment_profiles, 4),
        (segments.lapser_segment_box_statistics, 4),
        (segments.lapser_segment_summary, 4),
        (segments.lapser_pca_segment_profiles, 3),
    ],
)
def test_segment_reports_cover_all_segments_and_measures(
    spark, sample_dir, saved, job, count
):
    report = to_pandas(job(spark, sample_dir, **saved))
    assert report.groupby("segment").measure.nunique().to_dict() == dict.fromkeys(
        range(count), 7
    )
    assert (report.q25 <= report.q50).all() and (report.q50 <= report.q75).all()


def test_predicted_lapser_statistics_match_pandas(spark, sample_dir, saved):
    segmented = to_pandas(segments.lapser_segments(spark, sample_dir, **saved))
    lapsers, usage = check_and_get_lapser_usage(
        sample_dir, segmented, segments.SEGMENTED_MEASURES
    )
    usage, labels = pd.DataFrame(
        usage, columns=segments.SEGMENTED_MEASURES
    ), lapsers.segment.to_numpy(int)
    expected_summary = [
        (str(group), name, scaled, int(count), *stats)
        for scaled, values in (
            (False, usage),
            (True, (usage - usage.min()) / (usage.max() - usage.min())),
        )
        for group, rows in [("all", values), *values.groupby(labels)]
        for name, count, *stats in rows[USAGE_MEASURES].describe().T.itertuples()
    ]
    summary_df = segments.predicted_lapser_summary(spark, sample_dir, **saved)
    assert (
        summary_df.columns[:4] == ["lapser_group", "measure", "scaled", "row_count"]
        and len(expected_summary) == 70
    )
    assert_rows_equal(summary_df, expected_summary)
    expected_correlations = [
        (*pair, len(usage), value) for pair, value in usage.corr().stack().items()
    ]
    correlation_df = segments.predicted_lapser_correlation(spark, sample_dir, **saved)
    assert_rows_equal(
        correlation_df.select("column_a", "column_b", "row_count", "correlation"),
        expected_correlations,
    )

    variances = np.linalg.eigvalsh(
        np.cov(brute_force.min_max_scale(usage[segments.PCA_MEASURES].to_numpy()).T)
    )
    components = to_pandas(
        lapse_tuning.lapser_pca_variance(spark, sample_dir, predicted=True, **saved)
    )
    assert components.explained_variance_ratio.max() == pytest.approx(
        variances[-1] / variances.sum()
    )


def test_constant_measure_scales_to_zero_and_single_row_segment_has_null_std(spark):
    df = create_local_df(
        spark,
        [(1, 0, 5.0), (1, 1, 5.0), (0, None, 9.0)],
        "preds int, segment int, x double",
    )
    summary_df = (
        segments.summarise_lapsers(df, ["x"])
        .where("scaled")
        .select("lapser_group", "mean", "std", "max_value")
    )
    assert_rows_equal(
        summary_df,
        [("all", 0.0, 0.0, 0.0), ("0", 0.0, None, 0.0), ("1", 0.0, None, 0.0)],
    )


def test_campaign_interrupted_after_training_resumes_without_retraining(
    spark, sample_dir, saved, tmp_path, monkeypatch
):
    def run_campaign():
        output_df = campaign.lapse_campaign_run(
            spark, sample_dir, output_dir=str(tmp_path)
        )
        return to_pandas(output_df).sort_values("row_no", ignore_index=True)

    def raise_interrupted(*_):
        raise InterruptedError

    fit_calls = track_calls(monkeypatch, TrainingDataset, "fit")
    campaign_dir = tmp_path / "lapse_campaign"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model.LapseModel, "predict", raise_interrupted)
        run_campaign()
    assert (
        not (campaign_dir / "predictions").exists()
        and Classifier.load(spark, str(campaign_dir / "model")).curve[0].train_auc
    )
    result = run_campaign()

    # The resumed run must match the predictions of a classifier trained separately without interruption.
    baseline = to_pandas(
        model.lapse_predictions(spark, sample_dir, **saved)
    ).sort_values("row_no", ignore_index=True)
    pd.testing.assert_frame_equal(result[baseline.columns], baseline, check_exact=True)
    lapsers, usage = check_and_get_lapser_usage(
        sample_dir, result.assign(segment=result.usage_segment), USAGE_MEASURES
    )
    _, measures = check_and_get_lapser_usage(
        sample_dir, result.assign(segment=result.pca_segment), segments.PCA_MEASURES
    )
    standardised = (measures - measures.mean(axis=0)) / measures.std(axis=0)
    components = (
        standardised @ np.linalg.svd(standardised, full_matrices=False).Vh[:4].T
    )
    inertia = (
        read_export(campaign_dir / "inertia")
        .set_index(["space", "k"])
        .inertia.sort_index()
    )
    for space, points, selected_k, max_k in (
        ("usage", brute_force.min_max_scale(usage), 4, 14),
        ("pca", components, 3, 19),
    ):
        labels = lapsers[f"{space}_segment"].to_numpy()
        assert (
            set(labels) == set(range(selected_k))
            and brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
        )
        assert inertia[space].index.tolist() == list(range(1, max_k + 1))
        assert inertia[space, selected_k] == pytest.approx(
            brute_force.inertia(points, labels)
        )
    assert len(read_export(campaign_dir / "predictions")) == len(result)

    # Only the stage whose output files were modified is rebuilt.
    (campaign_dir / "segments" / "part-stray.csv").write_text(
        "row_no,usage_segment,pca_segment\n1,0,0\n"
    )
    pd.testing.assert_frame_equal(run_campaign(), result, check_exact=True)
    assert len(fit_calls) == 1 and [
        stage_dir.name for stage_dir in campaign_dir.glob("_runs/*-replaced/*")
    ] == ["segments"]


@pytest.fixture(scope="module")
def ranked(messy_dir):
    return run_duckdb_sql(load_sql("site_product_ranked_export"), messy_dir).to_pandas()
