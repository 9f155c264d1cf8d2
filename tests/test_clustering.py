"""Tests for k-means, silhouette scores and PCA, checked against reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, floor, lit

from mastlens.operators.blocks import BlockDataset
from mastlens.operators.clustering import fit_clusters
from mastlens.operators.intervals import (
    fit_interval_clusters,
    compute_interval_silhouettes,
)
from mastlens.operators.silhouette import silhouettes, squared_silhouettes
from mastlens.plans.lapse import tuning
from mastlens.plans.lapse.segments import PCA_MEASURES
from mastlens.plans.panel.usage import USAGE_MEASURES
from mastlens.plans.sites import index_groups
from mastlens.runtime import create_local_df
from mastlens.sources.schemas import SITE_FIGURES
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    track_calls,
    to_pandas,
    read_pandas_table,
    get_sample_dir,
)

RNG = np.random.default_rng(8)
VALUES = {
    "three humps": np.concatenate(
        [RNG.normal(centre, 0.1, 40) for centre in (0, 0.5, 1)]
    ),
    "far outliers": np.concatenate([RNG.random(100), [1e9, -1e6]]),
    "a heap of zeros": np.concatenate([np.zeros(50), [-0.0], RNG.lognormal(size=70)]),
}


def make_points_df(spark, points):
    return create_local_df(
        spark,
        [(point,) for point in np.asarray(points, float).tolist()],
        "point array<double>",
    )


@pytest.mark.parametrize("case", VALUES)
def test_interval_clusters_are_near_optimal_with_exact_silhouettes(spark, case):
    values = VALUES[case]
    df = create_local_df(spark, [(value,) for value in values.tolist()], "x double")
    models = fit_interval_clusters(df, "x", range(1, 8))
    labels = {k: np.searchsorted(model.tops, values) for k, model in models.items()}
    for (k, model), optimal_inertia in zip(
        models.items(), brute_force.optimal_inertias(values, 7)
    ):
        assert np.bincount(labels[k]).tolist() == model.sizes and len(model.sizes) == k
        assert model.inertia == pytest.approx(
            brute_force.inertia(values, labels[k]), rel=1e-9
        )
        assert model.inertia <= 1.01 * optimal_inertia
        assert brute_force.nearest_centroid_accuracy(values[:, None], labels[k]) == 1

    del models[1]
    expected = [(k, brute_force.silhouette(values[:, None], labels[k])) for k in models]
    assert_rows_equal(compute_interval_silhouettes(df, "x", models), expected)


def test_group_count_is_capped_at_distinct_value_count(spark):
    sites_df = create_local_df(
        spark, [(0.1,), (0.1,), (0.1,), (0.7,)], "site_index double"
    )
    assert_rows_equal(
        index_groups.sweep_group_counts(sites_df), [(1, 0.27, None), (2, 0.0, 0.75)]
    )
    expected = [(0.1, "site_index 1", 0.1, 3)] * 3 + [(0.7, "site_index 2", 0.7, 1)]
    assert_rows_equal(index_groups.cluster_by_site_index(sites_df), expected)


def test_site_index_jobs(spark, messy_dir):
    sites = (
        read_pandas_table(messy_dir, "sites")
        .set_index("site_id")[list(SITE_FIGURES)]
        .fillna(0)
    )
    groups = (
        to_pandas(index_groups.site_index_groups(spark, messy_dir))
        .set_index("site_id")
        .loc[sites.index]
    )
    optimal_inertias = brute_force.optimal_inertias(sites.site_index, 14)
    assert ((groups.site_index - groups.group_mean) ** 2).sum() == pytest.approx(
        optimal_inertias[2], rel=0.01
    )

    sweep = to_pandas(index_groups.site_index_k_sweep(spark, messy_dir)).sort_values(
        "k"
    )
    assert sweep.inertia.tolist() == pytest.approx(optimal_inertias, rel=0.01)
    assert sweep.k[sweep.silhouette.between(0, 1)].tolist() == list(range(2, 11))

    expected = [
        (
            group,
            measure,
            len(rows),
            100 * len(rows) / len(sites),
            *rows[measure].describe().tolist()[1:],
        )
        for group, rows in sites.groupby(groups.site_index_group)
        for measure in SITE_FIGURES
    ]
    assert_rows_equal(index_groups.site_index_group_summary(spark, messy_dir), expected)


def test_kmeans_avoids_empty_clusters(spark):
    points_df = make_points_df(
        spark, [[0, 0]] * 500 + [[0, 1e-3], [1e-3, 0], [1e3, 1e3]]
    )
    models = fit_clusters(points_df, "point", [1, 3, 4, 6])
    assert {k: model.count for k, model in models.items()} == {1: 1, 3: 3, 4: 4, 6: 4}
    assert sorted(
        to_pandas(
            models[4].assign(points_df, "point", "cluster")
        ).cluster.value_counts()
    ) == [1, 1, 1, 500]


def test_k_sweep_matches_pass_count_and_centroids_of_slowest_single_fit(
    spark, monkeypatch
):
    points = np.random.default_rng(11).lognormal(size=(1_500, 3))
    points_df = make_points_df(spark, points)
    passes = track_calls(monkeypatch, BlockDataset, "total")
    models = fit_clusters(points_df, "point", range(1, 9))
    active_ks = [set(map_fn.args[0]) for _, map_fn in passes[1:]]
    assert active_ks[0] == set(models) and all(
        later <= earlier for earlier, later in zip(active_ks, active_ks[1:])
    )

    slowest_k = max(active_ks[-1])
    sweep_pass_count = len(passes)
    single_model = fit_clusters(points_df.repartition(3), "point", [slowest_k])[
        slowest_k
    ]
    assert len(passes) == 2 * sweep_pass_count and np.array_equal(
        single_model.centres, models[slowest_k].centres
    )
    for k, model in models.items():
        labels = to_pandas(
            model.assign(points_df, "point", "cluster")
        ).cluster.to_numpy()
        assert model.inertia == pytest.approx(brute_force.inertia(points, labels))
        assert brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
        assert len(set(labels)) == k and (np.diff(np.bincount(labels)) <= 0).all()


def test_squared_euclidean_silhouettes_match_brute_force(spark, monkeypatch):
    points = np.random.default_rng(9).random((90, 3))
    original_distances = brute_force.distances
    monkeypatch.setattr(
        brute_force, "distances", lambda rows: original_distances(rows) ** 2
    )
    actual = squared_silhouettes(
        make_points_df(spark, points),
        "point",
        {2: expr("int(point[0] > 0.5)"), 3: lit(1)},
    )
    assert_rows_equal(
        actual, [(2, brute_force.silhouette(points, points[:, 0] > 0.5)), (3, None)]
    )


@pytest.mark.parametrize("tile_rows", [25, 8_192])
def test_silhouettes_handle_duplicates_singletons_and_empty_clusters(spark, tile_rows):
    points = np.concatenate(
        [np.random.default_rng(9).random((90, 3)), np.full((40, 3), 0.2), [[2.5, 0, 0]]]
    )
    first_coord = col("point")[0]
    clusterings = {
        2: (first_coord > 0.5).cast("int"),
        3: lit(1),
        8: floor(first_coord * 3).cast("int"),
    }
    expected = {
        2: pytest.approx(brute_force.silhouette(points, points[:, 0] > 0.5), abs=1e-6),
        3: None,
        8: pytest.approx(
            brute_force.silhouette(points, np.floor(points[:, 0] * 3)), abs=1e-6
        ),
    }
    assert (
        dict(
            silhouettes(
                make_points_df(spark, points), "point", clusterings, tile_rows
            ).collect()
        )
        == expected
    )


def read_lapsers(data_dir, measures):
    panel = read_pandas_table(data_dir, "subscriber_panel")
    return panel[panel.app_lapse == 1][measures].fillna(0).to_numpy()


def test_elbow_inertia_starts_at_total_sum_of_squares_and_decreases(spark, messy_dir):
    points = brute_force.min_max_scale(read_lapsers(messy_dir, USAGE_MEASURES))
    sweep = (
        to_pandas(tuning.lapser_elbow_sweep(spark, messy_dir))
        .set_index("k")
        .sort_index()
    )
    assert sweep.point_count.to_dict() == dict.fromkeys(range(1, 15), len(points))
    assert sweep.inertia[1] == pytest.approx(
        brute_force.inertia(points, np.zeros(len(points)))
    )
    assert sweep.inertia[4] <= 0.6 * sweep.inertia[1]
    assert (sweep.inertia <= 1.1 * sweep.inertia.cummin()).all()


def test_pca_elbow_inertia_starts_at_variance_of_top_four_components(spark):
    data_dir = get_sample_dir("sf0.001")
    usage = read_lapsers(data_dir, PCA_MEASURES)
    sweep = (
        to_pandas(tuning.lapser_pca_elbow_sweep(spark, data_dir))
        .set_index("k")
        .sort_index()
    )
    assert sweep.inertia[1] == pytest.approx(
        len(usage) * np.linalg.eigvalsh(np.corrcoef(usage.T))[-4:].sum()
    )
    assert len(sweep) == 14 and (sweep.inertia <= 1.1 * sweep.inertia.cummin()).all()


@pytest.mark.parametrize(
    "job", [tuning.lapser_silhouette_sweep, tuning.lapser_pca_silhouette_sweep]
)
def test_silhouette_sweeps_keep_k_below_sample_size(spark, job):
    data_dir = get_sample_dir("sf0.001")
    sample_size = len(read_lapsers(data_dir, USAGE_MEASURES)) // 10
    sweep = to_pandas(job(spark, data_dir)).sort_values("k")
    assert sweep.k.tolist() == list(range(2, sample_size)) and set(
        sweep.sample_size
    ) == {sample_size}
    assert sweep.silhouette.between(-1, 1).all()


def test_best_lapser_segmentation_meets_silhouette_threshold(spark, sample_dir):
    sweep = to_pandas(tuning.lapser_silhouette_sweep(spark, sample_dir))
    assert sorted(sweep.k) == list(range(2, 16)) and sweep.silhouette.max() >= 0.3


def test_silhouette_sweep_recovers_true_cluster_count(spark):
    rng = np.random.default_rng(10)
    points = np.eye(4)[rng.integers(4, size=1_000)] + rng.normal(0, 0.03, (1_000, 4))
    points_df = create_local_df(
        spark, enumerate(points.tolist()), "row_no bigint, point array<double>"
    )
    scores = (
        to_pandas(tuning.sweep_silhouette(points_df, range(2, 7)))
        .set_index("k")
        .silhouette
    )
    assert scores.idxmax() == 4 and scores[4] > 0.9


def test_pca_components_match_svd(spark, messy_dir):
    points = brute_force.min_max_scale(read_lapsers(messy_dir, PCA_MEASURES))
    _, singular_values, components = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            i + 1,
            measure,
            loading * np.sign(component[np.abs(component).argmax()]),
            variance_ratios[i],
            variance_ratios[: i + 1].sum(),
        )
        for i, component in enumerate(components[:4])
        for measure, loading in zip(PCA_MEASURES, component)
    ]
    assert_rows_equal(tuning.lapser_pca_variance(spark, messy_dir), expected)
