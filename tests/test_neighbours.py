"""Tests for nearest-neighbour search and site similarity, checked against brute-force pairwise comparison."""

import logging

import numpy as np
import pytest

from mastlens.operators import neighbours
from mastlens.operators.nearest import find_nearest_centres
from mastlens.operators.neighbours import (
    SearchFilters,
    find_most_similar,
    find_nearest_neighbours,
)
from mastlens.plans.packages import peers
from mastlens.plans.sql_text import load_sql
from mastlens.runtime import create_local_df
from tests import brute_force
from tests.support import assert_rows_equal, to_pandas, collect_rows, run_duckdb_sql


def make_points_df(spark, vectors):
    return create_local_df(
        spark,
        enumerate(np.asarray(vectors, float).tolist()),
        "key bigint, point array<double>",
    )


@pytest.mark.parametrize("tile_rows", [40, 8_192])
def test_cosine_search_is_exact_with_ties_duplicates_and_zero_vectors(spark, tile_rows):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-1, 4, size=(600, 4)) * rng.integers(1, 4, size=(600, 1))
    vectors[rng.random(600) < 0.33] = [1, 2, 0, 3]
    vectors[rng.random(600) < 0.05] = 0
    vectors[17] = [-5, -5, -5, -4]
    result_df = find_most_similar(
        make_points_df(spark, vectors), "key", "point", 5, tile_rows=tile_rows
    )
    assert_rows_equal(result_df, brute_force.top_k_similar(dict(enumerate(vectors)), 5))


@pytest.mark.parametrize(
    "vectors", [[[1, 2]], [[0, 0], [0, 0]], [[1, 0], [-1, 0], [0, 0], [0, 3]]]
)
def test_fewer_points_than_neighbours(spark, vectors):
    result_df = find_most_similar(make_points_df(spark, vectors), "key", "point", 5)
    assert_rows_equal(result_df, brute_force.top_k_similar(dict(enumerate(vectors)), 5))


def test_search_filters_restrict_queries_and_candidates(spark):
    vectors = np.random.default_rng(3).integers(0, 3, size=(300, 4))
    result_df = find_most_similar(
        make_points_df(spark, vectors),
        "key",
        "point",
        1,
        roles=SearchFilters("key % 9 > 1", "key % 9 = 0"),
    )
    ranked = brute_force.top_k_similar(dict(enumerate(vectors)), len(vectors))
    best_matches = {
        key: (key, 1, candidate, cosine)
        for key, _, candidate, cosine in ranked[::-1]
        if key % 9 > 1 and candidate % 9 == 0
    }
    assert_rows_equal(result_df, best_matches.values())


def test_finds_nearest_centre_at_any_distance_and_breaks_near_ties_by_smallest_key(
    spark,
):
    rng = np.random.default_rng(2)
    clustered_centres = rng.uniform(-2e5, 2e5, (6, 2)).repeat(40, axis=0) + rng.normal(
        0, 3e3, (240, 2)
    )
    centres = np.vstack(
        [
            [[5e5 + 100.0005, 0], [5e5 - 100, 0], [5e5, 100.002]],
            clustered_centres,
            clustered_centres[:1].repeat(100, axis=0),
        ]
    )
    points = np.vstack(
        [
            [[5e5, 0], [2e7, -2e7]],
            clustered_centres[::3],
            rng.uniform(-3e5, 3e5, (200, 2)),
        ]
    )
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    nearest_keys = (
        (distances <= distances.min(axis=1, keepdims=True) + 0.001)
        .argmax(axis=1)
        .tolist()
    )
    centre_table = [(key, *centre) for key, centre in enumerate(centres.tolist())]
    centre_table = create_local_df(
        spark, centre_table, "key int, centre_x double, centre_y double"
    )
    result_df = find_nearest_centres(
        create_local_df(spark, points.tolist() * 2, "x double, y double"),
        centre_table,
        "key",
        2e3,
        0.001,
    )
    assert_rows_equal(
        result_df,
        [
            (*point, key, row[key])
            for point, key, row in zip(
                points.tolist(), nearest_keys, distances.tolist()
            )
        ],
    )
    assert nearest_keys[0] == 0


@pytest.fixture(scope="module")
def cloud():
    vectors = np.random.default_rng(5).lognormal(10, 1, size=(5_000, 8))
    return vectors, np.sort(brute_force.distances(vectors), axis=1)[:, 1:6]


def test_euclidean_search_is_exact(spark, cloud):
    vectors, nearest_distances = cloud
    result_pdf = to_pandas(
        find_nearest_neighbours(make_points_df(spark, vectors), "key", "point", 5)
    ).sort_values(["key", "rn"])
    assert np.allclose(
        result_pdf.distance.to_numpy().reshape(-1, 5), nearest_distances, rtol=1e-12
    )


def test_approximate_search_meets_target_recall_regardless_of_partitioning(
    spark, cloud
):
    vectors, nearest_distances = cloud
    points_df = make_points_df(spark, vectors)
    result_df = find_nearest_neighbours(points_df, "key", "point", 5, recall=0.95)
    result_pdf = to_pandas(result_df)
    assert result_pdf.groupby("key").neighbour.nunique().tolist() == [5] * len(vectors)
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(vectors[result_pdf.key] - vectors[result_pdf.neighbour], axis=1),
    )
    assert (
        0.93
        < (
            result_pdf.distance <= nearest_distances[result_pdf.key, -1] * (1 + 1e-12)
        ).mean()
        < 0.99
    )
    assert_rows_equal(
        find_nearest_neighbours(
            points_df.repartition(3), "key", "point", 5, recall=0.95
        ),
        collect_rows(result_df),
    )


def test_exact_search_compares_smaller_fraction_of_pairs_as_input_grows(spark, caplog):
    caplog.set_level(logging.INFO, "mastlens")
    for count in (2_000, 20_000):
        find_nearest_neighbours(
            make_points_df(spark, np.random.default_rng(6).random((count, 5))),
            "key",
            "point",
            5,
            1,
            1_999,
        )
    small_input_fraction, large_input_fraction = (
        record.args[0] for record in caplog.records if "of all pairs" in record.msg
    )
    assert large_input_fraction < small_input_fraction / 2


def read_site_vectors(data_dir):
    amounts = run_duckdb_sql(load_sql("site_purchase_vectors"), data_dir).to_pandas()
    return amounts.pivot(
        index="site_id", columns=["kind", "feature"], values="amount"
    ).fillna(0)


def test_site_similarity_supports_more_than_10k_features(spark):
    amounts_df = (
        spark.range(10_400)
        .selectExpr("explode(array(1, 2, 4)) AS step", "id")
        .where("id % step = 0")
    )
    amounts_df = amounts_df.selectExpr(
        "string(step) AS site_id", "'category' AS kind", "id AS feature", "1 AS amount"
    )
    peers_df = peers.find_peers(peers.assemble_feature_vectors(amounts_df), 1)
    assert_rows_equal(
        peers_df,
        [("1", 1, "2", 0.5**0.5), ("2", 1, "1", 0.5**0.5), ("4", 1, "2", 0.5**0.5)],
    )
