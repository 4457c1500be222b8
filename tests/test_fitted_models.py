"""Tests for regression, PCA and k-means segmentation against NumPy reference fits."""

import numpy as np
import pandas as pd
import pytest

from playgauge.models import queries, regression, segments
from playgauge.operators.demand import GAME_DEMAND_COLUMNS
from playgauge.operators.profiles import COUNT_FEATURES, FEATURES
from tests.support import run_reference_sql, make_record, usage_table


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_panel_observations(data_dir, terms):
    return (
        run_reference_sql("game_month_panel", data_dir)
        .filter("mau > 0")
        .df()
        .dropna(subset=terms)
    )


def load_complete_features(data_dir):
    return (
        run_reference_sql("user_demand_features", data_dir)
        .filter("ratio_game IS NOT NULL")
        .df()
    )


def compute_distances(points, centroids):
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        centroids = compute_centroids(
            points, compute_distances(points, centroids).argmin(axis=1)
        )
    return (compute_distances(points, centroids).min(axis=1) ** 2).sum()


def test_principal_components_match_numpy(spark, data_dir):
    eigenvalues, eigenvectors = np.linalg.eigh(
        load_complete_features(data_dir)[list(FEATURES)].corr()
    )
    rows = queries.demand_components(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [
        (component, feature) for component in (1, 2) for feature in FEATURES
    ]
    for row in rows:
        eigenvector = eigenvectors[:, -row.component]
        loading = eigenvector[FEATURES.index(row.feature)] * np.sign(
            max(eigenvector, key=abs)
        )
        assert row[2:] == pytest.approx(
            (loading, eigenvalues[-row.component] / 6), rel=1e-8
        )


@pytest.mark.parametrize(
    "model",
    [
        regression.performance_regression,
        regression.performance_fixed_effects,
        segments.demand_components,
    ],
)
def test_model_returns_no_rows_when_features_have_zero_variance(spark, model):
    records = [
        make_record(month, f"user {user} of {game}", f"game {game}")
        for month in "123"
        for game in range(10)
        for user in range(2 + game)
    ]
    assert model(usage_table(spark, records)).collect() == []


def test_segments_converge_with_cost_close_to_reference_kmeans(spark, data_dir):
    features_pdf = load_complete_features(data_dir)
    segments_pdf = queries.user_segments(spark, data_dir).toPandas()
    users_pdf = features_pdf.merge(segments_pdf, on=["date", "tdid"], validate="1:1")
    assert len(users_pdf) == len(features_pdf) == len(segments_pdf)
    users_pdf[list(COUNT_FEATURES)] = np.log1p(users_pdf[list(COUNT_FEATURES)])
    unscaled = users_pdf[list(FEATURES)]
    labels = users_pdf.segment.to_numpy()
    points = ((unscaled - unscaled.mean()) / unscaled.std()).to_numpy()

    assert set(labels) == set(range(5))
    distances = compute_distances(points, compute_centroids(points, labels))
    assert (distances.argmin(axis=1) == labels).all()
    np.testing.assert_allclose(users_pdf.distance, distances.min(axis=1), atol=1e-8)
    assert (users_pdf.distance**2).sum() <= 1.1 * min(
        compute_kmeans_cost(points, seed) for seed in range(8)
    )


@pytest.mark.parametrize("profile_num", [1, 5])
def test_saved_model_assigns_one_segment_per_profile_for_few_profiles(
    spark, tmp_path, profile_num
):
    records = [
        make_record(month, f"user {user}", f"game {game}")
        for month in "12"
        for user in range(profile_num)
        for game in range(user + 1)
    ]
    features_df = segments.get_complete_features(usage_table(spark, records))
    segments.Segmentation.fit(features_df).save(spark, str(tmp_path / "model"))
    rows = (
        segments.Segmentation.load(spark, str(tmp_path / "model"))
        .assign(features_df)
        .collect()
    )
    assert {row.segment for row in rows} == set(range(profile_num))
    assert max(row.distance for row in rows) < 1e-9
