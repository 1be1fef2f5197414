"""Tests for k-means convergence and fit quality against a reference implementation."""

import numpy as np
import pytest

from patronmap.operators.blocks import pack
from patronmap.operators.clustering import kmeans
from patronmap.operators.clustering.selection import find_knee
from patronmap.operators.clustering.summary import Cells, summarise
from patronmap.operators.features import BEHAVIOUR_FEATURES
from patronmap.plans import clusters, sweeps
from tests import brute_force, compare
from tests.builders import XY, make_blobs, points_frame
from tests.laws import assert_kmeans_quality, assert_best_silhouette_flagged


def test_summary_covers_all_points_and_isolates_outlier(spark):
    points = np.vstack([make_blobs(900, crowd=400), [[1e6, 0]]])
    ((_, rows),) = summarise(pack(points_frame(spark, points), XY), budget=40).collect()
    cells = Cells.from_matrix(rows)
    between_cell_ss = cells.weights @ ((cells.centres - points.mean(axis=0)) ** 2).sum(
        axis=1
    )
    assert (len(rows), cells.weights.sum(), cells.centres.max()) == (
        40,
        len(points),
        1e6,
    )
    assert between_cell_ss + cells.errors.sum() == pytest.approx(
        len(points) * points.var(axis=0).sum(), rel=1e-12
    )


@pytest.mark.parametrize("start", ["k-means++", "random"])
def test_fit_matches_reference_quality_and_is_independent_of_partitioning(spark, start):
    points = make_blobs(3000, crowd=1500)
    settings = kmeans.KMeansSettings(start, restarts=10)
    points_df = points_frame(spark, points)
    fit = kmeans.fit_kmeans(points_df, XY, 7, settings)
    assert_kmeans_quality(
        points,
        brute_force.assign_nearest_centroid(points, fit.centroids),
        7,
        spread_out=start == "k-means++",
    )
    assert np.array_equal(
        fit.centroids,
        kmeans.fit_kmeans(points_df.repartition(3), XY, 7, settings).centroids,
    )


def test_cluster_count_cannot_exceed_distinct_points(spark):
    points_df = points_frame(
        spark, np.tile([[0.1, 0.7], [0.3, 0.7], [5.0, 5.0]], (400, 1))
    )
    fits = kmeans.sweep_kmeans(points_df, XY, range(2, 6), kmeans.KMeansSettings())
    assert [fit.wss for fit in fits] == pytest.approx([8, 0])
    with pytest.raises(ValueError, match="fewer than 4 distinct"):
        kmeans.fit_kmeans(points_df, XY, 4, kmeans.KMeansSettings())


def test_empty_cluster_is_reseeded_at_farthest_point(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "run_trials", lambda *_: [np.array([[0.0, 0.0], [1e9, 0.0]])]
    )
    fit = kmeans.fit_kmeans(
        points_frame(spark, [[0, 0], [1, 0], [50, 0]]), XY, 2, kmeans.KMeansSettings()
    )
    assert fit.centroids.tolist() == [[0.5, 0], [50, 0]]


def test_refine_leaves_empty_cluster_centroid_unchanged(spark):
    points = make_blobs(2000)
    initial_centroids = np.array([[0.0, 0.0], [1e9, 0.0], [0.5, 0.0], [0.0, 0.5]])
    fit = kmeans.refine_kmeans(points_frame(spark, points), XY, initial_centroids)
    labels, centroids = brute_force.run_lloyd(points, initial_centroids)
    assert fit.centroids == pytest.approx(centroids)
    assert fit.sizes.tolist() == np.bincount(labels).tolist()


@pytest.mark.parametrize(
    "errors, knee",
    [
        ([100, 40, 12, 10, 9, 8], 4),
        ([60, 50, 40, 30, 20, 10], None),
        ([100, 99, 97, 90, 60, 0], 2),
        ([5] * 6, None),
    ],
)
def test_find_knee(errors, knee):
    assert find_knee(range(2, 8), errors) == knee


def test_embedding_clusters_on_sample_data(result, stored_map):
    actual = result(clusters.kmeans_cluster)
    points = stored_map[1]
    labels = actual.cluster.to_numpy()
    assert_kmeans_quality(points, labels, 5, rival=min)
    means = brute_force.cluster_means(points, labels)
    assert actual[["centroid_x", "centroid_y"]].to_numpy() == pytest.approx(
        means[labels]
    )


def test_refresh_matches_reference_lloyd_on_sample_data(result, stated, data_dir):
    model = (
        compare.read_table("saved_models", data_dir)
        .to_pandas()
        .set_index("model_name")
        .loc["production"]
    )
    points = (
        stated("customer_features")[list(BEHAVIOUR_FEATURES)].to_numpy() - model.shifts
    ) / model.scales
    labels, centroids = brute_force.run_lloyd(points, np.stack(model.centroids))
    actual = result(clusters.kmeans_refresh).sort_values("cluster")
    assert actual.filter(like="z_").to_numpy() == pytest.approx(centroids)
    assert actual.customer_count.tolist() == np.bincount(labels, minlength=3).tolist()
    squared_distances = ((points - centroids[labels]) ** 2).sum(axis=1)
    assert actual.wss.to_numpy() == pytest.approx(
        np.bincount(labels, squared_distances, minlength=3)
    )


@pytest.mark.parametrize(
    "query, source, last_k",
    [
        (sweeps.elbow_sweep, "rfm_features", 11),
        (sweeps.rfm_ticket_elbow_sweep, "rfm_ticket_features", 11),
        (sweeps.rfm_returns_elbow_sweep, "minmax_scale", 11),
        (sweeps.rfm_silhouette_sweep, "minmax_scale", 11),
        (sweeps.kmeans_silhouette_sweep, None, 20),
    ],
)
def test_sweeps_on_sample_data(result, stated, stored_map, query, source, last_k):
    points = (
        stated(source).drop(columns="customer_id").to_numpy(float)
        if source
        else stored_map[1]
    )
    actual = result(query)
    distance_matrix = brute_force.distances(points)
    assert actual.k.tolist() == list(range(2, last_k + 1))
    for row in actual.itertuples():
        centroid_distances = brute_force.distances(points, np.stack(row.centroids))
        labels = centroid_distances.argmin(axis=1)
        assert len(set(labels)) == row.k
        assert row.wss == pytest.approx((centroid_distances.min(axis=1) ** 2).sum())
        assert brute_force.wss(points, labels) > 0.99 * row.wss
        if "silhouette" in actual:
            assert row.silhouette == pytest.approx(
                brute_force.silhouettes(distance_matrix, labels).mean(), abs=1e-10
            )
    if "silhouette" in actual:
        assert_best_silhouette_flagged(actual)
    else:
        assert (
            actual.is_knee.tolist()
            == (actual.k == find_knee(actual.k.tolist(), actual.wss.tolist())).tolist()
        )
