"""Tests that grid-based DBSCAN matches a brute-force, all-pairs implementation."""

import numpy as np
import pytest

from patronmap.operators.clustering.dbscan import dbscan
from patronmap.plans import clusters, segments, sweeps
from tests import brute_force
from tests.builders import XY, to_pandas_by_customer, make_blobs, points_frame
from tests.laws import assert_best_silhouette_flagged


def make_parallel_lines(gap, origin):
    """Generate two dense parallel lines whose cell bounding boxes are well within distance 2, whatever the gap."""
    line_points = np.random.default_rng(2).uniform(0, 3, (2, 150, 1)) * [1, -1]
    return np.concatenate([line_points[0], line_points[1] + gap / np.sqrt(2)]) + origin


def test_partitions_are_bounded_and_colocate_rows_of_each_point(spark, monkeypatch):
    monkeypatch.setattr("patronmap.operators.clustering.dbscan.ROWS_PER_TASK", 100)
    monkeypatch.setattr("patronmap.operators.relational.parallelism", lambda _: 2)
    labelled_df = dbscan(
        points_frame(spark, np.random.default_rng(0).random((400, 2))),
        XY,
        [2, 3, 4],
        [5],
    )
    rows = labelled_df.selectExpr(
        "customer_id", "labels[0] AS cluster", "spark_partition_id() AS task"
    ).toPandas()
    assert rows.cluster.tolist() == [0] * 1200
    assert (
        rows.task.value_counts().max() <= 2 * 100
        and rows.groupby("customer_id").task.nunique().max() == 1
    )


def test_edge_cases_match_brute_force_across_parameters(spark):
    bridge = [[200, 0]] * 3 + [[202, 0], [204, 0], [206, 0]] + [[208, 0]] * 3
    exactly_eps_apart = [[300, 0]] * 12 + [[302, 0]] * 12
    parallel_lines = [
        make_parallel_lines(1.9995, [-200, 0]),
        make_parallel_lines(2.0005, [-300, 0]),
    ]
    points = np.concatenate(
        [make_blobs(500, crowd=300), bridge, exactly_eps_apart, *parallel_lines]
    )
    points = np.random.default_rng(0).permutation(points)
    eps_values = [0.4, 2.0, 7.0]
    min_samples_values = [1, 5, 12]
    distances = brute_force.distances(points)
    actual = to_pandas_by_customer(
        dbscan(points_frame(spark, points), XY, eps_values, min_samples_values)
    )
    for eps in eps_values:
        expected = [
            brute_force.dbscan(distances, eps, min_samples)
            for min_samples in min_samples_values
        ]
        assert np.stack(actual[actual.eps == eps].labels).T.tolist() == [
            labels.tolist() for labels, _ in expected
        ]
        assert np.stack(actual[actual.eps == eps].is_core).T.tolist() == [
            is_core.tolist() for _, is_core in expected
        ]


def test_all_points_can_be_noise(spark):
    actual = dbscan(
        points_frame(spark, [[0, 0], [1, 0], [50, 50]]), XY, [2.0], [5]
    ).collect()
    assert [(row.labels, row.is_core) for row in actual] == [([-1], [False])] * 3


def test_sample_clusters(result, stored_map):
    actual = result(clusters.dbscan_cluster)
    labels, is_core = brute_force.dbscan(brute_force.distances(stored_map[1]), 2, 5)
    assert (actual.cluster.tolist(), actual.is_core.tolist()) == (
        labels.tolist(),
        is_core.tolist(),
    )


def test_sample_grid_search(result, stored_map):
    actual = result(sweeps.dbscan_grid_search).sort_values(["min_samples", "eps"])
    distances = brute_force.distances(stored_map[1])
    assert len(actual.groupby(["min_samples", "eps"])) == len(actual) == 76
    for row in actual.itertuples():
        labels, _ = brute_force.dbscan(distances, row.eps, row.min_samples)
        is_clustered = labels >= 0
        assert (row.k, row.noise_points) == (labels.max() + 1, (~is_clustered).sum())
        expected = (
            brute_force.silhouettes(
                distances[np.ix_(is_clustered, is_clustered)], labels[is_clustered]
            )
            if 2 <= row.k <= 20
            else np.nan
        )
        assert row.silhouette == pytest.approx(
            np.mean(expected), abs=1e-10, nan_ok=True
        )
    assert_best_silhouette_flagged(actual, "best_overall")
    assert not actual[actual.silhouette.isna()].best_for_k.any()
    for _, k_group in actual.dropna().groupby("k"):
        assert_best_silhouette_flagged(k_group, "best_for_k")


def test_sample_overview_profiles_dbscan_clusters(result, stated):
    labelled = stated("customer_features_strict").merge(result(clusters.dbscan_cluster))
    actual = result(segments.segment_overview).set_index("cluster").sort_index()
    groups = labelled.groupby("cluster")
    assert actual.customer_count.tolist() == groups.size().tolist()
    assert actual.avg_ticket.tolist() == pytest.approx(
        groups.avg_ticket.median().tolist()
    )
    assert actual.cluster_name.tolist() == [
        "Outliers" if cluster < 0 else str(cluster) for cluster in actual.index
    ]
    assert actual.tier.tolist() == [
        "high" if s >= 0.8 else "middle" if s >= 0.5 else "low" for s in actual.score
    ]
    assert (
        actual.segment[actual.score.idxmax()] == "Champions"
        and (actual.all_customers == len(labelled)).all()
    )
