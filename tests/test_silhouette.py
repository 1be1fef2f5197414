"""Tests that blockwise silhouette scores match those computed from the full distance matrix."""

import shutil
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from patronmap.functions import distance_sums
from patronmap.operators.blocks import by_block, decode, pack_placed
from patronmap.operators.clustering.silhouette import (
    estimate_silhouettes,
    silhouette_samples,
)
from patronmap.operators.clustering.tiles import Tiling
from patronmap.plans import clusters, sweeps
from tests import brute_force, compare
from tests.builders import XY, to_pandas_by_customer, make_blobs, points_frame
from tests.laws import assert_best_silhouette_flagged


def test_silhouettes_match_hand_computed_values(spark):
    runs = np.transpose([[0, 0, 1, 1], [0, 0, 0, 5], [2, 2, 2, 2], [0, 0, -1, 1]])
    actual = to_pandas_by_customer(
        silhouette_samples(
            points_frame(spark, [[0], [1], [4], [6]], ["x"], runs), ["x"]
        )
    )
    pairs, with_singleton, single_cluster, with_noise = (
        actual[actual.run == run] for run in range(4)
    )
    assert pairs.silhouette.tolist() == pytest.approx([4 / 5, 3 / 4, 3 / 7, 7 / 11])
    assert (
        np.isnan(with_singleton.own_distance.iloc[3])
        and with_singleton.silhouette.iloc[3] == 0
    )
    assert (
        single_cluster.other_distance.isna().all()
        and single_cluster.silhouette.isna().all()
    )
    assert with_noise.silhouette.tolist() == pytest.approx([5 / 6, 4 / 5, 0])


@pytest.fixture(scope="module")
def labelled():
    """Return points with three labellings: a two-way split on x, a random one, and one with a singleton cluster."""
    points = make_blobs(2000, crowd=1000)
    singleton_labels = np.where(
        np.arange(len(points)) == np.abs(points - [4, 4]).sum(axis=1).argmin(),
        2,
        points[:, 0] > 40,
    )
    return points, np.transpose(
        [
            points[:, 0] > 0.5,
            np.random.default_rng(0).integers(4, size=len(points)),
            singleton_labels,
        ]
    )


def test_silhouettes_match_brute_force_with_many_blocks_and_duplicate_points(
    spark, labelled, monkeypatch
):
    monkeypatch.setattr(
        "patronmap.operators.clustering.silhouette.SITES_PER_BLOCK", 400
    )
    points, runs = labelled
    actual = to_pandas_by_customer(
        silhouette_samples(points_frame(spark, points, labels=runs), XY)
    )
    for run, labels in enumerate(runs.T):
        expected = brute_force.silhouettes(brute_force.distances(points), labels)
        assert actual[actual.run == run].silhouette.to_numpy() == pytest.approx(
            expected, abs=1e-12
        )


@pytest.mark.parametrize(
    "points",
    [
        pytest.param(make_blobs(4000) + 1e6, id="far field, far from the origin"),
        pytest.param(make_blobs(4000) * [1, 0], id="far field on a line"),
        pytest.param(
            np.random.default_rng(0).lognormal(0, 4, (2000, 8)).round(1),
            id="eight heavy-tailed features",
        ),
    ],
)
def test_optimised_distance_sums_match_brute_force(points):
    left, right = (
        distance_sums.Grouped(
            subset,
            1.0 + np.arange(len(subset)) % 3,
            np.arange(len(subset)) * 3 // len(subset),
        )
        for subset in (points[:-500], points[500:])
    )
    for actual, (source, target) in zip(
        distance_sums.mutual_sums(left, right), [(left, right), (right, left)]
    ):
        membership = (np.arange(3)[:, None] == target.groups) * target.weights
        assert actual == pytest.approx(
            membership @ brute_force.distances(target.points, source.points), rel=1e-11
        )


def test_distance_sums_are_exact_and_memory_bounded_for_dense_clusters():
    points = (
        np.random.default_rng(0).normal(size=(30_000, 3)) * 1e-6
        + np.arange(30_000)[:, None] % 2
    )
    left, right = (
        distance_sums.Grouped(subset, np.ones(len(subset)), np.zeros(len(subset), int))
        for subset in (points[:64], points)
    )
    tracemalloc.start()
    actual, _ = distance_sums.mutual_sums(left, right)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual[0] == pytest.approx(
        brute_force.distances(left.points, points).sum(axis=1), rel=1e-12
    )
    assert peak_bytes < 4 * 2**20


def test_close_pair_search_skips_well_separated_strips(monkeypatch):
    monkeypatch.setattr(
        distance_sums,
        "_redo_close_pairs",
        search_spy := Mock(wraps=distance_sums._redo_close_pairs),
    )
    plane_ids = np.arange(5120) // 256
    points = np.column_stack(
        [np.random.default_rng(0).random((len(plane_ids), 2)), plane_ids / 50]
    )
    grouped_points = distance_sums.Grouped(points, np.ones(len(points)), plane_ids)
    expected = (np.arange(20)[:, None] == plane_ids) @ brute_force.distances(
        points, points[::50]
    )
    for actual in distance_sums.mutual_sums(grouped_points, grouped_points):
        assert actual[:, ::50] == pytest.approx(expected, rel=1e-12)
    assert search_spy.call_count == 20


@pytest.fixture
def sent(monkeypatch):
    """Spy on `by_block`; its last call captures the DataFrame of payloads shuffled between blocks."""
    monkeypatch.setattr(
        "patronmap.operators.clustering.silhouette.by_block",
        spy := Mock(wraps=by_block),
    )
    return spy


def test_payload_size_is_bounded_by_total_cluster_count_across_runs(spark, sent):
    rng = np.random.default_rng(0)
    feature_cols = list("abcd")
    points = rng.normal(size=(600, 4))
    runs = rng.integers(-1, 3, size=(600, 6))
    actual = to_pandas_by_customer(
        silhouette_samples(
            points_frame(spark, points, feature_cols, runs), feature_cols
        )
    )
    for run, labels in enumerate(runs.T):
        expected = brute_force.silhouettes(
            brute_force.distances(points[labels >= 0]), labels[labels >= 0]
        )
        assert actual[actual.run == run].silhouette.to_numpy() == pytest.approx(
            expected, abs=1e-12
        )
    assert (
        max(len(decode(row.payload)) for row in sent.call_args.args[0].collect())
        == 6 * 3
    )


def test_2d_blocks_shuffle_less_than_one_sum_per_point_and_cluster(
    spark, sent, monkeypatch
):
    for module in ("blocks", "clustering.tiles"):
        monkeypatch.setattr(f"patronmap.operators.{module}.FAN_IN", 3)
    points, ks = make_blobs(5000), (2, 9, 17, 30)
    runs = np.transpose(
        [points[:, k % 2].argsort().argsort() * k // len(points) for k in ks]
    )
    actual_df = silhouette_samples(points_frame(spark, points, labels=runs), XY)
    distances = brute_force.distances(points)
    for run, scores in to_pandas_by_customer(actual_df).groupby("run").silhouette:
        assert scores.to_numpy() == pytest.approx(
            brute_force.silhouettes(distances, runs[:, run]), abs=1e-12
        )
    assert (
        sent.call_args.args[0].selectExpr("sum(length(payload))").first()[0]
        < 8 * len(points) * sum(ks) / 2
    )


@pytest.mark.parametrize(
    "scale, shift",
    [(1, 0), (1, 1e9), ([1, 0], 5)],
    ids=["plain", "far from the origin", "line"],
)
def test_patch_summary_grows_sublinearly_and_preserves_distance_sums(scale, shift):
    points = make_blobs(200_000) * scale + shift
    summary_sizes = []
    targets = points[points[:, 0] < shift - 2]
    sources = points[points[:, 0] >= shift - 2]
    box = distance_sums.ChebyshevBox(targets.min(axis=0), targets.max(axis=0))
    nearest_targets = targets[targets[:, 0].argsort()[-40:]]
    for sample in (sources[::10], sources):
        weights = 1.0 + np.arange(len(sample)) % 3
        patch = distance_sums.Patch(
            distance_sums.Grouped(sample, weights, np.zeros(len(sample), int))
        )
        summary = distance_sums.Grouped.joined(patch.seen_from(box))
        expected = brute_force.distances(nearest_targets, sample) @ weights
        assert brute_force.distances(
            nearest_targets, summary.points
        ) @ summary.weights == pytest.approx(expected, rel=1e-12)
        summary_sizes.append(len(summary.points))
    assert summary_sizes[1] < 3 * summary_sizes[0]


def test_silhouettes_match_brute_force_with_far_field_blocks_and_tree_aggregation(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "patronmap.operators.clustering.silhouette.SITES_PER_BLOCK", 150
    )
    for module in ("blocks", "clustering.tiles"):
        monkeypatch.setattr(f"patronmap.operators.{module}.FAN_IN", 3)
    monkeypatch.setattr(
        "patronmap.operators.clustering.silhouette.pack_placed",
        pack_spy := Mock(wraps=pack_placed),
    )
    points = np.random.default_rng(0).normal(size=(1800, 2)) + np.repeat(
        [[-60, 0], [0, 50], [70, -20]], 600, axis=0
    )
    points_frame(spark, points, ["embedding_x", "embedding_y"]).write.parquet(
        f"{tmp_path}/customer_points.parquet"
    )
    shutil.copyfile(
        f"{data_dir}/saved_models.parquet", tmp_path / "saved_models.parquet"
    )
    actual = to_pandas_by_customer(
        clusters.silhouette_samples(spark, str(tmp_path), "map_20")
    )
    expected = brute_force.silhouettes(
        brute_force.distances(points), actual.cluster.to_numpy()
    )
    assert actual.silhouette.to_numpy() == pytest.approx(expected, abs=1e-10)
    assigned_df, _, blocks = pack_spy.call_args.args
    assert (
        Tiling.of(assigned_df, ["embedding_x", "embedding_y"], blocks, runs=1)
        .is_far(0)
        .sum()
        >= 3
    )


def test_estimate_is_within_tolerance_with_singleton_cluster(spark, labelled):
    points, runs = labelled
    actual = sorted(
        estimate_silhouettes(
            points_frame(spark, points, labels=runs), XY, runs=3, cells=300
        ).collect()
    )
    expected = [
        brute_force.silhouettes(brute_force.distances(points), labels).mean()
        for labels in runs.T
    ]
    assert [(row.point_count, row.clusters_used) for row in actual] == [
        (len(points), k) for k in (2, 4, 3)
    ]
    assert [row.silhouette for row in actual] == pytest.approx(expected, abs=0.005)


def test_silhouette_estimate_on_sample_data(result):
    estimated = result(clusters.silhouette_estimate)
    exact = result(clusters.silhouette_by_model)
    assert estimated.clusters_used.tolist() == exact.clusters_used.tolist()
    assert estimated.silhouette.tolist() == pytest.approx(
        exact.silhouette.tolist(), abs=0.005
    )


def test_silhouette_profile_on_sample_data(result, stated, data_dir):
    model = (
        compare.read_table("saved_models", data_dir)
        .to_pandas()
        .set_index("model_name")
        .loc["rfm_returns"]
    )
    points = (
        stated("rfm_return_features")[model.features].to_numpy() - model.shifts
    ) / model.scales
    labels = brute_force.assign_nearest_centroid(points, np.stack(model.centroids))
    actual = result(clusters.silhouette_profile)
    scores = pd.Series(brute_force.silhouettes(brute_force.distances(points), labels))
    assert actual.cluster.tolist() == labels.tolist()
    assert actual.silhouette.to_numpy() == pytest.approx(scores.to_numpy(), abs=1e-12)
    assert (actual.position == scores.round(9).groupby(labels).rank("first") - 1).all()
    assert (actual.cluster_size == np.bincount(labels)[labels]).all()
    assert actual.cluster_mean.to_numpy() == pytest.approx(
        scores.groupby(labels).transform("mean").to_numpy()
    )
    assert actual.overall_mean.to_numpy() == pytest.approx(scores.mean())


def test_feature_silhouette_estimate_on_sample_data(result):
    (estimate,), exact = result(
        clusters.feature_silhouette_estimate
    ).itertuples(), result(clusters.silhouette_profile)
    assert estimate[1:4] == ("rfm_returns", len(exact), exact.cluster.nunique())
    assert estimate.silhouette == pytest.approx(exact.silhouette.mean(), abs=0.01)


def test_silhouette_panels_on_sample_data(result, stated):
    distances = brute_force.distances(
        stated("rfm_ticket_features").drop(columns="customer_id").to_numpy()
    )
    panels = result(sweeps.rfm_ticket_silhouette_panels).groupby("k")
    assert panels.cluster.nunique().tolist() == list(range(2, 12))
    for _, panel in panels:
        assert panel.silhouette.to_numpy() == pytest.approx(
            brute_force.silhouettes(distances, panel.cluster.to_numpy())
        )
        assert (
            panel.position
            == panel.silhouette.round(9).groupby(panel.cluster).rank("first") - 1
        ).all()


def test_model_comparison_matches_each_sweep_and_writes_score_matrix(
    spark, data_dir, result, tmp_path
):
    dbscan_results = result(sweeps.dbscan_grid_search)
    sweep_results = {
        "DBSCAN": dbscan_results[dbscan_results.best_for_k],
        "GMM": result(sweeps.gmm_silhouette_sweep),
        "H-Clustering": result(sweeps.ward_silhouette_sweep),
        "KMeans": result(sweeps.kmeans_silhouette_sweep),
    }
    by_algorithm = compare.to_pandas_by_key(
        sweeps.model_comparison(spark, data_dir, str(tmp_path)).toArrow()
    ).groupby("algorithm")
    score_matrix = {
        name: scores
        for name, *scores in spark.read.parquet(
            f"{tmp_path}/model_comparison"
        ).collect()
    }
    for name, expected in sweep_results.items():
        actual = by_algorithm.get_group(name)
        assert dict(zip(actual.k, actual.silhouette)) == dict(
            zip(expected.k, expected.silhouette)
        )
        assert score_matrix[name] == [
            dict(zip(expected.k, expected.silhouette)).get(k) for k in range(2, 21)
        ]
        assert_best_silhouette_flagged(actual)
