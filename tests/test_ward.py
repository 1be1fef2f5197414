"""Tests that blockwise Ward trees match brute-force greedy merging of the lowest-cost pair."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from patronmap.operators.clustering.ward import (
    _find_nearest_candidates,
    approximate_cuts,
    build_ward_tree,
)
from patronmap.plans import clusters, sweeps
from tests import brute_force
from tests.builders import XY, to_pandas_by_customer, make_blobs, points_frame
from tests.laws import assert_best_silhouette_flagged

LATTICE = np.random.default_rng(5).permutation(
    np.mgrid[:16, :16].reshape(2, -1).T * 720.0
)


@pytest.mark.parametrize(
    "points, clusters_per_block",
    [
        pytest.param(make_blobs(1200, crowd=500), 150, id="several passes"),
        pytest.param(LATTICE, 64, id="ties everywhere"),
        pytest.param(
            np.array([[0, 0], [4, 0], [0, 0], [4, 0], [0, 0], [9, 9], [4, 0]]),
            64,
            id="copies at the top",
        ),
        pytest.param(np.array([[1, 1]]), 64, id="one point"),
    ],
)
def test_tree_and_cuts_match_brute_force(spark, points, clusters_per_block):
    merges = brute_force.ward_merges(points)
    ks = [2, 5, 40]
    tree = build_ward_tree(points_frame(spark, points), XY, max(ks), clusters_per_block)
    assert np.ravel(tree.last_merges) == pytest.approx(
        np.ravel(merges[::-1][: max(ks) - 1])
    )
    labels = np.stack(to_pandas_by_customer(tree.cut(ks)).labels)
    assert labels.T.tolist() == [
        brute_force.ward_labels(merges, k).tolist() for k in ks
    ]
    assert tree.sizes() == np.bincount(labels[:, -1]).tolist()


def test_long_chain_merges_across_blocks_with_bounded_block_size(spark):
    points = np.column_stack([1.03 ** np.arange(120), np.zeros(120)])
    merges = brute_force.ward_merges(points)
    tree = build_ward_tree(points_frame(spark, points), XY, 120, 30)
    assert np.ravel(tree.last_merges) == pytest.approx(np.ravel(merges[::-1]))
    assert (
        np.concatenate(to_pandas_by_customer(tree.cut([7])).labels).tolist()
        == brute_force.ward_labels(merges, 7).tolist()
    )
    block_sizes = [
        size
        for clusters_df in tree.passes
        for _, size in clusters_df.groupBy("block").count().collect()
    ]
    assert len(tree.passes) > 2 and max(block_sizes) <= 1.5 * 30


def test_nearest_candidate_search_is_memory_bounded_for_large_block():
    points = make_blobs(60_000)
    block = pa.table(
        {
            "customer_id": np.arange(len(points)),
            "size": [1] * len(points),
            **dict(zip(XY, points.T)),
        }
    )
    tracemalloc.start()
    nearest, _ = _find_nearest_candidates(block[:100], block, XY)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        nearest.tolist()
        == brute_force.distances(points[:100], points)
        .argpartition(1, axis=1)[:, 1]
        .tolist()
    )
    assert peak_bytes < 8 * 2**20


def assert_close_to_exact(points, merges, coarse_labels, fine_labels):
    assert (
        len(set(zip(coarse_labels, fine_labels))) == len(set(fine_labels)) == 20
        and len(set(coarse_labels)) == 5
    )
    for k, labels in ((5, coarse_labels), (20, fine_labels)):
        assert brute_force.wss(points, labels) <= 1.25 * brute_force.wss(
            points, brute_force.ward_labels(merges, k)
        )


def test_approximate_cuts_are_nested_with_wss_close_to_exact(spark):
    points = make_blobs(1500, crowd=500)
    labels = np.stack(
        to_pandas_by_customer(
            approximate_cuts(points_frame(spark, points), XY, [5, 20], cells=200)
        ).labels
    )
    assert_close_to_exact(points, brute_force.ward_merges(points), *labels.T)


@pytest.fixture(scope="module")
def map_merges(stored_map):
    return brute_force.ward_merges(stored_map[1])


def test_ward_cluster_on_sample_data(result, map_merges):
    actual = result(clusters.ward_cluster)
    labels = brute_force.ward_labels(map_merges, 5)
    assert actual.cluster.tolist() == labels.tolist()
    assert actual.cluster_size.tolist() == np.bincount(labels)[labels].tolist()


def test_ward_merge_table_on_sample_data(result, stored_map, map_merges):
    ids = stored_map[0]
    expected = [
        (clusters_left, ids[a], ids[b], *rest)
        for clusters_left, (a, b, *rest) in enumerate(map_merges[:-20:-1], 1)
    ]
    actual = result(clusters.ward_merge_table).sort_values("clusters_left")
    assert actual.to_numpy() == pytest.approx(np.array(expected), rel=1e-9)


def test_approx_ward_cluster_on_sample_data(result, stored_map, map_merges):
    actual = result(clusters.approx_ward_cluster)
    assert_close_to_exact(
        stored_map[1],
        map_merges,
        actual.cluster_5.to_numpy(),
        actual.cluster_20.to_numpy(),
    )


def test_ward_silhouette_sweep_on_sample_data(result, stored_map, map_merges):
    actual = result(sweeps.ward_silhouette_sweep)
    distances = brute_force.distances(stored_map[1])
    assert actual.k.tolist() == list(range(2, 21))
    for row in actual.itertuples():
        labels = brute_force.ward_labels(map_merges, row.k)
        assert (row.smallest_cluster, row.largest_cluster) == (
            np.bincount(labels).min(),
            np.bincount(labels).max(),
        )
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(distances, labels).mean(), abs=1e-10
        )
    assert_best_silhouette_flagged(actual)
