"""Tests that bitset leaf comparison gives the same mismatch counts as per-tree comparison."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from patronmap.operators.embedding import metrics
from patronmap.operators.embedding.forest import Forest


def random_metric(num_trees, num_thresholds):
    """Build a metric over random full trees with seven splits, each on one of three features at a multiple of 1 / `num_thresholds`."""
    rng = np.random.default_rng(0)

    def build_tree():
        splits = [
            (
                "abc"[rng.integers(3)],
                rng.integers(num_thresholds) / num_thresholds,
                2 * i + 1,
                2 * i + 2,
            )
            for i in range(7)
        ]
        return splits + [(None,) * 4] * 8

    return metrics.LeafMismatch(
        Forest.from_trees({tree_id: build_tree() for tree_id in range(num_trees)})
    )


def traverse_trees(metric, points):
    """Return the leaf node indices and leaf signature of each point."""
    nodes = metric.forest.trees.leaves(points)
    leaves = (nodes - metric.forest.trees.roots).astype(np.uint16)
    return nodes, metric.read(pa.table({"leaves": [row.tobytes() for row in leaves]}))


@pytest.mark.parametrize("trees, cuts", [(5, 4), (64, 20), (300, 20), (300, 200)])
def test_large_candidate_set_avoids_per_tree_comparison(monkeypatch, trees, cuts):
    metric = random_metric(trees, cuts)
    points = np.random.default_rng(1).uniform(-0.1, 1.1, (2000, 3)).round(2)
    points[::7, 1] = np.nan
    nodes, signatures = traverse_trees(metric, points)
    expected = (nodes[:30, None] != nodes).sum(axis=2)
    assert (metric.distances(signatures[:30], signatures[:5]) == expected[:, :5]).all()
    monkeypatch.setattr(metrics, "_unequal_leaves", Mock(side_effect=AssertionError))
    assert (metric.distances(signatures[:30], signatures) == expected).all()


@pytest.mark.parametrize("trees, cuts", [(5, 4), (300, 200)])
def test_gaps_counts_leaves_disjoint_from_bounding_box(trees, cuts):
    metric = random_metric(trees, cuts)
    rng = np.random.default_rng(1)
    nodes, signatures = traverse_trees(metric, rng.random((30, 3)))
    box_bounds = np.sort(rng.random((2, 50, 3)), axis=0)
    forest = metric.forest.trees
    ranks = np.dstack(
        [
            np.unique(forest.cuts[forest.axes == axis]).searchsorted(
                box_bounds[..., axis]
            )
            for axis in range(3)
        ]
    )
    leaf_lower, leaf_upper = (bounds[nodes][:, :, None] for bounds in forest.boxes(3))
    expected = (
        ((leaf_lower >= box_bounds[1]) | (leaf_upper < box_bounds[0]))
        .any(axis=3)
        .sum(axis=1)
    )
    assert (metric.gaps(signatures, *ranks.astype(float)) == expected).all()
    assert not metric.gaps(
        signatures, np.full((1, 3), -np.inf), np.full((1, 3), np.inf)
    ).any()


def test_trees_without_splits_give_zero_distances():
    metric = metrics.LeafMismatch(
        Forest.from_trees({tree_id: [(None,) * 4] for tree_id in range(3)})
    )
    signatures = metric.read(pa.table({"leaves": [bytes(6)] * 4}))
    assert metric.distances(signatures, signatures).tolist() == [[0] * 4] * 4
    assert metric.gaps(signatures, *np.zeros((2, 1, 0))).tolist() == [[0]] * 4
