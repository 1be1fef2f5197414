"""Invariants that fitted models must satisfy regardless of random initialisation."""

import numpy as np

from tests import brute_force


def assert_kmeans_quality(points, labels, k, rival=np.median, spread_out=True):
    """Assert that no cluster is empty, the fit has converged, and its WSS is at most 5% above a baseline.

    `rival` aggregates the WSS of independent fits into the baseline; `spread_out` initialises them with k-means++.
    """
    assert sorted(set(labels)) == list(range(k))
    assert (
        brute_force.assign_nearest_centroid(
            points, brute_force.cluster_means(points, labels)
        )
        == labels
    ).mean() >= 0.99
    reference_wss = [
        brute_force.wss(points, brute_force.single_kmeans(points, k, seed, spread_out))
        for seed in range(21)
    ]
    assert brute_force.wss(points, labels) <= 1.05 * rival(reference_wss)


def assert_best_silhouette_flagged(scores, flag_column="is_best"):
    """Assert that only the first row with the highest silhouette score is flagged."""
    assert scores.index[scores[flag_column]].tolist() == [
        scores.silhouette.round(9).idxmax()
    ]
