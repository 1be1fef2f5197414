"""Tests for Gaussian mixture EM convergence and likelihood against a reference implementation."""

import numpy as np
import pytest

from patronmap.operators.clustering.mixture import MixtureSettings, fit_mixture
from patronmap.plans import clusters, sweeps
from tests import brute_force
from tests.builders import XY, points_frame
from tests.laws import assert_best_silhouette_flagged


def test_recovers_known_components_including_duplicate_points(spark):
    rng = np.random.default_rng(3)
    correlated_points = rng.multivariate_normal([-20, 0], [[4, 1.8], [1.8, 1]], 3000)
    components = [
        correlated_points,
        rng.normal(size=(1000, 2)),
        np.full((2000, 2), 30.0),
    ]
    mixture = fit_mixture(
        points_frame(spark, np.concatenate(components)), XY, 3, MixtureSettings()
    ).mixture
    assert mixture.weights == pytest.approx([1 / 2, 1 / 6, 1 / 3])
    assert mixture.covariances == pytest.approx(
        np.array([np.cov(points.T, ddof=0) + 1e-6 * np.eye(2) for points in components])
    )


def test_too_few_distinct_points_raises(spark):
    with pytest.raises(ValueError, match="fewer than 3 distinct"):
        fit_mixture(
            points_frame(spark, [[0, 0], [0, 0], [1, 1]]), XY, 3, MixtureSettings()
        )


def test_soft_clusters_on_sample_data(result, stored_map):
    actual = result(clusters.gmm_cluster)
    points = stored_map[1]
    probabilities = np.stack(actual.probabilities)
    updated_probabilities, updated_log_density = brute_force.reestimated_posterior(
        points, probabilities
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (actual.cluster == probabilities.argmax(axis=1)).all()
    assert (
        np.abs(updated_probabilities - probabilities).mean() < 0.02
        and np.abs(updated_log_density - actual.log_density).mean() < 0.1
    )

    def compute_reference_log_likelihood(seed):
        responsibilities = np.eye(5)[brute_force.single_kmeans(points, 5, seed)]
        for _ in range(40):
            responsibilities, log_density = brute_force.reestimated_posterior(
                points, responsibilities
            )
        return log_density.mean()

    assert (
        actual.log_density.mean()
        >= np.median([compute_reference_log_likelihood(seed) for seed in range(9)])
        - 0.05
    )


def test_sweep_on_sample_data(result, stored_map):
    actual = result(sweeps.gmm_silhouette_sweep)
    points = stored_map[1]
    distance_matrix = brute_force.distances(points)
    assert actual.k.tolist() == list(range(2, 21))
    for row in actual.itertuples():
        components = np.stack(row.components)
        covariances = components[:, [3, 4, 4, 5]].reshape(-1, 2, 2)
        responsibilities, log_density = brute_force.mixture_posterior(
            points, components[:, 0], components[:, 1:3], covariances
        )
        assert (
            components[:, 0].sum() == pytest.approx(1)
            and (np.linalg.eigvalsh(covariances) > 0).all()
        )
        assert row.log_likelihood == pytest.approx(log_density.mean())
        assert (
            brute_force.reestimated_posterior(points, responsibilities)[1].mean()
            < row.log_likelihood + 0.02
        )
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(
                distance_matrix, responsibilities.argmax(axis=1)
            ).mean(),
            abs=1e-10,
        )
    assert_best_silhouette_flagged(actual)
