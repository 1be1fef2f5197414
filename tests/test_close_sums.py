"""Tests that distance sums between adjacent sets and within a set match brute force while evaluating far fewer pairs."""

from unittest.mock import Mock

import numpy as np
import pytest

from patronmap.functions.close_sums import close_sums
from patronmap.functions.distance_sums import Grouped, mutual_sums
from patronmap.operators.clustering.silhouette import silhouette_samples
from tests import brute_force
from tests.builders import to_pandas_by_customer, points_frame
from tests.test_outlines import generate_customer_features


def make_skewed_groups(points):
    """Weight the points and split them along the first axis into three groups of very unequal size."""
    indices = np.arange(len(points))
    return Grouped(
        points[points[:, 0].argsort()],
        1.0 + indices % 3,
        np.digitize(indices, [1, len(points) // 4]),
    )


def assert_sums_match_reference(actual, targets, sources):
    membership = (np.arange(3)[:, None] == sources.groups) * sources.weights
    expected = membership @ brute_force.distances(sources.points, targets.points[::97])
    np.testing.assert_allclose(actual[:, ::97], expected, rtol=1e-12)


@pytest.fixture
def distances_taken(monkeypatch):
    monkeypatch.setattr(
        "patronmap.functions.close_sums.mutual_sums", spy := Mock(wraps=mutual_sums)
    )
    return lambda: sum(
        len(left.points) * len(right.points) for (left, right), _ in spy.call_args_list
    )


@pytest.mark.parametrize("dimensions, shift", [(1, 0), (3, 0), (3, 1e9), (8, 0)])
def test_adjacent_set_sums_skip_most_pairwise_distances(
    distances_taken, dimensions, shift
):
    points = generate_customer_features(40_000, dimensions)
    left, right = (
        make_skewed_groups(points[mask] + shift)
        for mask in (points[:, 0] < 2500, points[:, 0] >= 2500)
    )
    sums_to_right, sums_to_left = close_sums(left, right)
    assert_sums_match_reference(sums_to_right, left, right)
    assert_sums_match_reference(sums_to_left, right, left)
    assert distances_taken() < len(left.points) * len(right.points) / 4


def test_within_set_sums_skip_most_pairwise_distances(distances_taken):
    grouped = make_skewed_groups(generate_customer_features(24_000, 3))
    assert_sums_match_reference(close_sums(grouped, grouped)[0], grouped, grouped)
    assert distances_taken() < len(grouped.points) ** 2 / 4


def test_duplicate_points_and_outliers_are_counted_once():
    points = np.random.default_rng(0).lognormal(0, 4, (9000, 4)).round(1)
    points[:4000] = points[0]
    grouped = make_skewed_groups(points)
    assert_sums_match_reference(close_sums(grouped, grouped)[0], grouped, grouped)


def test_silhouettes_from_bisected_blocks_match_brute_force(spark, monkeypatch):
    for name, value in {
        "FEW_PAIRS": 0,
        "FEW_POINTS": 150,
        "_MEETING_COST": 0,
        "_SITE_COST": 0,
    }.items():
        monkeypatch.setattr(f"patronmap.functions.close_sums.{name}", value)
    points = generate_customer_features(4000, 3)
    feature_cols = list("abc")
    run_labels = np.transpose(
        [points[:, 0] // 1800, np.where(points[:, 2] > 1, -1, points[:, 0] // 2600)]
    ).astype(int)
    actual = to_pandas_by_customer(
        silhouette_samples(
            points_frame(spark, points, feature_cols, run_labels), feature_cols
        )
    )
    for run, labels in enumerate(run_labels.T):
        expected = brute_force.silhouettes(
            brute_force.distances(points[labels >= 0]), labels[labels >= 0]
        )
        assert actual[actual.run == run].silhouette.to_numpy() == pytest.approx(
            expected, abs=1e-12
        )
