"""Tests that replacing distant points with proxy nodes preserves distance sums in dimensions other than 2D."""

from unittest.mock import Mock

import numpy as np
import pytest

from patronmap.functions import outlines
from patronmap.functions.distance_sums import Grouped
from patronmap.functions.outlines import ProxyPoints
from patronmap.operators.blocks import Blocks
from patronmap.operators.clustering.silhouette import silhouette_samples
from tests import brute_force
from tests.builders import to_pandas_by_customer, points_frame


def generate_customer_features(num_rows, dimensions):
    """Generate synthetic features: a wide-range amount, a day count, and narrow-range counts and amounts."""
    rng = np.random.default_rng(0)
    narrow_features = [
        (
            rng.uniform(size=num_rows) / 30**axis
            if axis % 2
            else rng.poisson(0.2, num_rows)
        )
        for axis in range(6)
    ]
    return np.column_stack(
        [
            rng.uniform(0, 5000, num_rows),
            rng.integers(40, size=num_rows),
            *narrow_features,
        ]
    )[:, :dimensions]


@pytest.mark.parametrize("dimensions, shift", [(1, 0), (3, 0), (3, 1e9)])
def test_proxy_points_grow_sublinearly_and_match_brute_force_sums_in_both_directions(
    dimensions, shift
):
    points = generate_customer_features(100_000, dimensions) + shift
    proxy_counts = []
    amounts = points[:, 0] - shift
    query_blocks = [
        points[(amounts > low) & (amounts <= low + 500)] for low in (3000, 4500)
    ]
    remaining_points = points[amounts <= 3000]
    lower_bounds, upper_bounds = (
        np.array([bound_fn(block, axis=0) for block in query_blocks])
        for bound_fn in (np.min, np.max)
    )
    for source_points in (remaining_points[::10], remaining_points):
        weights = 1.0 + np.arange(len(source_points)) % 3
        groups = np.arange(len(source_points)) * 2 // len(source_points)
        proxies = ProxyPoints(
            Grouped(source_points, weights, groups), lower_bounds, upper_bounds
        )
        sums = np.zeros((2, proxies.size))
        expected = np.zeros((2, len(source_points)))
        for block_id, block in enumerate(query_blocks):
            query_points, proxy_indices = block[
                block[:, 0].argsort()[:20]
            ], np.flatnonzero(proxies.seen_by(slice(block_id, block_id + 1)))
            block_proxies = proxies.sites().take(proxy_indices)
            proxy_distances, point_distances = (
                brute_force.distances(query_points, targets)
                for targets in (block_proxies.points, source_points)
            )
            for group in range(2):
                exact_sums = point_distances @ (weights * (groups == group))
                assert proxy_distances @ (
                    block_proxies.weights * (block_proxies.groups == group)
                ) == pytest.approx(exact_sums, rel=1e-12)
            sums[block_id, proxy_indices], expected[block_id] = proxy_distances.sum(
                axis=0
            ), point_distances.sum(axis=0)
        np.testing.assert_allclose(
            proxies.at_points(np.arange(proxies.size), sums), expected, rtol=1e-12
        )
        proxy_counts.append(np.count_nonzero(sums))
    assert proxy_counts[1] < 3 * proxy_counts[0]


def test_interpolation_expands_few_product_terms(monkeypatch):
    monkeypatch.setattr(
        outlines, "_products", products_spy := Mock(wraps=outlines._products)
    )
    points = np.random.default_rng(0).random((20_000, 3))
    query_point = np.array([[5.0, 0.5, 0.5]])
    proxies = ProxyPoints(
        Grouped(points, np.ones(len(points)), np.zeros(len(points), int)),
        query_point,
        query_point,
    )
    proxy_indices = np.flatnonzero(proxies.seen_by(slice(1)))
    nodes, weights, _ = proxies.sites().take(proxy_indices)
    node_distances, point_distances = (
        brute_force.distances(query_point, targets) for targets in (nodes, points)
    )
    assert node_distances @ weights == pytest.approx(point_distances.sum(), rel=1e-12)
    actual = proxies.at_points(proxy_indices, node_distances)
    assert (
        max(call.args[1].shape[1] for call in products_spy.call_args_list)
        < len(nodes) / 4
    )
    monkeypatch.setattr(outlines, "_PRODUCT_COST", 0)
    np.testing.assert_allclose(
        actual, proxies.at_points(proxy_indices, node_distances), rtol=1e-13
    )
    assert products_spy.call_args.args[1].shape[1] == len(nodes)


def test_banded_blocks_shuffle_less_than_full_replication(spark, monkeypatch):
    shuffle_bytes, original_meet = [], Blocks.meet

    def spy_meet(blocks, *args):
        shuffle_bytes.append(blocks.frame.selectExpr("sum(length(payload))").first()[0])
        return original_meet(blocks, *args)

    monkeypatch.setattr(Blocks, "meet", spy_meet)
    monkeypatch.setattr(
        "patronmap.operators.clustering.silhouette.SITES_PER_BLOCK", 500
    )
    monkeypatch.setattr("patronmap.operators.clustering.tiles.MIN_BANDS", 3)
    for module in ("blocks", "clustering.tiles"):
        monkeypatch.setattr(f"patronmap.operators.{module}.FAN_IN", 2)
    points = generate_customer_features(5000, 3)
    feature_cols = list("abc")
    points[::50] = points[0]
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
    full_replication_bytes = (
        10 * len(points) * (len(feature_cols) + len(run_labels.T) + 1) * 8
    )
    assert shuffle_bytes[0] < 0.6 * full_replication_bytes
