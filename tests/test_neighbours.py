"""Tests for nearest-neighbour search, the neighbour graph and the resulting 2D embeddings."""

import numpy as np
import pytest

from patronmap.operators.embedding.forest import Forest
from patronmap.operators.embedding.graph import compute_directed_weights
from patronmap.operators.embedding.layout import LayoutSettings, compute_layout
from patronmap.operators.embedding.metrics import Euclidean, LeafMismatch
from patronmap.operators.embedding.neighbours import find_nearest_neighbours
from patronmap.plans import similarity
from tests import brute_force
from tests.builders import XY, to_pandas_by_customer, make_blobs, points_frame

LEAF = (None, None, None, None)


def assert_exact_neighbours(actual, distance_matrix, k):
    neighbour_lists = to_pandas_by_customer(actual.lists())
    expected = brute_force.neighbour_order(distance_matrix.round(6))[:, :k]
    assert np.stack(neighbour_lists.neighbour_ids).tolist() == expected.tolist()
    assert np.stack(neighbour_lists.distances) == pytest.approx(
        np.take_along_axis(distance_matrix, expected, axis=1)
    )


@pytest.mark.parametrize(
    "points",
    [
        pytest.param(
            np.vstack([make_blobs(900, crowd=450), [[1e12, 0]]]),
            id="a crowd of copies and an outlier",
        ),
        pytest.param(
            np.random.default_rng(1).integers(12, size=(600, 2)) / 10,
            id="ties everywhere",
        ),
        pytest.param(
            np.array([[0, 0], [0, 0], [3, 4]]), id="fewer customers than neighbours"
        ),
    ],
)
def test_feature_neighbours_across_many_blocks(spark, points):
    actual = find_nearest_neighbours(
        points_frame(spark, points), Euclidean(XY), 7, sites_per_block=80
    )
    assert_exact_neighbours(actual, brute_force.distances(points), 7)


def test_leaf_neighbours_across_many_blocks_and_trees(spark):
    points = make_blobs(700, crowd=200)
    thresholds = np.random.default_rng(4).choice(points, 300)
    trees = {
        tree_id: [("x", x, 1, 2), LEAF, ("y", y, 3, 4), LEAF, LEAF]
        for tree_id, (x, y) in enumerate(thresholds)
    }
    leaves = np.where(
        points[:, :1] <= thresholds[:, 0],
        1,
        np.where(points[:, 1:] <= thresholds[:, 1], 3, 4),
    )
    metric = LeafMismatch(Forest.from_trees(trees))
    actual = find_nearest_neighbours(
        points_frame(spark, points), metric, 5, sites_per_block=80
    )
    assert_exact_neighbours(actual, brute_force.count_leaf_mismatches(leaves), 5)


def test_slack_bounds_approximation_error(spark):
    points = np.random.default_rng(6).lognormal(size=(2500, 4))
    feature_cols = list("abcd")
    actual = find_nearest_neighbours(
        points_frame(spark, points, feature_cols),
        Euclidean(feature_cols),
        20,
        slack=0.5,
    )
    distances = np.stack(to_pandas_by_customer(actual.lists()).distances)
    exact_distances = np.sort(brute_force.distances(points))[:, 1:21]
    assert (distances <= 1.5 * exact_distances + 1e-6).all()
    assert (distances <= exact_distances[:, -1:] + 1e-9).mean() > 0.95


@pytest.mark.parametrize(
    "row",
    [[1, 2, 3, 4, 5, 6, 7], [0, 0, 1e-9, 5, 5, 5, 1e9], [2, 2, 2, 3, 4, 5, 6], [1, 2]],
)
def test_directed_weights(row):
    row = np.array(row, dtype=float)
    assert compute_directed_weights(row[None], np.log2(7))[0] == pytest.approx(
        brute_force.fuzzy_weights(row, np.log2(7))
    )


def test_layout_preserves_neighbourhoods_and_is_deterministic(spark):
    rng = np.random.default_rng(7)
    feature_cols = list("abcde")
    points = np.vstack(
        [
            rng.normal(size=(600, 5)) + 8 * rng.integers(2, size=(600, 5)),
            np.zeros((60, 5)),
        ]
    )
    points_df = points_frame(spark, points, feature_cols)
    embedding, repartitioned_embedding = (
        to_pandas_by_customer(
            compute_layout(
                find_nearest_neighbours(df, Euclidean(feature_cols), 7),
                LayoutSettings(),
            )
        ).to_numpy()[:, 1:]
        for df in (points_df, points_df.repartition(3))
    )
    assert np.array_equal(embedding, repartitioned_embedding)
    assert (
        brute_force.trustworthiness(brute_force.distances(points), embedding, 7) > 0.95
    )


def test_single_customer_gets_finite_coordinates(spark):
    neighbours = find_nearest_neighbours(
        points_frame(spark, [[1, 2]]), Euclidean(XY), 7
    )
    assert np.isfinite(
        compute_layout(neighbours, LayoutSettings(steps=1)).collect()
    ).tolist() == [[True] * 3]


@pytest.fixture(scope="module")
def gaps_of(stated):
    """Return a function that computes the pairwise distance matrix for the sample customers in a SQL statement's result."""

    def compute_distance_matrix(source):
        table = stated(source)
        if source == "forest_leaves":
            return brute_force.count_leaf_mismatches(
                table.pivot(index="customer_id", columns="tree_id").to_numpy()
            )
        return brute_force.distances(table.drop(columns="customer_id").to_numpy(float))

    return compute_distance_matrix


@pytest.mark.parametrize(
    "query, source, k, least_recall",
    [
        (similarity.feature_neighbours, "rfm_ticket_features", 7, 1),
        (similarity.leaf_neighbours, "forest_leaves", 15, 1),
        (similarity.approx_feature_neighbours, "minmax_scale", 80, 0.95),
        (similarity.approx_leaf_neighbours, "forest_leaves", 15, 0.95),
    ],
)
def test_recall_on_sample_data(result, gaps_of, query, source, k, least_recall):
    actual = result(query)
    distance_matrix = gaps_of(source)
    neighbour_indices = np.searchsorted(
        actual.customer_id.unique(), actual.neighbour_id
    ).reshape(len(distance_matrix), k)
    assert not actual.duplicated(["customer_id", "neighbour_id"]).any()
    assert (actual.customer_id != actual.neighbour_id).all()
    assert (
        np.take_along_axis(distance_matrix, neighbour_indices, axis=1)
        <= np.partition(distance_matrix, k)[:, [k]] + 1e-6
    ).mean() >= least_recall


def test_fuzzy_graph_weights_on_sample_data(result):
    expected = {}
    for customer_id, group in result(similarity.feature_neighbours).groupby(
        "customer_id"
    ):
        for neighbour_id, weight in zip(
            group.neighbour_id,
            brute_force.fuzzy_weights(group.distance.to_numpy(), np.log2(7)),
        ):
            edge = min(customer_id, neighbour_id), max(customer_id, neighbour_id)
            expected[edge] = 1 - (1 - expected.get(edge, 0)) * (1 - weight)
    actual = (
        result(similarity.fuzzy_neighbour_graph)
        .set_index(["customer_id", "neighbour_id"])
        .weight.to_dict()
    )
    assert actual == pytest.approx(
        {edge: weight for edge, weight in expected.items() if weight >= 1e-6}
    )


@pytest.mark.parametrize(
    "query, source, k, least",
    [
        (similarity.embed_features_2d, "rfm_ticket_features", 7, 0.9),
        (similarity.embed_scaled_features_2d, "minmax_scale", 15, 0.9),
        (similarity.embed_leaves_2d, "forest_leaves", 15, 0.85),
    ],
)
def test_embedding_trustworthiness_on_sample_data(
    result, gaps_of, query, source, k, least
):
    embedding = result(query)[["embedding_x", "embedding_y"]].to_numpy()
    assert brute_force.trustworthiness(gaps_of(source), embedding, k) >= least
