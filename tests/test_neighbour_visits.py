"""Tests for neighbour search when a block receives too many query points for a single task."""

import tracemalloc

import numpy as np
import pyarrow as pa

from patronmap.operators.embedding import neighbours
from patronmap.operators.embedding.metrics import Euclidean
from patronmap.operators.relational import create_literal_table
from tests.builders import points_frame


def test_large_query_groups_are_split_without_losing_neighbours(spark, monkeypatch):
    # In eight dimensions, nearly every block is within every point's search radius.
    feature_cols = list("abcdefgh")
    points = np.random.default_rng(0).random((120, 8))
    schema = ", ".join(
        ["customer_id bigint", *(f"{name} double" for name in feature_cols)]
    )
    customers_df = create_literal_table(
        spark,
        [(customer_id, *point) for customer_id, point in enumerate(points.tolist())],
        schema,
    )
    original_in_visits = neighbours._in_visits
    splits = []

    def spy_in_visits(*args):
        splits.append(original_in_visits(*args))
        return splits[-1]

    monkeypatch.setattr(neighbours, "_in_visits", spy_in_visits)
    actual = (
        neighbours.find_nearest_neighbours(
            customers_df, Euclidean(feature_cols), 5, sites_per_block=20
        )
        .lists()
        .collect()
    )
    expected = np.linalg.norm(points[:, None] - points, axis=2).argsort(axis=1)[:, 1:6]
    assert [row.neighbour_ids for row in sorted(actual)] == expected.tolist()
    query_points = splits[0][0].toPandas()
    assert (
        query_points.visit.value_counts().max()
        <= 60
        < query_points.host.value_counts().max()
    )


def test_neighbour_lists_are_merged_across_arrow_batches(spark):
    session = spark.newSession()
    feature_cols = list("abcdefgh")
    points = np.random.default_rng(0).random((120, 8))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    actual = neighbours.find_nearest_neighbours(
        points_frame(session, points, feature_cols),
        Euclidean(feature_cols),
        5,
        sites_per_block=30,
    )
    expected = np.linalg.norm(points[:, None] - points, axis=2).argsort(axis=1)[:, 1:6]
    assert [
        row.neighbour_ids for row in sorted(actual.lists().collect())
    ] == expected.tolist()


def test_search_memory_is_bounded_when_all_distances_tie():
    # All pairwise distances are equal when rounded to six decimal places.
    block_points = pa.table(
        {
            "customer_id": np.arange(2000),
            "x": np.arange(2000) * 1e-10,
            "host": [0] * 2000,
        }
    )
    query_points = block_points.append_column("block", [[1] * 2000]).append_column(
        "reach", [[1.0] * 2000]
    )
    tracemalloc.start()
    actual = neighbours._LocalSearch(
        Euclidean(["x"]), k=3, slack=0.0, space=None
    ).on_visit(query_points, block_points)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual["neighbour_ids"].to_pylist() == [
        [1, 2, 3],
        [0, 2, 3],
        [0, 1, 3],
        *[[0, 1, 2]] * 1997,
    ]
    assert peak_bytes < 32 * 2**20
