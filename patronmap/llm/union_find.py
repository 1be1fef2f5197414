"""Distributed union-find using only DataFrame operations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.llm.staging import store
from patronmap.operators.relational import join_lookup

EDGES_PER_TASK = 200_000


def union_edges(input_edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Union the endpoints `a` and `b` of every edge, and return a materialised mapping from `node` to `root`.

    A root is the minimum node in its set and has no row of its own. Pass a previous result as `forest` to extend it.

    Each iteration attaches every root to the minimum of its smaller neighbours, compresses paths and remaps edges to
    the new roots. The number of roots with edges at least halves every two iterations. High-degree nodes add no
    extra cost: minima are aggregated before the shuffle, and lookup joins are broadcast or salted.
    """
    forests = [] if forest is None else [forest]
    edges = store(_resolve_edges_to_roots(input_edges, forest), "links")
    max_tasks = 1 if forest is None else _get_task_count(forest.count())
    while edge_count := edges.count():
        num_tasks = _get_task_count(edge_count)
        parents = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        forests.append(
            _compress_paths(store(parents.coalesce(num_tasks), "hooks"), num_tasks)
        )
        edges = store(
            _resolve_edges_to_roots(edges, forests[-1]).coalesce(num_tasks), "links"
        )
        max_tasks = max(max_tasks, num_tasks)
    if not forests:
        return edges.toDF("node", "root")
    return (
        forests[0]
        if len(forests) == 1
        else _compress_paths(reduce(DataFrame.unionByName, forests), max_tasks)
    )


def with_root(
    df: DataFrame, forest: DataFrame, node_column: str, root_column: str = "root"
) -> DataFrame:
    """Set `root_column` to the root of `node_column`. A node that is not in the forest is its own root."""
    joined = join_lookup(
        df,
        forest.selectExpr(f"node AS {node_column}", "root AS found_root"),
        [node_column],
        "left",
    )
    return joined.withColumn(root_column, F.coalesce("found_root", node_column)).drop(
        "found_root"
    )


def _resolve_edges_to_roots(edges: DataFrame, forest: DataFrame | None) -> DataFrame:
    if forest is not None:
        edges = with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compress_paths(forest: DataFrame, num_tasks: int) -> DataFrame:
    """Replace each node's parent with its grandparent (pointer jumping) until every node points to a root."""
    while True:
        with_grandparent = join_lookup(
            forest, forest.selectExpr("node AS root", "root AS above"), ["root"], "left"
        )
        if with_grandparent.filter("above IS NOT NULL").isEmpty():
            return forest
        forest = store(
            with_grandparent.selectExpr(
                "node", "coalesce(above, root) AS root"
            ).coalesce(num_tasks),
            "forest",
        )


def _get_task_count(edge_count: int) -> int:
    return edge_count // EDGES_PER_TASK + 1
