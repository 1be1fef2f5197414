"""Connected components of a graph, each labelled with its minimum node id."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.arrays import column_to_numpy
from patronmap.operators.relational import join_lookup
from patronmap.workspace import materialise

# Maximum number of edges processed by a single task.
EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, group_columns: Sequence[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of every `node` in the edge list (`a`, `b`), treating each group as a separate graph.

    Until the edges fit in a single task, each node is contracted into the neighbour that comes first in a
    random order, which shrinks the graph geometrically (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    edges = materialise(edges.select(*group_columns, "a", "b"))
    contractions: list[DataFrame] = []
    while edges.count() > edges_per_task:
        neighbours = edges.selectExpr(
            *group_columns, "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        leader_expr = F.expr(
            f"min_by(other, xxhash64(other, {len(contractions)})) AS leader"
        )
        leaders = materialise(
            neighbours.groupBy(*group_columns, "node").agg(leader_expr)
        )
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            with_leader = join_lookup(
                edges,
                leaders.withColumnRenamed("node", endpoint),
                [*group_columns, endpoint],
            )
            edges = with_leader.withColumn(endpoint, F.col("leader")).drop("leader")
        edges = materialise(
            edges.filter("a != b")
            .selectExpr(*group_columns, "least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    components = materialise(local_connected_components(edges, group_columns))
    if not contractions:
        return components
    for leaders in reversed(contractions):
        resolved = join_lookup(
            leaders,
            components.withColumnRenamed("node", "leader"),
            [*group_columns, "leader"],
            "left",
        )
        components = materialise(
            resolved.selectExpr(
                *group_columns, "node", "coalesce(component, leader) AS component"
            )
        )
    labels = materialise(
        components.groupBy(*group_columns, "component").agg(F.min("node").alias("name"))
    )
    return join_lookup(components, labels, [*group_columns, "component"]).selectExpr(
        *group_columns, "node", "name AS component"
    )


def local_connected_components(
    edges: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Like `connected_components`, but each graph must fit in a single task."""

    def label_components(graph: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [column_to_numpy(graph, "a"), column_to_numpy(graph, "b")],
            return_inverse=True,
        )
        keys = {name: pa.repeat(graph[name][0], len(nodes)) for name in group_columns}
        return pa.table(
            {
                **keys,
                "node": nodes,
                "component": nodes[
                    min_reachable_nodes(len(nodes), endpoints.reshape(2, -1))
                ],
            }
        )

    schema = (
        f"{edges.select(*group_columns).schema.toDDL()}, node bigint, component bigint"
    )
    return edges.groupBy(*group_columns).applyInArrow(label_components, schema)


def min_reachable_nodes(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for nodes 0 to `num_nodes` - 1. `endpoints` has shape (2, number of edges)."""
    roots = np.arange(num_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return roots
