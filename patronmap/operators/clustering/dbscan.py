"""Exact 2D DBSCAN for many parameter combinations at once, using joins between neighbouring grid cells.

Cells are sized so that any two points in a cell are within `eps` of each other (Gan and Tao, 2015). A *dense*
cell has at least `max(min_samples)` points. These are all connected core points, so the cell collapses to a
single graph node regardless of its size. Only points in the remaining *sparse* cells become individual nodes
and are compared with their neighbours, which keeps the cost linear in the number of points.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronmap.operators.clustering.components import connected_components
from patronmap.operators.relational import join_lookup, spread, with_position
from patronmap.workspace import materialise

NOISE = -1

# Approximate row limit per task. Each point explodes to one row per radius, all within the same task.
ROWS_PER_TASK = 500_000

# A cell's side is just under eps / sqrt(2), so points within eps are at most two cells apart.
_CELL_SIDE = "(0.707D * eps)"
_CELL_KEY = ["eps", "cell_x", "cell_y"]
_PARAM_COLUMNS = ["eps", "min_samples"]

# Strips per axis used to subdivide a bounding box when verifying a candidate pair.
_STRIPS = 16


def dbscan(
    points: DataFrame,
    columns: Sequence[str],
    radii: Sequence[float],
    min_samples: Sequence[int],
) -> DataFrame:
    """Return one row per point and `eps` in `radii`, with `labels` and `is_core` arrays aligned to `min_samples`.

    A point is core if at least `min_samples` points, itself included, lie within `eps`. Clusters are
    numbered in order of the minimum `customer_id` of their core points. A non-core point gets the lowest
    cluster label among the core points within `eps`, or `NOISE` if there are none.
    """
    x, y = columns
    dense_threshold = max(min_samples)
    coordinates = materialise(
        points.selectExpr("customer_id", f"{x} AS x", f"{y} AS y")
    )
    gridded_points = (
        spread(
            coordinates,
            min_tasks=math.ceil(coordinates.count() * len(radii) / ROWS_PER_TASK),
        )
        .withColumn("eps", F.explode(F.lit([float(eps) for eps in radii])))
        .selectExpr(
            "*",
            f"floor(x / {_CELL_SIDE}) AS cell_x",
            f"floor(y / {_CELL_SIDE}) AS cell_y",
        )
    )
    centre_distance = (
        f"abs(x / {_CELL_SIDE} - cell_x - 0.5) + abs(y / {_CELL_SIDE} - cell_y - 0.5)"
    )
    dense_cells = materialise(
        _boxes(gridded_points, _CELL_KEY, witness_by=centre_distance).filter(
            f"size >= {dense_threshold}"
        )
    )
    members = join_lookup(
        gridded_points,
        dense_cells.selectExpr(*_CELL_KEY, "box.name AS cell_name"),
        _CELL_KEY,
        "left",
    )
    members = members.withColumn("node", F.coalesce("cell_name", "customer_id"))
    cell_pairs = materialise(_find_neighbour_cell_pairs(dense_cells))
    sparse_edges = _find_sparse_point_edges(members, dense_threshold)

    def build_graph(connected_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges from any node `a` to a core node `b`, and the core nodes' components, per parameter combination."""
        edges = (
            connected_pairs.selectExpr(
                "eps",
                "a",
                "b",
                f"{dense_threshold}L AS around_a",
                f"{dense_threshold}L AS around_b",
            )
            .unionByName(sparse_edges)
            .withColumn("min_samples", F.explode(F.lit(list(min_samples))))
            .filter("around_b >= min_samples")
        )
        return edges, connected_components(
            edges.filter("around_a >= min_samples"), _PARAM_COLUMNS
        )

    edges, components = build_graph(cell_pairs.filter("touches"))
    # Most unconfirmed pairs of dense cells need no verification, because another path already connects them.
    candidate_pairs = _filter_cross_component_pairs(
        cell_pairs.filter("NOT touches"),
        components.filter(f"min_samples = {dense_threshold}"),
    )
    if (
        confirmed_pairs := _verify_candidate_pairs(
            materialise(candidate_pairs), members
        )
    ) is not None:
        edges, components = build_graph(
            cell_pairs.filter("touches").unionByName(confirmed_pairs)
        )

    labelled = join_lookup(
        members,
        materialise(_label_nodes(edges, components, min_samples)),
        ["eps", "node"],
        "left",
    )
    return labelled.selectExpr(
        "customer_id",
        f"x AS {x}",
        f"y AS {y}",
        "eps",
        f"coalesce(labels, array_repeat({NOISE}, {len(min_samples)})) AS labels",
        f"coalesce(is_core, array_repeat(false, {len(min_samples)})) AS is_core",
    )


def _within_eps(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy})) <= eps"


def _explode_neighbour_cells(df: DataFrame) -> DataFrame:
    """Explode each row to the 25 cells that can contain points within eps of its cell."""
    for axis in ("cell_x", "cell_y"):
        df = df.withColumn(axis, F.expr(f"explode(sequence({axis} - 2, {axis} + 2))"))
    return df


def _boxes(points: DataFrame, group_keys: Sequence[str], witness_by: str) -> DataFrame:
    """Return each group's `size` and `box`: its minimum ID (`name`), bounds and a representative point (`witness`)."""
    box_expr = f"""named_struct(
        'name', min(customer_id), 'low_x', min(x), 'high_x', max(x), 'low_y', min(y), 'high_y', max(y),
        'witness', named_struct('x', min_by(x, {witness_by}), 'y', min_by(y, {witness_by})))"""
    return points.groupBy(*group_keys).agg(
        F.expr("count(*) AS size"), F.expr(f"{box_expr} AS box")
    )


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose bounding boxes are within eps, and set `touches` if their representative points are too."""
    box_gaps = (
        f"greatest(box_a.low_{axis} - box_b.high_{axis}, box_b.low_{axis} - box_a.high_{axis}, 0D)"
        for axis in "xy"
    )
    witness_deltas = (f"box_a.witness.{axis} - box_b.witness.{axis}" for axis in "xy")
    return pairs.filter(_within_eps(*box_gaps)).withColumn(
        "touches", F.expr(_within_eps(*witness_deltas))
    )


def _find_neighbour_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the pairs of dense cells `a` and `b` that may have points within eps, including self-pairs."""
    pairs = _explode_neighbour_cells(cells.selectExpr(*_CELL_KEY, "box AS box_a")).join(
        cells.selectExpr(*_CELL_KEY, "box AS box_b"), _CELL_KEY
    )
    return _filter_candidate_pairs(
        pairs.selectExpr(
            "eps", "box_a.name AS a", "box_b.name AS b", "box_a", "box_b"
        ).filter("a <= b")
    )


def _find_sparse_point_edges(members: DataFrame, dense_threshold: int) -> DataFrame:
    """Return edges from each sparse-cell point `a` to every node `b` within eps, with the neighbour counts of both."""
    sparse_points = members.filter("cell_name IS NULL").selectExpr(
        *_CELL_KEY, "customer_id AS a", "x AS a_x", "y AS a_y"
    )
    neighbours = materialise(
        join_lookup(
            members, _explode_neighbour_cells(materialise(sparse_points)), _CELL_KEY
        )
        .filter(_within_eps("x - a_x", "y - a_y"))
        .groupBy("eps", "a", F.col("node").alias("b"))
        .count()
        .withColumn("around_a", F.sum("count").over(Window.partitionBy("eps", "a")))
    )
    neighbour_counts = neighbours.filter("a = b").selectExpr(
        "eps", "b", "around_a AS around_b"
    )
    edges = neighbours.join(neighbour_counts, ["eps", "b"], "left")
    return edges.selectExpr(
        "eps",
        "a",
        "b",
        "around_a",
        f"coalesce(around_b, {dense_threshold}) AS around_b",
    )


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    joined = pairs
    for endpoint in ("a", "b"):
        joined = joined.join(
            components.selectExpr(
                "eps", f"node AS {endpoint}", f"component AS of_{endpoint}"
            ),
            ["eps", endpoint],
        )
    return joined.filter("of_a != of_b").select(pairs.columns)


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, members: DataFrame
) -> DataFrame | None:
    """Return the candidate pairs of dense cells that have points within eps of each other, or None if none do.

    Repeatedly subdivide the bounding boxes of each unresolved pair and keep only the sub-box pairs within eps,
    until two representative points are within eps or no pairs remain. Single-point boxes always resolve.
    """
    strip_exprs = [
        f"coalesce(floor({_STRIPS} * try_divide({axis} - low_{axis}, high_{axis} - low_{axis})), 0) AS strip_{axis}"
        for axis in "xy"
    ]
    box_key = ["eps", "name"]
    sub_box_key = ["eps", "name", "strip_x", "strip_y"]
    confirmed_pairs = None
    points = members.selectExpr("eps", "customer_id", "x", "y", "cell_name AS name")
    while not candidate_pairs.isEmpty():
        unresolved_boxes = materialise(
            candidate_pairs.selectExpr("eps", "inline(array(box_a, box_b))")
            .drop("witness")
            .distinct()
        )
        box_points = join_lookup(points, unresolved_boxes, box_key).selectExpr(
            *points.columns, *strip_exprs
        )
        sub_boxes = materialise(
            _boxes(box_points, sub_box_key, witness_by="customer_id")
        )
        points = join_lookup(box_points, sub_boxes, sub_box_key).selectExpr(
            "eps", "customer_id", "x", "y", "box.name AS name"
        )
        for side in ("box_a", "box_b"):
            parent_pairs = candidate_pairs.withColumn(
                "name", F.col(f"{side}.name")
            ).drop(side)
            candidate_pairs = _filter_candidate_pairs(
                parent_pairs.join(
                    sub_boxes.selectExpr(*box_key, f"box AS {side}"), box_key
                ).drop("name")
            )
        candidate_pairs = materialise(candidate_pairs)
        if not candidate_pairs.filter("touches").isEmpty():
            connected_pairs = candidate_pairs.filter("touches").dropDuplicates(
                ["eps", "a", "b"]
            )
            confirmed_pairs = (
                connected_pairs
                if confirmed_pairs is None
                else confirmed_pairs.unionByName(connected_pairs)
            )
            candidate_pairs = candidate_pairs.join(
                connected_pairs, ["eps", "a", "b"], "left_anti"
            )
    return confirmed_pairs


def _label_nodes(
    edges: DataFrame, components: DataFrame, min_samples: Sequence[int]
) -> DataFrame:
    """Assign each node the lowest cluster label among its adjacent core nodes. Every core node has a self-loop."""
    clusters = with_position(
        components.filter("node = component").drop("node"),
        ["component"],
        within=_PARAM_COLUMNS,
    )
    core_labels = components.join(clusters, [*_PARAM_COLUMNS, "component"]).selectExpr(
        *_PARAM_COLUMNS, "node AS b", "position"
    )
    label_exprs = (
        f"int(coalesce(min(position) FILTER (WHERE min_samples = {threshold}), {NOISE}))"
        for threshold in min_samples
    )
    is_core_exprs = (
        f"bool_or(min_samples = {threshold} AND a = b)" for threshold in min_samples
    )
    return (
        edges.join(core_labels, [*_PARAM_COLUMNS, "b"])
        .groupBy("eps", F.col("a").alias("node"))
        .agg(
            F.expr(f"array({', '.join(label_exprs)}) AS labels"),
            F.expr(f"array({', '.join(is_core_exprs)}) AS is_core"),
        )
    )
