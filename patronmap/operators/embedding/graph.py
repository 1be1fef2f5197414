"""Build a symmetric fuzzy graph from k-nearest-neighbour lists (McInnes, Healy and Melville, 2018)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronmap.functions.arrays import list_column_to_matrix, matrix_to_list_array
from patronmap.functions.rows import aggregate

MIN_WEIGHT = 1e-6

_MAX_NEWTON_STEPS = 200


def with_edge_weights(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Add a `weights` array with the directed edge weights for each list of up to `k` neighbours."""

    def append_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = compute_directed_weights(
                list_column_to_matrix(batch, "distances"), math.log2(k)
            )
            yield batch.append_column("weights", matrix_to_list_array(weights))

    return neighbours_df.mapInArrow(
        append_weights, f"{neighbours_df.schema.toDDL()}, weights array<double>"
    )


def build_fuzzy_graph(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Return one row per undirected edge, with the lower ID in `customer_id`.

    `weight` is the fuzzy union a + b - ab of the two directed weights. Edges below `MIN_WEIGHT` are dropped.
    """
    directed_edges_df = (
        with_edge_weights(neighbours_df, k)
        .selectExpr(
            "customer_id AS own",
            "inline(arrays_zip(neighbour_ids, weights)) AS (other, weight)",
        )
        .selectExpr(
            "least(own, other) AS customer_id",
            "greatest(own, other) AS neighbour_id",
            "weight",
        )
    )
    fuzzy_union_expr = (
        "max(weight) + if(count(*) > 1, min(weight) * (1 - max(weight)), 0)"
    )
    edges_df = aggregate(
        directed_edges_df.groupBy("customer_id", "neighbour_id"),
        weight=fuzzy_union_expr,
    )
    return edges_df.filter(f"weight >= {MIN_WEIGHT}")


def compute_directed_weights(distances: np.ndarray, target_sum: float) -> np.ndarray:
    """Compute weights that decay exponentially from each row's minimum distance and sum to `target_sum`.

    If no decay rate gives that sum for a row, its nearest neighbours get weight 1 and the rest get 0.
    """
    shifted_distances = distances - distances.min(axis=1, keepdims=True, initial=np.inf)
    weights = (shifted_distances == 0).astype(np.float64)
    active_rows = np.flatnonzero(
        (weights.sum(axis=1) < target_sum) & (target_sum < distances.shape[1])
    )
    decay_rates = np.zeros(len(distances))
    # The sum is convex and decreasing in the rate, so Newton's method converges from 0 without overshooting.
    for _ in range(_MAX_NEWTON_STEPS):
        weights[active_rows] = np.exp(
            -shifted_distances[active_rows] * decay_rates[active_rows, None]
        )
        residuals = weights[active_rows].sum(axis=1) - target_sum
        decay_rates[active_rows] += residuals / (
            weights[active_rows] * shifted_distances[active_rows]
        ).sum(axis=1)
        if not len(active_rows := active_rows[residuals > 1e-13]):
            break
    return weights
