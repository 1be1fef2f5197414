"""Ward agglomerative clustering: exact with spatial partitioning, or approximate on a summary.

Ward linkage is reducible: merging never brings a cluster closer to a third one. Reciprocal nearest neighbours
can therefore merge at any time and give the same tree as always merging the lowest-cost pair (Murtagh, 1983).
Each spatial block merges such pairs when they are far enough from its boundary to rule out a nearer external
cluster. The remaining clusters are repartitioned along newly rotated axes until they fit in one block.
The target block size never grows. When a pass makes little progress, the next one finds pairs across blocks with a join.

A cluster's ID is its minimum `customer_id`. Ties in merge height are broken by lowest ID.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.arrays import (
    columns_to_matrix,
    squared_distances,
    column_to_numpy,
)
from patronmap.operators.blocks import get_block_count, by_block, pack
from patronmap.operators.clustering.components import (
    min_reachable_nodes,
    local_connected_components,
)
from patronmap.operators.clustering.summary import SUMMARY_CELLS, Cells, summarise
from patronmap.operators.relational import join_lookup, create_literal_table
from patronmap.operators.scoring import SegmentModel, assign_clusters_per_model
from patronmap.operators.space import find_best_split, partition_space
from patronmap.operators.trees import NO_AXIS
from patronmap.workspace import materialise

# Block size scales with the square root of the point count, clipped to these bounds.
CLUSTERS_PER_BLOCK = (4096, 65_536)
_BLOCK_GROWTH_FACTOR = 32

# A task recursively splits its block down to this many clusters before comparing them pairwise.
_COMPARISON_BATCH_SIZE = 512
_MAX_COSTS_PER_CHUNK = 65_536


class Merge(NamedTuple):
    """A merge of two clusters. The merged cluster keeps the lower ID, `left_id`."""

    left_id: int
    right_id: int
    left_size: int
    right_size: int
    height: float


@dataclass(frozen=True)
class WardTree:
    """A complete dendrogram that can be cut into at most `max_clusters` clusters.

    `sites` holds the deduplicated points with their IDs and counts. Each DataFrame in `passes` has one row
    per input cluster of that pass; `left_id` is the ID of the cluster it merged into, if any.
    """

    points: DataFrame
    columns: Sequence[str]
    sites: DataFrame
    passes: Sequence[DataFrame]
    max_clusters: int

    @cached_property
    def last_merges(self) -> list[Merge]:
        """The merges that combine the final `max_clusters` clusters, in reverse merge order."""
        num_merges = self.max_clusters - 1
        merged_df = reduce(DataFrame.unionByName, self.passes).filter(
            "left_id IS NOT NULL"
        )
        merges = _get_last_merges(
            merged_df.selectExpr(
                "left_id", "customer_id", "left_size", "size", "height"
            ),
            num_merges,
        )
        if len(merges) < num_merges:
            # Duplicate points merge into their site one at a time, before any other merge.
            duplicates_df = self._with_sites().filter("customer_id != site")
            for duplicate in _get_last_merges(
                duplicates_df.selectExpr("site", "customer_id", "size", "1L", "0D"),
                num_merges - len(merges),
            ):
                num_later_duplicates = sum(
                    merge.left_id == duplicate.left_id and not merge.height
                    for merge in merges
                )
                merges.append(
                    duplicate._replace(
                        left_size=duplicate.left_size - num_later_duplicates - 1
                    )
                )
        return merges

    def sizes(self) -> list[int]:
        """Return the sizes of the final `max_clusters` clusters, ordered by cluster ID."""
        sizes: dict[int, int] = {}
        for merge in self.last_merges:
            sizes.update(
                {merge.left_id: merge.left_size, merge.right_id: merge.right_size}
            )
        return [sizes[cluster_id] for cluster_id in sorted(sizes)] or [
            self.points.count()
        ]

    def cut(self, k_values: Sequence[int]) -> DataFrame:
        """Return the points with a `labels` array holding one label per k, numbered in cluster ID order."""
        if not self.last_merges:
            return self.points.withColumn(
                "labels", F.array_repeat(F.lit(0), len(k_values))
            )
        cluster_ids, endpoints = np.unique(
            [merge[:2] for merge in self.last_merges], return_inverse=True
        )
        cluster_ids, cluster_labels = (
            cluster_ids.tolist(),
            _cut_labels(
                len(cluster_ids), endpoints.reshape(-1, 2).T, k_values
            ).tolist(),
        )
        is_root = F.col("customer_id").isin(cluster_ids)
        root_labels_df = create_literal_table(
            self.points.sparkSession,
            list(zip(cluster_ids, cluster_labels)),
            "node bigint, labels array<int>",
        )
        # Traverse the passes in reverse, propagating each cluster's labels to the clusters merged into it.
        labels_df = root_labels_df
        for clusters_df in reversed(self.passes):
            parent = F.when(is_root, F.col("customer_id")).otherwise(
                F.coalesce("left_id", "customer_id")
            )
            edges_df = clusters_df.select(
                "block", F.col("customer_id").alias("a"), parent.alias("b")
            )
            members_df = local_connected_components(edges_df, ["block"]).filter(
                ~F.col("node").isin(cluster_ids)
            )
            inherited_df = members_df.join(
                labels_df.withColumnRenamed("node", "component").hint("merge"),
                "component",
            )
            labels_df = inherited_df.select("node", "labels").unionByName(
                root_labels_df
            )
        join_key = F.when(is_root, F.col("customer_id")).otherwise(F.col("site"))
        labelled_df = join_lookup(
            self._with_sites().withColumn("node", join_key),
            materialise(labels_df),
            ["node"],
        )
        return labelled_df.select(*self.points.columns, "labels")

    def _with_sites(self) -> DataFrame:
        """Return the points with the ID of their duplicate group (`site`) and its `size` (null for unique points)."""
        duplicate_sites_df = self.sites.filter("size > 1").selectExpr(
            *self.columns, "customer_id AS site", "size"
        )
        joined_df = join_lookup(self.points, duplicate_sites_df, self.columns, "left")
        return joined_df.withColumn("site", F.coalesce("site", "customer_id"))


def build_ward_tree(
    points_df: DataFrame,
    columns: Sequence[str],
    max_clusters: int,
    clusters_per_block: int | None = None,
) -> WardTree:
    """Build the exact Ward dendrogram of the points."""
    sites_df = materialise(
        points_df.groupBy(*columns).agg(
            F.min("customer_id").alias("customer_id"), F.count("*").alias("size")
        )
    )
    clusters_df = sites_df.withColumn("height", F.lit(0.0))
    num_clusters, passes = sites_df.count(), []
    clusters_per_block = clusters_per_block or int(
        np.clip(_BLOCK_GROWTH_FACTOR * math.isqrt(num_clusters), *CLUSTERS_PER_BLOCK)
    )
    num_blocks = get_block_count(num_clusters, clusters_per_block)
    is_stalled = False
    while True:
        if is_stalled:
            passes.append(
                materialise(
                    _merge_across_blocks(clusters_df, num_clusters, columns, num_blocks)
                )
            )
        else:
            passes.append(
                materialise(
                    _run_merge_pass(
                        clusters_df, num_clusters, columns, num_blocks, turn=len(passes)
                    )
                )
            )
        if num_blocks == 1:
            return WardTree(points_df, columns, sites_df, passes, max_clusters)
        clusters_df = passes[-1].filter("left_id IS NULL").select(clusters_df.columns)
        prev_num_clusters = num_clusters
        num_clusters = clusters_df.count()
        num_blocks = math.ceil(num_clusters / clusters_per_block)
        # Large clusters must be far from a boundary to rule out an external singleton, so block-local passes can stall.
        is_stalled = (
            not is_stalled and num_blocks > 1 and num_clusters > prev_num_clusters / 2
        )


def approximate_cuts(
    points_df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    cells: int = SUMMARY_CELLS,
) -> DataFrame:
    """Approximate `WardTree.cut` in two passes: cluster a summary, then label each point by its nearest cell."""

    def cut_summary(_: int, summary: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        _, weights, _, centres = Cells.from_matrix(summary)
        block = _Block(weights, centres, np.zeros(len(weights)), np.eye(len(columns)))
        block.merge_inside(
            np.arange(len(weights)),
            np.full(len(columns), -np.inf),
            np.full(len(columns), np.inf),
        )
        merged_indices = np.flatnonzero(block.lefts >= 0)
        indices_desc = merged_indices[
            np.argsort(-block.heights[merged_indices], kind="stable")
        ]
        yield 0, centres
        yield 1, _cut_labels(
            len(weights), np.array([block.lefts[indices_desc], indices_desc]), k_values
        )

    fit_results = dict(
        summarise(pack(points_df, columns), cells).send(2, cut_summary).collect()
    )
    if not fit_results:
        return points_df.withColumn("labels", F.array_repeat(F.lit(0), len(k_values)))
    labels_df = create_literal_table(
        points_df.sparkSession,
        list(enumerate(fit_results[1].tolist())),
        "cell int, labels array<int>",
    )
    assigned_df = assign_clusters_per_model(
        points_df, [SegmentModel.unscaled(columns, fit_results[0])]
    )
    return (
        assigned_df.selectExpr(*points_df.columns, "labels[0] AS cell")
        .join(F.broadcast(labels_df), "cell")
        .drop("cell")
    )


def _get_last_merges(merges_df: DataFrame, limit: int) -> list[Merge]:
    sorted_df = merges_df.toDF(*Merge._fields).orderBy(
        ["height", "left_id", "right_id"], ascending=False
    )
    return [Merge(*row) for row in sorted_df.take(limit)]


def _cut_labels(
    num_nodes: int, merges_desc: np.ndarray, k_values: Sequence[int]
) -> np.ndarray:
    """Return the cluster label for each node (row) and k (column) after undoing the last k - 1 merges."""
    labels_per_k = [
        np.unique(
            min_reachable_nodes(num_nodes, merges_desc[:, k - 1 :]), return_inverse=True
        )[1]
        for k in k_values
    ]
    return np.column_stack(labels_per_k)


def _run_merge_pass(
    clusters_df: DataFrame,
    num_rows: int,
    columns: Sequence[str],
    num_blocks: int,
    turn: int,
) -> DataFrame:
    """Partition space along randomly rotated axes (seeded by `turn`) and apply the safe merges within each block."""
    rotation = np.linalg.qr(
        np.random.default_rng(turn).normal(size=(len(columns), len(columns)))
    )[0]
    rotated_columns = {
        f"turned_{axis}": F.expr(
            " + ".join(
                f"{name} * {factor!r}D" for name, factor in zip(columns, factors)
            )
        )
        for axis, factors in enumerate(rotation.T.tolist())
    }
    clusters_df = clusters_df.withColumns(rotated_columns)
    partitioner = partition_space(
        clusters_df, num_rows, list(rotated_columns), num_blocks
    )
    lows, highs = (
        bounds[partitioner.tree.axes == NO_AXIS]
        for bounds in partitioner.tree.boxes(len(columns))
    )

    def merge_within_block(block: _Block, table: pa.Table) -> None:
        block_id = table["block"][0].as_py()
        block.merge_inside(np.arange(table.num_rows), lows[block_id], highs[block_id])

    return _merge_blocks(
        partitioner.assign(clusters_df).drop(*rotated_columns),
        columns,
        partitioner.count,
        rotation,
        merge_within_block,
    )


def _merge_across_blocks(
    clusters_df: DataFrame, num_rows: int, columns: Sequence[str], num_blocks: int
) -> DataFrame:
    """Merge reciprocal nearest neighbours across all blocks. The globally lowest-cost pair always qualifies."""
    nearest_df = materialise(
        _find_nearest_clusters(clusters_df, num_rows, columns, num_blocks)
    )
    reversed_df = nearest_df.selectExpr(
        "partner AS customer_id", "customer_id AS partner"
    )
    paired_df = clusters_df.join(
        nearest_df.join(reversed_df, ["customer_id", "partner"], "left_semi"),
        "customer_id",
        "left",
    )
    partitioned_df = paired_df.selectExpr(
        "*", f"int(pmod(xxhash64(least(customer_id, partner)), {num_blocks})) AS block"
    )

    def merge_pairs(block: _Block, table: pa.Table) -> None:
        cluster_ids = column_to_numpy(table, "customer_id")
        neighbour_ids = np.asarray(pc.coalesce(table["partner"], table["customer_id"]))
        left_indices = np.flatnonzero(cluster_ids < neighbour_ids)
        block.costs = column_to_numpy(table, "cost")
        block.join(
            left_indices, np.searchsorted(cluster_ids, neighbour_ids[left_indices])
        )

    return _merge_blocks(
        partitioned_df, columns, num_blocks, np.eye(len(columns)), merge_pairs
    )


def _find_nearest_clusters(
    clusters_df: DataFrame, num_rows: int, columns: Sequence[str], num_blocks: int
) -> DataFrame:
    """Find each cluster's nearest neighbour (`partner`) and merge `cost`.

    Each task compares one query block with one candidate block within its search radius.
    """
    partitioner = partition_space(clusters_df, num_rows, columns, num_blocks)
    partitioned_df = materialise(partitioner.assign(clusters_df))

    def compute_search_bounds(table: pa.Table) -> pa.Table:
        # Beyond this radius, even a singleton costs more to merge with than the nearest neighbour in the same block.
        centres = columns_to_matrix(table, columns)
        squared_radii = _find_nearest_candidates(table, table, columns)[1] * (
            1 + 1 / column_to_numpy(table, "size")
        )
        bounds = {
            "low": [centres.min(axis=0)],
            "high": [centres.max(axis=0)],
            "reach": [1.000001 * np.sqrt(squared_radii.max())],
        }
        return pa.table({"block": table["block"][:1], **bounds})

    schema = "block int, low array<double>, high array<double>, reach double"
    block_ids, lows, highs, radii = map(
        np.array,
        zip(
            *by_block(partitioned_df, num_blocks)
            .applyInArrow(compute_search_bounds, schema)
            .collect()
        ),
    )
    block_pairs = [
        (int(query_block), int(candidate_block))
        for query_block, low, high, radius in zip(block_ids, lows, highs, radii)
        for candidate_block in block_ids[
            np.linalg.norm(np.maximum(lows - high, low - highs).clip(0), axis=1)
            <= radius
        ]
    ]
    pair_rows = [
        (pair_id, bool(side), block_id)
        for pair_id, pair in enumerate(block_pairs)
        for side, block_id in enumerate(pair)
    ]
    replicated_df = partitioned_df.join(
        create_literal_table(
            partitioned_df.sparkSession,
            pair_rows,
            "visit int, is_host boolean, block int",
        ),
        "block",
    )

    def compare_blocks(table: pa.Table) -> pa.Table:
        queries = table.filter(pc.invert(table["is_host"]))
        candidates = table.filter(table["is_host"])
        neighbour_ids, costs = _find_nearest_candidates(
            queries, candidates.sort_by("customer_id"), columns
        )
        return pa.table(
            {
                "customer_id": queries["customer_id"],
                "cost": costs,
                "partner": neighbour_ids,
            }
        )

    candidates_df = by_block(replicated_df, len(block_pairs), "visit").applyInArrow(
        compare_blocks, "customer_id long, cost double, partner long"
    )
    nearest_df = candidates_df.groupBy("customer_id").agg(
        F.expr("min(struct(cost, partner)) AS best")
    )
    return nearest_df.select("customer_id", "best.*")


def _find_nearest_candidates(
    queries: pa.Table, candidates: pa.Table, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID and merge cost of each query's nearest candidate, excluding itself.

    Ties go to the first candidate. The cost is infinite if there is no other candidate.
    """
    candidate_ids = column_to_numpy(candidates, "customer_id")
    centres = columns_to_matrix(candidates, columns)
    sizes = column_to_numpy(candidates, "size") * 1.0
    query_ids = column_to_numpy(queries, "customer_id")
    query_centres = columns_to_matrix(queries, columns)
    query_sizes = column_to_numpy(queries, "size")
    neighbour_ids = np.empty_like(query_ids)
    min_costs = np.empty(queries.num_rows)
    for chunk in _iter_query_chunks(np.arange(queries.num_rows), candidates.num_rows):
        costs = _compute_merge_costs(
            query_centres[chunk], query_sizes[chunk] * 1.0, centres, sizes
        )
        costs[query_ids[chunk, None] == candidate_ids] = np.inf
        neighbour_ids[chunk], min_costs[chunk] = candidate_ids[
            costs.argmin(axis=1)
        ], costs.min(axis=1)
    return neighbour_ids, min_costs


def _iter_query_chunks(
    query_indices: np.ndarray, num_candidates: int
) -> Iterator[np.ndarray]:
    """Split the queries into chunks that bound the cost matrix's memory use regardless of block size."""
    chunk_size = max(1, _MAX_COSTS_PER_CHUNK // num_candidates)
    return (
        query_indices[start : start + chunk_size]
        for start in range(0, len(query_indices), chunk_size)
    )


def _compute_merge_costs(
    centres: np.ndarray,
    sizes: np.ndarray,
    other_centres: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the Ward cost (half the squared merge height) between each cluster (row) and other cluster (column)."""
    return squared_distances(centres, other_centres) * (
        sizes[:, None] * other_sizes / (sizes[:, None] + other_sizes)
    )


def _merge_blocks(
    partitioned_df: DataFrame,
    columns: Sequence[str],
    num_blocks: int,
    rotation: np.ndarray,
    merge_fn: Callable[["_Block", pa.Table], None],
) -> DataFrame:
    """Run one merge pass, applying `merge_fn` to each block and its rows sorted by cluster ID."""

    def merge_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("customer_id")
        cluster_ids = column_to_numpy(table, "customer_id")
        block = _Block(
            column_to_numpy(table, "size"),
            columns_to_matrix(table, columns),
            column_to_numpy(table, "height"),
            rotation,
        )
        merge_fn(block, table)
        return pa.table(
            {
                "block": table["block"],
                "customer_id": cluster_ids,
                "size": block.sizes.astype(np.int64),
                "height": block.heights,
                "left_id": pa.array(cluster_ids[block.lefts], mask=block.lefts < 0),
                "left_size": block.left_sizes.astype(np.int64),
                **dict(zip(columns, block.centres.T)),
            }
        )

    centre_fields = ", ".join(f"{name} double" for name in columns)
    schema = f"block int, customer_id bigint, size bigint, height double, left_id bigint, left_size bigint, {centre_fields}"
    return by_block(partitioned_df, num_blocks).applyInArrow(merge_block, schema)


class _Block:
    """One task's clusters, sorted by ID. `lefts` holds the index of the cluster each one merged into, or -1."""

    def __init__(
        self,
        sizes: np.ndarray,
        centres: np.ndarray,
        heights: np.ndarray,
        rotation: np.ndarray,
    ):
        self.sizes = sizes.astype(np.float64)
        self.centres = centres.copy()
        self.heights = heights.copy()
        self.rotation = rotation
        self.lefts = np.full(len(sizes), -1)
        self.left_sizes = np.zeros(len(sizes))
        # Each cluster's nearest neighbour and the cost of merging with it (half the squared merge height).
        self.partners = np.full(len(sizes), -1)
        self.costs = np.zeros(len(sizes))

    def merge_inside(
        self, active: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Apply every merge that no cluster outside the bounds could prevent, and return the remaining indices."""
        if len(active) > _COMPARISON_BATCH_SIZE:
            active = self._merge_halves(active, low, high)
        stale = active
        while len(active) > 1 and len(stale):
            self._find_partners(stale, active)
            eligible = active[
                self.costs[active] < self._cheapest_outsider(active, low, high)
            ]
            neighbours = self.partners[eligible]
            left_indices = eligible[
                (eligible < neighbours)
                & (self.partners[neighbours] == eligible)
                & np.isin(neighbours, eligible)
            ]
            right_indices = self.partners[left_indices]
            self.join(left_indices, right_indices)
            active = active[self.lefts[active] < 0]
            stale = active[
                np.isin(
                    self.partners[active], np.concatenate([left_indices, right_indices])
                )
            ]
        return active

    def _merge_halves(
        self, active: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        rotated = self.centres[active] @ self.rotation
        axis, threshold = find_best_split(rotated)
        if axis == NO_AXIS:
            return active
        is_split_axis = np.arange(len(low)) == axis
        is_left = rotated[:, axis] <= threshold
        left_active = self.merge_inside(
            active[is_left], low, np.where(is_split_axis, threshold, high)
        )
        return np.union1d(
            left_active,
            self.merge_inside(
                active[~is_left], np.where(is_split_axis, threshold, low), high
            ),
        )

    def _find_partners(self, query_indices: np.ndarray, active: np.ndarray) -> None:
        centres = np.asfortranarray(self.centres[active])
        sizes = self.sizes[active]
        for chunk in _iter_query_chunks(query_indices, len(active)):
            costs = _compute_merge_costs(
                self.centres[chunk], self.sizes[chunk], centres, sizes
            )
            costs[np.arange(len(chunk)), np.searchsorted(active, chunk)] = np.inf
            self.partners[chunk], self.costs[chunk] = active[
                costs.argmin(axis=1)
            ], costs.min(axis=1)

    def _cheapest_outsider(
        self, active: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the cost of merging with a singleton on the nearest boundary, less a floating-point tolerance."""
        rotated = self.centres[active] @ self.rotation
        boundary_distances = np.minimum(rotated - low, high - rotated).min(
            axis=1
        ) - 1e-12 * np.abs(rotated).sum(axis=1)
        return (
            np.maximum(boundary_distances, 0) ** 2
            * self.sizes[active]
            / (self.sizes[active] + 1)
        )

    def join(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        """Merge each right cluster into the matching left cluster, using the left cluster's merge cost."""
        # A merge must sort after its child merges, even with floating-point error.
        min_heights = np.nextafter(
            np.maximum(self.heights[left_indices], self.heights[right_indices]), np.inf
        )
        self.heights[left_indices] = self.heights[right_indices] = np.maximum(
            np.sqrt(2 * self.costs[left_indices]), min_heights
        )
        self.lefts[right_indices], self.left_sizes[right_indices] = (
            left_indices,
            self.sizes[left_indices],
        )
        weighted_sums = (
            self.centres[left_indices] * self.sizes[left_indices, None]
            + self.centres[right_indices] * self.sizes[right_indices, None]
        )
        self.sizes[left_indices] += self.sizes[right_indices]
        self.centres[left_indices] = weighted_sums / self.sizes[left_indices, None]
