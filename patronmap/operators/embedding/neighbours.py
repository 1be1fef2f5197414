"""Distributed k-nearest-neighbour search that avoids an all-pairs comparison.

The space is partitioned into blocks. Each customer is first queried against its own block to bound the search
radius (`reach`), then only against the other blocks within that radius. Ties are broken by lowest `customer_id`,
so only the first k + 1 customers with the same signature can be anyone's neighbour. The search runs on these
representatives, called *sites*; the remaining duplicates reuse the neighbour list of the last one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.arrays import (
    columns_to_matrix,
    to_ragged_list_array,
    column_to_numpy,
)
from patronmap.functions.rows import aggregate
from patronmap.operators.blocks import MIN_BLOCK_ROWS, get_block_count, by_block
from patronmap.operators.embedding.metrics import Metric
from patronmap.operators.relational import join_lookup, create_literal_table
from patronmap.operators.space import (
    SpacePartition,
    group_nearby_points,
    partition_space,
)
from patronmap.operators.trees import NO_AXIS
from patronmap.workspace import materialise

SITES_PER_BLOCK = 32_768

# Approximate limit on cross-block queries per task, as a multiple of the block size.
BLOCKS_PER_VISIT = 2

# Within a task, nearby queries are batched and compared against whole buckets of sites.
_QUERY_BATCH_SIZE = 96
_SITES_PER_BUCKET = 48
_ROUTING_BATCH_SIZE = 2048

_NEIGHBOUR_COLUMNS = ("neighbour_ids", "neighbour_blocks", "distances")
_NEIGHBOUR_SCHEMA = (
    "neighbour_ids array<bigint>, neighbour_blocks array<int>, distances array<double>"
)
_NEIGHBOUR_LISTS_SCHEMA = f"block int, customer_id bigint, {_NEIGHBOUR_SCHEMA}"


@dataclass(frozen=True)
class Neighbours:
    """Result of a nearest-neighbour search.

    `customers` is the prepared input. `sites` holds the searched customers with their `block` in `space` and
    their 1-based `copy_no` among duplicates. `site_lists` has one row per site with its `block` and the arrays
    `neighbour_ids`, `neighbour_blocks` and `distances`, sorted nearest first.
    """

    metric: Metric
    k: int
    space: SpacePartition
    customers: DataFrame
    sites: DataFrame
    site_count: int
    site_lists: DataFrame

    def lists(self) -> DataFrame:
        """Return one row per customer with the arrays `neighbour_ids` and `distances`, sorted nearest first."""
        return self.share_with_copies(
            self.site_lists.select("customer_id", "neighbour_ids", "distances")
        )

    def rows(self) -> DataFrame:
        """Return up to k rows per customer with a 0-based `position`, `neighbour_id` and `distance`."""
        exploded_df = self.lists().selectExpr(
            "customer_id", "posexplode(arrays_zip(neighbour_ids, distances))"
        )
        return exploded_df.selectExpr(
            "customer_id",
            "pos AS position",
            "col.neighbour_ids AS neighbour_id",
            "col.distances AS distance",
        )

    def share_with_copies(self, per_site_df: DataFrame) -> DataFrame:
        """Propagate per-site rows, keyed by `customer_id`, to the duplicates excluded from the search."""
        last_sites_df = self.sites.filter(f"copy_no > {self.k}").selectExpr(
            *self.metric.signature, "customer_id AS site"
        )
        if last_sites_df.isEmpty():
            return per_site_df
        per_site_df = materialise(per_site_df)
        duplicates_df = join_lookup(
            self.customers, last_sites_df, self.metric.signature
        ).filter("customer_id > site")
        lookup_df = materialise(
            per_site_df.withColumnRenamed("customer_id", "site").join(
                last_sites_df, "site", "left_semi"
            )
        )
        return per_site_df.unionByName(
            join_lookup(
                duplicates_df.select("customer_id", "site"), lookup_df, ["site"]
            ).drop("site")
        )


def find_nearest_neighbours(
    customers: DataFrame,
    metric: Metric,
    k: int,
    slack: float = 0.0,
    sites_per_block: int = SITES_PER_BLOCK,
) -> Neighbours:
    """Find each customer's `k` nearest neighbours, excluding self-matches.

    The search is exact when `slack` is 0. Otherwise it prunes regions that could improve a customer's k-th
    distance by less than a factor of 1 + `slack` (Arya et al., 1998), so each returned distance is
    within that factor of the true distance at the same rank.
    """
    customers = metric.prepare(customers)
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*metric.signature).orderBy("customer_id")
    )
    # Spark also applies this limit before the shuffle, so heavily duplicated signatures do not cause skew.
    sites_df = materialise(
        customers.withColumn("copy_no", duplicate_rank).filter(f"copy_no <= {k + 1}")
    )
    num_sites = sites_df.count()
    space = partition_space(
        sites_df,
        num_sites,
        metric.axes,
        get_block_count(num_sites, sites_per_block, max(MIN_BLOCK_ROWS, 4 * k)),
    )
    search = _LocalSearch(metric, k, slack, space)

    assigned_df = space.assign(sites_df)
    local_schema = f"{assigned_df.schema.toDDL()}, {_NEIGHBOUR_SCHEMA}, reach double, hosts array<int>"
    local_knn_df = materialise(
        by_block(assigned_df, space.count).applyInArrow(
            lambda block: search.at_home(block), local_schema
        )
    )
    queries_df = local_knn_df.selectExpr(
        "explode(hosts) AS host", "block", "reach", *customers.columns
    )
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    candidates_df = local_knn_df.selectExpr(
        "block AS host", *(f"{name} AS {name}" for name in customers.columns)
    )
    queries_df, candidates_df, num_partitions = _in_visits(
        queries_df, candidates_df, BLOCKS_PER_VISIT * sites_per_block
    )
    remote_knn_df = (
        by_block(queries_df, num_partitions, "visit")
        .cogroup(by_block(candidates_df, num_partitions, "visit"))
        .applyInArrow(
            lambda queries, block: search.on_visit(queries, block),
            _NEIGHBOUR_LISTS_SCHEMA,
        )
    )
    partial_knn_df = local_knn_df.selectExpr(*remote_knn_df.columns).unionByName(
        remote_knn_df.filter("size(distances) > 0")
    )
    sorted_df = partial_knn_df.repartitionById(
        space.count, "block"
    ).sortWithinPartitions("customer_id")
    site_lists_df = sorted_df.mapInArrow(search.back_home, _NEIGHBOUR_LISTS_SCHEMA)
    return Neighbours(
        metric,
        k,
        space,
        customers,
        local_knn_df.selectExpr(*assigned_df.columns),
        num_sites,
        site_lists_df,
    )


def _in_visits(
    visitors: DataFrame, residents: DataFrame, size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Salt each target block's queries (`visitors`) into partitions of about `size` rows, keyed by `visit`.

    The block's own sites (`residents`) are replicated to each of its partitions. The broadcast lookup has
    one row per block, so it is smaller than the partitioning tree that every task already holds.
    """
    partition_counts = sorted(
        aggregate(visitors.groupBy("host"), visits=f"ceil(count(*) / {size})").collect()
    )
    offsets = list(accumulate((row.visits for row in partition_counts), initial=0))
    rows = [(*row, offset) for row, offset in zip(partition_counts, offsets)]
    lookup_df = F.broadcast(
        create_literal_table(
            visitors.sparkSession, rows, "host int, visits int, first_visit int"
        )
    )
    salt_expr = "int(first_visit + pmod(xxhash64(customer_id), visits)) AS visit"
    replicate_expr = "explode(sequence(first_visit, first_visit + visits - 1)) AS visit"
    return (
        visitors.join(lookup_df, "host").selectExpr(*visitors.columns, salt_expr),
        residents.join(lookup_df, "host").selectExpr(
            *residents.columns, replicate_expr
        ),
        max(offsets[-1], 1),
    )


def _build_neighbour_lists(
    rows: int, query_idx: np.ndarray, *columns: np.ndarray
) -> dict[str, pa.Array]:
    """Group flat neighbour IDs, blocks and distances by `query_idx` into list arrays of length `rows`."""
    return {
        name: to_ragged_list_array(query_idx, values, rows)
        for name, values in zip(_NEIGHBOUR_COLUMNS, columns)
    }


class _BucketIndex:
    """Spatial index that groups a block's sites into small buckets with bounding boxes."""

    def __init__(self, metric: Metric, sites: pa.Table):
        self.ids = column_to_numpy(sites, "customer_id")
        self.signatures = metric.read(sites)
        points = columns_to_matrix(sites, metric.axes)
        self.groups = group_nearby_points(points, _SITES_PER_BUCKET)
        self.sizes = np.array([len(group) for group in self.groups])
        self.lows = np.array([points[group].min(axis=0) for group in self.groups])
        self.highs = np.array([points[group].max(axis=0) for group in self.groups])

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        """Return the row indices of the sites in the given buckets."""
        return np.concatenate(
            [np.zeros(0, np.intp), *(self.groups[bucket] for bucket in buckets)]
        )


@dataclass(frozen=True)
class _LocalSearch:
    """Executor-side stages of the nearest-neighbour search."""

    metric: Metric
    k: int
    slack: float
    space: SpacePartition

    def at_home(self, block: pa.Table) -> pa.Table:
        """Add each site's within-block neighbours, search radius (`reach`) and other blocks to search (`hosts`)."""
        block, block_id = block.sort_by("customer_id"), block["block"][0].as_py()
        radii = np.full(block.num_rows, np.inf)
        neighbour_lists = self._find(block, block, block_id, radii)
        target_blocks = self._hosts(self.metric.read(block), radii, block_id)
        return pa.table(
            {
                **dict(zip(block.column_names, block.columns)),
                **neighbour_lists,
                "reach": radii,
                "hosts": target_blocks,
            }
        )

    def on_visit(self, visitors: pa.Table, block: pa.Table) -> pa.Table:
        """Find neighbours in `block` within the search radius of each cross-block query in `visitors`."""
        visitors = visitors.sort_by("customer_id")
        block_id = block["host"][0].as_py()
        neighbour_lists = self._find(
            visitors,
            block.sort_by("customer_id"),
            block_id,
            column_to_numpy(visitors, "reach").copy(),
        )
        return pa.table(
            {
                "block": visitors["block"],
                "customer_id": visitors["customer_id"],
                **neighbour_lists,
            }
        )

    def back_home(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each site's partial neighbour lists into its top k. Input must be sorted by `customer_id`."""
        pending = []
        for batch in batches:
            partial_lists = pa.Table.from_batches([*pending, batch])
            ids, first_idx, inverse = np.unique(
                column_to_numpy(partial_lists, "customer_id"),
                return_index=True,
                return_inverse=True,
            )
            query_idx = inverse[
                np.asarray(pc.list_parent_indices(partial_lists["distances"]))
            ]
            candidate_ids, block_ids, distances = (
                np.asarray(pc.list_flatten(partial_lists[name]))
                for name in _NEIGHBOUR_COLUMNS
            )
            top_k, _ = self._best(query_idx, candidate_ids, distances)
            neighbour_lists = _build_neighbour_lists(
                len(ids),
                query_idx[top_k],
                candidate_ids[top_k],
                block_ids[top_k],
                distances[top_k],
            )
            merged = pa.record_batch(
                {
                    "block": column_to_numpy(partial_lists, "block")[first_idx],
                    "customer_id": ids,
                    **neighbour_lists,
                }
            )
            # Carry over the last site, which may have more lists in the next batch.
            pending = [merged[-1:].cast(batch.schema)]
            yield merged[:-1].cast(batch.schema)
        yield from pending

    def _find(
        self, queries: pa.Table, sites: pa.Table, block: int, reach: np.ndarray
    ) -> dict[str, pa.Array]:
        """Find up to k nearest sites within each query's radius, tightening `reach` in place to the k-th distance."""
        shape = queries.num_rows, min(self.k, sites.num_rows)
        best_ids = np.empty(shape, np.int64)
        best_distances = np.empty(shape)
        is_found = np.zeros(shape, bool)
        if queries.num_rows:
            index = _BucketIndex(self.metric, sites)
            signatures = self.metric.read(queries)
            query_ids = column_to_numpy(queries, "customer_id")
            for group in group_nearby_points(
                columns_to_matrix(queries, self.metric.axes), _QUERY_BATCH_SIZE
            ):
                candidate_ids, distances, reach[group] = self._compare(
                    signatures[group], reach[group], index
                )
                row, column = np.nonzero(
                    (distances <= reach[group, None])
                    & (query_ids[group, None] != candidate_ids)
                )
                # Any number of sites may tie at the k-th distance, so truncate to the top k group by group.
                top_k, ranks = self._best(
                    row, candidate_ids[column], distances[row, column]
                )
                row, column, out_idx = (
                    row[top_k],
                    column[top_k],
                    (group[row[top_k]], ranks),
                )
                best_ids[out_idx], best_distances[out_idx], is_found[out_idx] = (
                    candidate_ids[column],
                    distances[row, column],
                    True,
                )
        query_idx = np.repeat(np.arange(queries.num_rows), is_found.sum(axis=1))
        block_ids = np.full(len(query_idx), block, np.int32)
        return _build_neighbour_lists(
            queries.num_rows,
            query_idx,
            best_ids[is_found],
            block_ids,
            best_distances[is_found],
        )

    def _best(
        self, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of each query's top k candidates, ordered by query and rank."""
        order = np.lexsort(
            (ids, np.rint(distances * 10.0**self.metric.decimals), query_idx)
        )
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        return order[ranks < self.k], ranks[ranks < self.k]

    def _compare(
        self, signatures: np.ndarray, reach: np.ndarray, index: _BucketIndex
    ) -> tuple[np.ndarray, ...]:
        """Prune buckets for a batch of queries and return the candidate IDs, distances and tightened search radii."""
        min_distances = self.metric.gaps(signatures, index.lows, index.highs) * (
            1.0 + self.slack
        )
        # Scan the closest few buckets first, since their results prune most of the others.
        bucket_order = np.argsort(min_distances.sum(axis=0), kind="stable")
        num_initial_buckets = (
            np.searchsorted(
                np.cumsum(index.sizes[bucket_order]), 2 * (self.k + len(signatures))
            )
            + 1
        )
        candidate_ids = np.zeros(0, np.int64)
        distances = np.zeros((len(signatures), 0))
        for buckets in np.split(bucket_order, [num_initial_buckets]):
            rows = index.rows(
                buckets[(min_distances[:, buckets] <= reach[:, None]).any(axis=0)]
            )
            if len(rows):
                candidate_ids = np.concatenate([candidate_ids, index.ids[rows]])
                distances = np.hstack(
                    [
                        distances,
                        self.metric.distances(signatures, index.signatures[rows]),
                    ]
                )
                if len(candidate_ids) > self.k:
                    # Use the (k + 1)-th distance because the candidates may include the query itself.
                    reach = np.minimum(
                        reach,
                        self._tie_limit(
                            np.partition(distances, self.k, axis=1)[:, self.k]
                        ),
                    )
        return candidate_ids, distances, reach

    def _tie_limit(self, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound just above all values that tie with each distance after rounding."""
        scale = 10.0**self.metric.decimals
        return np.maximum(
            (np.rint(distances * scale) + 0.51) / scale, distances * (1 + 1e-12)
        )

    def _hosts(self, signatures: np.ndarray, reach: np.ndarray, home: int) -> pa.Array:
        """Traverse the partitioning tree to find the other blocks within each site's search radius."""
        tree = self.space.tree
        lows, highs = tree.boxes(len(self.metric.axes))
        query_idx, target_blocks = [], []
        for start in range(0, len(signatures), _ROUTING_BATCH_SIZE):
            chunk = slice(start, start + _ROUTING_BATCH_SIZE)
            nodes = tree.roots
            while len(nodes):
                min_distances = self.metric.gaps(
                    signatures[chunk], lows[nodes], highs[nodes]
                ) * (1.0 + self.slack)
                in_radius = min_distances <= reach[chunk, None]
                is_leaf = tree.axes[nodes] == NO_AXIS
                row, column = np.nonzero(
                    in_radius & is_leaf & (self.space.blocks[nodes] != home)
                )
                query_idx.append(start + row)
                target_blocks.append(self.space.blocks[nodes[column]])
                nodes = tree.children[nodes[in_radius.any(axis=0) & ~is_leaf]].ravel()
        query_idx = np.concatenate(query_idx)
        target_blocks = np.concatenate(target_blocks)
        order = np.argsort(query_idx, kind="stable")
        return to_ragged_list_array(
            query_idx[order], target_blocks[order], len(signatures)
        )
