"""Decision forest representation and leaf assignment for customers.

Customers who share many leaves are similar in the features that matter for the forest's prediction target.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronmap.functions.arrays import (
    columns_to_matrix,
    matrix_to_list_array,
    column_to_numpy,
)
from patronmap.operators.relational import spread
from patronmap.operators.trees import NO_AXIS, Trees

# The forest is sent to every task, so its size is capped. A node index within a tree fits in 16 bits.
MAX_FOREST_NODES = 5_000_000
MAX_TREE_NODES = 65_536

# Number of (customer, tree) pairs traversed per batch.
_TRAVERSAL_BATCH_SIZE = 65_536

# (feature, threshold, left child index, right child index). The feature is None for a leaf.
Node = tuple[str | None, float | None, int | None, int | None]


@dataclass(frozen=True)
class Forest:
    """Decision trees over named features. Each tree's nodes are stored contiguously, root first."""

    features: Sequence[str]
    tree_ids: np.ndarray
    trees: Trees

    def __post_init__(self) -> None:
        tree_sizes = np.diff(self.trees.roots, append=len(self.trees.axes))
        if (
            tree_sizes.sum() > MAX_FOREST_NODES
            or tree_sizes.max(initial=0) > MAX_TREE_NODES
        ):
            raise ValueError(
                f"A forest may have {MAX_FOREST_NODES} nodes, and {MAX_TREE_NODES} in one tree"
            )

    @classmethod
    def from_trees(cls, trees: Mapping[int, Sequence[Node]]) -> "Forest":
        """Build a forest from each tree's list of nodes, ordered by tree ID."""
        tree_ids = sorted(trees)
        features = sorted(
            {node[0] for nodes in trees.values() for node in nodes} - {None}
        )
        roots, axes, thresholds, children = [], [], [], []
        for tree_id in tree_ids:
            root = len(axes)
            splits = _find_reachable_splits(tree_id, trees[tree_id])
            roots.append(root)
            for node_index, (feature, threshold, left, right) in enumerate(
                trees[tree_id]
            ):
                is_split = node_index in splits
                axes.append(features.index(feature) if is_split else NO_AXIS)
                thresholds.append(threshold if is_split else 0.0)
                children.append(
                    (root + left, root + right)
                    if is_split
                    else (root + node_index,) * 2
                )
        flat_trees = Trees(
            np.intp(roots),
            np.intp(axes),
            np.float64(thresholds),
            np.intp(children).reshape(-1, 2),
        )
        return cls(features, np.int64(tree_ids), flat_trees)

    def inputs(self, customers_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select `customer_id`, `extra_columns` and the forest's features. Raise ValueError if a feature is missing."""
        missing_features = [
            name for name in self.features if name not in customers_df.columns
        ]
        if missing_features:
            raise ValueError(
                f"The forest splits on unknown features: {', '.join(missing_features)}"
            )
        return spread(
            customers_df.selectExpr(
                *dict.fromkeys(["customer_id", *extra_columns, *self.features])
            )
        )

    def walk(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batch slices, each with the leaf node reached by every customer (row) in every tree (column)."""
        chunk_size = max(1, _TRAVERSAL_BATCH_SIZE // max(len(self.tree_ids), 1))
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield chunk, self.trees.leaves(columns_to_matrix(chunk, self.features))


def assign_leaves(customers_df: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per customer and `tree_id`, with the index of the assigned `leaf` among that tree's nodes."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, leaf_nodes in forest.walk(batches):
            yield pa.record_batch(
                {
                    "customer_id": np.repeat(
                        column_to_numpy(batch, "customer_id"), len(forest.tree_ids)
                    ),
                    "tree_id": np.tile(forest.tree_ids, batch.num_rows),
                    "leaf": (leaf_nodes - forest.trees.roots).astype(np.int32).ravel(),
                }
            )

    return forest.inputs(customers_df).mapInArrow(
        assign_batches, "customer_id bigint, tree_id bigint, leaf int"
    )


def one_hot_leaves(customers_df: DataFrame, forest: Forest) -> DataFrame:
    """One-hot encode each customer's leaves as a sparse vector of length `vector_size` with ones at `indices`.

    Only leaves reached by at least one customer are indexed, ordered by tree and node index. A first pass
    collects them to the driver; their count is bounded by the number of nodes in the forest.
    """

    def find_reached_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_reached = np.zeros(len(forest.trees.axes), dtype=bool)
        for _, leaf_nodes in forest.walk(batches):
            is_reached[leaf_nodes] = True
        yield pa.record_batch({"node": np.flatnonzero(is_reached)})

    features_df = forest.inputs(customers_df)
    reached_leaves = sorted(
        row.node
        for row in features_df.mapInArrow(find_reached_leaves, "node bigint")
        .distinct()
        .collect()
    )
    node_to_index = np.zeros(len(forest.trees.axes), dtype=np.int32)
    node_to_index[reached_leaves] = np.arange(len(reached_leaves))
    vector_size = pa.scalar(len(reached_leaves), pa.int32())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, leaf_nodes in forest.walk(batches):
            yield pa.record_batch(
                {
                    "customer_id": batch["customer_id"],
                    "vector_size": pa.repeat(vector_size, batch.num_rows),
                    "indices": matrix_to_list_array(node_to_index[leaf_nodes]),
                }
            )

    return features_df.mapInArrow(
        encode_batches, "customer_id bigint, vector_size int, indices array<int>"
    )


def _find_reachable_splits(tree_id: int, nodes: Sequence[Node]) -> set[int]:
    """Return the indices of the split nodes reachable from the root.

    Raise ValueError if a path does not end in its own leaf or a split has no threshold.
    """
    splits, visited, stack = set(), set(), [0]
    while stack:
        node_index = stack.pop()
        if node_index not in range(len(nodes)) or node_index in visited:
            raise ValueError(
                f"Tree {tree_id} is malformed: a path to node {node_index} reaches no leaf of its own"
            )
        visited.add(node_index)
        feature, threshold, left, right = nodes[node_index]
        if feature is not None:
            if threshold is None or np.isnan(threshold):
                raise ValueError(
                    f"Tree {tree_id} is malformed: node {node_index} has no threshold"
                )
            splits.add(node_index)
            stack += [left, right]
    return splits
