"""Multidimensional range partitioning: k-d tree blocks with roughly equal customer counts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.arrays import columns_to_matrix
from patronmap.functions.numbers import random_fraction
from patronmap.operators.trees import NO_AXIS, Trees

# As in Spark's range partitioning, split thresholds come from a bounded sample. They affect balance, not results.
SAMPLED_PER_BLOCK = 64
MAX_SAMPLE_SIZE = 1_000_000


@dataclass(frozen=True)
class SpacePartition:
    """A k-d tree whose leaves are the blocks. `blocks` maps each leaf node to its block ID."""

    columns: Sequence[str]
    tree: Trees
    blocks: np.ndarray

    @property
    def count(self) -> int:
        """The number of blocks."""
        return int(self.blocks[-1]) + 1

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's `block`."""

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = self.tree.leaves(columns_to_matrix(batch, self.columns))[:, 0]
                yield batch.append_column("block", pa.array(self.blocks[leaves]))

        return points.mapInArrow(assign_blocks, f"{points.schema.toDDL()}, block int")


def partition_space(
    points: DataFrame, num_rows: int, columns: Sequence[str], max_blocks: int
) -> SpacePartition:
    """Partition the feature space of `num_rows` points into up to `max_blocks` blocks. Identical points share a block."""
    sample = (
        sample_points(
            points,
            num_rows,
            columns,
            min(SAMPLED_PER_BLOCK * max_blocks, MAX_SAMPLE_SIZE),
        )
        if max_blocks > 1
        else None
    )
    queue = [(sample, max_blocks)]
    axes = []
    thresholds = []
    children = []
    for node, (node_points, num_blocks) in enumerate(queue):
        axis, threshold = (
            find_best_split(node_points, num_blocks // 2 / num_blocks)
            if num_blocks > 1
            else (NO_AXIS, 0.0)
        )
        axes.append(axis)
        thresholds.append(threshold)
        children.append(
            (node, node) if axis == NO_AXIS else (len(queue), len(queue) + 1)
        )
        if axis != NO_AXIS:
            is_left = node_points[:, axis] <= threshold
            left_blocks = min(
                max(round(num_blocks * is_left.mean()), 1), num_blocks - 1
            )
            queue += [
                (node_points[is_left], left_blocks),
                (node_points[~is_left], num_blocks - left_blocks),
            ]
    tree = Trees(
        np.array([0]), np.array(axes), np.array(thresholds), np.array(children)
    )
    return SpacePartition(
        tuple(columns), tree, np.cumsum(tree.axes == NO_AXIS, dtype=np.int32) - 1
    )


def sample_points(
    points: DataFrame, num_rows: int, columns: Sequence[str], size: int
) -> np.ndarray:
    """Return the coordinates of a deterministic uniform sample of at most `size` of the `num_rows` customers."""
    random_key = random_fraction("customer_id", seed=0)
    # Without the filter, every task would send its own top `size` rows.
    sample = (
        points.filter(f"{random_key} * {num_rows} < {2 * size}")
        .orderBy(F.expr(random_key))
        .selectExpr(*columns)
        .take(size)
    )
    return np.array(sample, dtype=np.float64).reshape(len(sample), len(columns))


def find_best_split(
    points: np.ndarray, left_fraction: float = 0.5
) -> tuple[int, float]:
    """Return the highest-variance axis and a threshold with about `left_fraction` of the points at or below it.

    Both sides of the split are non-empty. The axis is `NO_AXIS` if all points are identical.
    """
    stddevs = (points - points[0]).std(axis=0)
    if not stddevs.any():
        return NO_AXIS, 0.0
    axis = int(stddevs.argmax())
    values = np.sort(points[:, axis])
    candidates = np.flatnonzero(values[:-1] < values[1:])
    split_index = candidates[
        np.abs(candidates + 1 - left_fraction * len(values)).argmin()
    ]
    # Split at the midpoint so that the many tied values of a count feature don't lie on the block boundary.
    return axis, float(
        min(
            values[split_index : split_index + 2].mean(),
            np.nextafter(values[split_index + 1], -np.inf),
        )
    )


def group_nearby_points(points: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Split the row indices of `points` into groups of at most `max_size` nearby points."""
    stack, groups = [np.arange(len(points))], []
    while stack:
        indices = stack.pop()
        if len(indices) <= max_size:
            groups.append(indices)
        else:
            subset = points[indices]
            stack += np.array_split(
                indices[subset[:, subset.std(axis=0).argmax()].argsort(kind="stable")],
                2,
            )
    return groups
