"""Binary trees with axis-aligned splits, used for both forests and spatial partitioning."""

from dataclasses import dataclass

import numpy as np

NO_AXIS = -1


@dataclass(frozen=True)
class Trees:
    """The nodes of one or more trees, stored in flat arrays.

    A point goes to the first (left) of a node's two `children` if its value on the split axis is at or
    below the node's threshold in `cuts`. A leaf has axis `NO_AXIS` and is its own child.
    """

    roots: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each point (row) in each tree (column)."""
        return self.descend(
            points,
            np.arange(len(points))[:, None],
            np.tile(self.roots, (len(points), 1)),
        )

    def descend(
        self, points: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaves reached by the points at `row_indices`, starting from the corresponding `nodes`."""
        values = points.ravel()
        row_offsets = row_indices * points.shape[1]
        while ((axes := self.axes.take(nodes)) != NO_AXIS).any():
            nodes = self.children.take(
                2 * nodes + (values.take(row_offsets + axes) > self.cuts.take(nodes))
            )
        return nodes

    def boxes(self, num_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's bounding box: the per-axis bounds low < value <= high of the points that reach it."""
        lows = np.full((len(self.axes), num_features), -np.inf)
        highs = np.full((len(self.axes), num_features), np.inf)
        level = self.roots
        while len(level := level[self.axes[level] != NO_AXIS]):
            left, right = self.children[level].T
            lows[left] = lows[right] = lows[level]
            highs[left] = highs[right] = highs[level]
            highs[left, self.axes[level]] = np.minimum(
                highs[level, self.axes[level]], self.cuts[level]
            )
            lows[right, self.axes[level]] = np.maximum(
                lows[level, self.axes[level]], self.cuts[level]
            )
            level = np.concatenate([left, right])
        return lows, highs
