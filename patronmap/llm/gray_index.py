"""A hierarchical index of 64-bit fingerprints in Gray code order (based on Tang et al., EDBT 2015).

Fingerprints that are close in Gray code order share many bits. Each node covers a contiguous range and stores its
common bits as a mask and a pattern. Masks only gain bits with depth, so the lower bound on the Hamming distance
between two nodes never decreases. Once it exceeds the threshold, all descendant pairs can be pruned.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from patronmap.operators.clustering.components import min_reachable_nodes

NODE_PAIRS_PER_STEP = 2**15


class TreeLevel(NamedTuple):
    """The nodes at one depth: each node's start offset, common-bit mask and the values of those bits."""

    starts: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray


class GrayIndex:
    """A forest with one binary tree per group of distinct fingerprints, stored level by level."""

    def __init__(self, ranks: np.ndarray, group_starts: np.ndarray):
        """Build from unsigned Gray `ranks`, sorted within each group. Nodes split at their highest differing bit."""
        self.size = len(ranks)
        self.levels: list[TreeLevel] = []
        fingerprints = ranks ^ (ranks >> 1)
        rank_diffs = ranks ^ np.roll(ranks, 1)
        is_node_start = np.zeros(self.size, bool)
        is_node_start[group_starts] = True
        while True:
            starts = np.flatnonzero(is_node_start)
            and_bits = np.bitwise_and.reduceat(fingerprints, starts)
            or_bits = np.bitwise_or.reduceat(fingerprints, starts)
            self.levels.append(TreeLevel(starts, ~(and_bits ^ or_bits), and_bits))
            rank_diffs[starts] = 0
            if not rank_diffs.any():
                break
            max_diffs = np.repeat(
                np.maximum.reduceat(rank_diffs, starts),
                np.diff(starts, append=self.size),
            )
            is_node_start |= (rank_diffs == max_diffs) & (rank_diffs > 0)
        self.first_children = [
            np.searchsorted(child.starts, np.append(parent.starts, self.size))
            for parent, child in pairwise(self.levels)
        ]

    def components(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component.

        Fingerprints in the same group are linked if their Hamming distance is at most `max_distance`.
        """
        roots = np.arange(self.size)
        common_roots_by_depth = {}
        edges, edge_count = [], 0
        top_nodes = np.arange(len(self.levels[0].starts))
        stack = [(0, np.stack([top_nodes, top_nodes]))]
        while stack:
            depth, pairs = stack.pop()
            if pairs.shape[1] > NODE_PAIRS_PER_STEP:
                stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
                continue
            level, (left, right) = self.levels[depth], pairs
            if depth not in common_roots_by_depth:
                common_roots_by_depth[depth] = _find_common_roots(roots, level.starts)
            common_roots = common_roots_by_depth[depth]
            common_mask = level.mask[left] & level.mask[right]
            lower_bounds = np.bitwise_count(
                (level.pattern[left] ^ level.pattern[right]) & common_mask
            )
            is_candidate = (lower_bounds <= max_distance) & (
                (common_roots[left] != common_roots[right]) | (common_roots[left] < 0)
            )
            # All fingerprint pairs across these nodes are within the threshold, even if every bit outside the mask differs.
            is_match = (
                is_candidate
                & (left != right)
                & (lower_bounds + np.bitwise_count(~common_mask) <= max_distance)
            )
            edges.append(level.starts[pairs[:, is_match]])
            edge_count += edges[-1].shape[1]
            if (unresolved_pairs := pairs[:, is_candidate & ~is_match]).size:
                stack.append((depth + 1, self._child_pairs(depth, unresolved_pairs)))
            if edge_count >= self.size or not stack:
                roots = min_reachable_nodes(self.size, roots[np.hstack(edges)])[roots]
                edges = []
                edge_count = 0
                common_roots_by_depth = {}
        return roots

    def _child_pairs(self, depth: int, pairs: np.ndarray) -> np.ndarray:
        starts = self.first_children[depth][pairs]
        stops = self.first_children[depth][pairs + 1]
        children = starts[:, :, None] + np.array([[[0, 0, 1, 1]], [[0, 1, 0, 1]]])
        return children[
            :, (children < stops[:, :, None]).all(axis=0) & (children[0] <= children[1])
        ]


def _find_common_roots(roots: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the component root shared by all fingerprints in each node, or -1 if their roots differ."""
    min_roots = np.minimum.reduceat(roots, starts)
    return np.where(min_roots == np.maximum.reduceat(roots, starts), min_roots, -1)
