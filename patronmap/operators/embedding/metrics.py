"""Customer distance metrics: Euclidean distance on features and Hamming distance on forest leaf assignments."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import ior
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronmap.functions.arrays import columns_to_matrix, squared_distances
from patronmap.operators.embedding.forest import Forest

# Leaves are processed in chunks of about this size so that they fit in the CPU cache.
_BYTES_PER_CHUNK = 131_072
_TREES_PER_WORD = 64


class Metric(Protocol):
    """Distance metric interface used by the nearest-neighbour search."""

    # Numeric columns used to partition the space into blocks.
    axes: Sequence[str]
    # Columns that determine distances. Customers with equal values in all of them are treated as duplicates.
    signature: Sequence[str]
    # Distances that agree to this many decimals are tied.
    decimals: int

    def prepare(self, customers: DataFrame) -> DataFrame:
        """Return `customer_id` with the axis and signature columns."""

    def read(self, rows: pa.Table) -> np.ndarray:
        """Return the signatures of prepared rows as a matrix."""

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise distances between the `left` (rows) and `right` (columns) signatures."""

    def gaps(
        self, signatures: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the distance from each signature (row) to any point in each bounding box (column)."""


@dataclass(frozen=True)
class Euclidean:
    """Euclidean distance between feature vectors."""

    axes: Sequence[str]
    decimals: int = 6

    @property
    def signature(self) -> Sequence[str]:
        return self.axes

    def prepare(self, customers: DataFrame) -> DataFrame:
        return customers.selectExpr(
            "customer_id", *(f"double({name}) AS {name}" for name in self.axes)
        )

    def read(self, rows: pa.Table) -> np.ndarray:
        return columns_to_matrix(rows, self.axes)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_distances(left, np.asfortranarray(right)))

    def gaps(
        self, signatures: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        sq_distances = np.zeros((len(signatures), len(lows)))
        for values, low, high in zip(signatures.T[:, :, None], lows.T, highs.T):
            sq_distances += (values - np.clip(values, low, high)) ** 2
        return np.sqrt(sq_distances)


@dataclass(frozen=True)
class LeafMismatch:
    """Hamming distance on leaf assignments: the number of trees in which two customers reach different leaves.

    A leaf is a box in feature space, so no point in a region disjoint from that box can share the leaf.
    Features are encoded as their rank among the forest's split thresholds, which matches the resolution
    at which the forest separates customers. Ranks have low cardinality, so the trees whose leaf excludes a rank
    are precomputed as a bitset for each customer, allowing 64 trees to be compared in one operation.
    """

    forest: Forest
    signature = ("leaves",)
    decimals = 0

    @property
    def axes(self) -> Sequence[str]:
        return [f"rank_{name}" for name in self.forest.features]

    def prepare(self, customers: DataFrame) -> DataFrame:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, nodes in self.forest.walk(batches):
                ranks = zip(
                    self.axes,
                    map(
                        np.searchsorted,
                        self._thresholds,
                        columns_to_matrix(batch, self.forest.features).T,
                    ),
                )
                leaves = [
                    row.tobytes()
                    for row in (nodes - self.forest.trees.roots).astype(np.uint16)
                ]
                yield pa.record_batch(
                    {
                        "customer_id": batch["customer_id"],
                        "leaves": leaves,
                        **dict(ranks),
                    }
                )

        schema = ", ".join(
            [
                "customer_id bigint",
                "leaves binary",
                *(f"{name} bigint" for name in self.axes),
            ]
        )
        return self.forest.inputs(customers).mapInArrow(encode, schema)

    def read(self, rows: pa.Table) -> np.ndarray:
        """Return each row's leaf indices, followed by the minimum rank per axis that lies in all of those leaves."""
        leaves = np.frombuffer(b"".join(rows["leaves"].to_pylist()), np.uint16).reshape(
            rows.num_rows, -1
        )
        lows = [
            self._leaf_boxes(leaves[chunk])[0].max(axis=2, initial=-1)
            for chunk in _make_chunk_slices(len(leaves), leaves[0])
        ]
        return np.hstack(
            [leaves, (np.hstack(lows).T + 1).astype(np.min_scalar_type(self._top_rank))]
        )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        num_trees = len(self.forest.tree_ids)
        distinct_ranks = [self._distinct(ranks) for ranks in right[:, num_trees:].T]
        if not 0 < 3 * sum(len(ranks) for ranks, _ in distinct_ranks) < len(right):
            return _unequal_leaves(left[:, :num_trees], right[:, :num_trees])
        mismatch_bitsets = [
            (
                _build_tree_bitsets(np.greater_equal, lows, ranks)
                | _build_tree_bitsets(np.less, highs, ranks),
                inverse,
            )
            for lows, highs, (ranks, inverse) in zip(
                *self._leaf_boxes(left), distinct_ranks
            )
        ]
        return _count_union_bits(mismatch_bitsets, len(left), len(right))

    def gaps(
        self, signatures: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        mismatch_bitsets = []
        for predicate, leaf_bounds, box_bounds in zip(
            (np.greater_equal, np.less), self._leaf_boxes(signatures), (highs, lows)
        ):
            for bounds, (ranks, inverse) in zip(
                leaf_bounds,
                map(self._distinct, np.ceil(box_bounds.T).clip(0, self._top_rank)),
            ):
                mismatch_bitsets.append(
                    (_build_tree_bitsets(predicate, bounds, ranks), inverse)
                )
        return _count_union_bits(mismatch_bitsets, len(signatures), len(lows))

    def _leaf_boxes(self, signatures: np.ndarray) -> np.ndarray:
        """Return the lower and upper leaf bounds, each indexed by (axis, customer, tree).

        The last 64-bit word is padded with a root's bounding box, which never causes a mismatch.
        """
        roots = self.forest.trees.roots
        nodes = np.zeros(
            (len(signatures), len(roots) + -len(roots) % _TREES_PER_WORD), np.intp
        )
        np.add(signatures[:, : len(roots)], roots, out=nodes[:, : len(roots)])
        return np.ascontiguousarray(
            self._boxes.take(nodes, axis=0).transpose(2, 3, 0, 1)
        )

    def _distinct(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct_ranks, inverse = np.unique(ranks.astype(np.intp), return_inverse=True)
        return distinct_ranks.astype(self._boxes.dtype), inverse

    @cached_property
    def _top_rank(self) -> int:
        return max(map(len, self._thresholds), default=0)

    @cached_property
    def _thresholds(self) -> list[np.ndarray]:
        trees = self.forest.trees
        return [
            np.unique(trees.cuts[trees.axes == axis])
            for axis in range(len(self.forest.features))
        ]

    @cached_property
    def _boxes(self) -> np.ndarray:
        """Each node's bounding box (low < rank <= high on each axis), in the smallest dtype that fits."""
        trees = self.forest.trees
        ranks = np.zeros(len(trees.cuts))
        for axis, thresholds in enumerate(self._thresholds):
            ranks[trees.axes == axis] = np.searchsorted(
                thresholds, trees.cuts[trees.axes == axis]
            )
        bounds = np.stack(
            replace(trees, cuts=ranks).boxes(len(self._thresholds)), axis=1
        )
        return bounds.clip(-1, self._top_rank, out=bounds).astype(
            np.min_scalar_type(-1 - self._top_rank)
        )


def _unequal_leaves(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count leaf mismatches tree by tree. This is faster than bitsets when few rows in `right` share a rank."""
    right_by_tree = np.ascontiguousarray(right.T)
    mismatches = np.zeros((len(left), len(right)))
    # Summing in uint8 is several times faster; process 255 trees at a time to avoid overflow.
    for start in range(0, len(right_by_tree), 255):
        chunk = slice(start, start + 255)
        for counts, leaves in zip(mismatches, left):
            counts += (
                (right_by_tree[chunk] != leaves[chunk, None])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
    return mismatches


def _build_tree_bitsets(
    predicate: np.ufunc, bounds: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Build bitsets indexed by (rank, word, customer), setting a tree's bit where `predicate(bound, rank)` holds."""
    words = np.empty(
        (len(ranks), bounds.shape[1] // _TREES_PER_WORD, len(bounds)), np.uint64
    )
    for chunk in _make_chunk_slices(len(ranks), bounds):
        bits = np.packbits(
            predicate(bounds.ravel(), ranks[chunk, None]), bitorder="little"
        ).view(np.uint64)
        words[chunk] = bits.reshape(words[chunk].mT.shape).mT
    return words


def _count_union_bits(
    bitsets: Sequence[tuple[np.ndarray, np.ndarray]], customers: int, num_targets: int
) -> np.ndarray:
    """Count the set bits in the union of `bitsets` for each customer (row) and target (column).

    Each entry pairs a `_build_tree_bitsets` result with every target's index into its rank dimension.
    """
    counts = np.zeros((num_targets, customers), np.uint32)
    if bitsets := [(words, inverse) for words, inverse in bitsets if words.any()]:
        for chunk in _make_chunk_slices(num_targets, bitsets[0][0][0]):
            union = reduce(
                ior, (words.take(inverse[chunk], axis=0) for words, inverse in bitsets)
            )
            np.bitwise_count(union).astype(np.uint32).sum(axis=1, out=counts[chunk])
    return np.ascontiguousarray(counts.T, np.float64)


def _make_chunk_slices(count: int, sample_item: np.ndarray) -> list[slice]:
    """Split `count` items, each the size of `sample_item`, into slices of about `_BYTES_PER_CHUNK` bytes."""
    chunk_size = _BYTES_PER_CHUNK // max(sample_item.nbytes, 1) + 1
    return [slice(start, start + chunk_size) for start in range(0, count, chunk_size)]
