"""Sums of Euclidean distances from each query point to each group of source points. Results have one row per group."""

import math
from collections.abc import Iterable, Iterator
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np
from numpy.polynomial import chebyshev

from patronmap.functions.arrays import squared_distances

_DISTANCE_CHUNK_SIZE = 65_536
_INTERPOLATION_CHUNK_SIZE = 1024

# Points per strip (block of nearby points), sized so that the distance matrix of two strips fits in the CPU cache.
_STRIP_POINTS = 256
_CACHE_LINE_BYTES = 64

# With this many nodes per axis, the far-field approximation matches the direct sum to about 13 digits.
_CHEBYSHEV_NODES = chebyshev.chebpts1(16)
_TO_NODE_WEIGHTS = np.linalg.inv(
    chebyshev.chebvander(_CHEBYSHEV_NODES, len(_CHEBYSHEV_NODES) - 1)
)
_GRID = np.stack(
    np.meshgrid(_CHEBYSHEV_NODES, _CHEBYSHEV_NODES, indexing="ij"), axis=-1
).reshape(-1, 2)
_MIN_BOX_POINTS = 2 * len(_CHEBYSHEV_NODES) ** 2


class Grouped(NamedTuple):
    """Points with their weights and group ids. Group ids are sorted and contiguous, starting at 0."""

    points: np.ndarray
    weights: np.ndarray
    groups: np.ndarray

    def take(self, rows: np.ndarray) -> "Grouped":
        """Select points by row index or boolean mask."""
        return Grouped(*(array[rows] for array in self))

    def split(self) -> list["Grouped"]:
        """Split into one `Grouped` per group."""
        starts = np.flatnonzero(np.diff(self.groups)) + 1
        return list(map(Grouped, *(np.split(array, starts) for array in self)))

    @classmethod
    def joined(cls, parts: Iterable["Grouped"]) -> "Grouped":
        """Concatenate the parts in order."""
        return cls(*map(np.concatenate, zip(*parts)))


class ChebyshevBox(NamedTuple):
    """A 2D bounding box with a grid of Chebyshev nodes for interpolating smooth functions inside it."""

    low: np.ndarray
    high: np.ndarray

    def nodes(self, origin: np.ndarray) -> np.ndarray:
        """Return the nodes relative to a nearby origin, which preserves precision at large coordinates."""
        return (_GRID + 1) * self._half_sides() + (self.low - origin)

    def node_weights(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the node weights that approximate the given weighted points."""
        basis_x, basis_y = self._polynomials(points) @ _TO_NODE_WEIGHTS
        return ((basis_x.T * weights) @ basis_y).ravel()

    def interpolate(
        self, node_values: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (slice, interpolated values) for each chunk of `points`. `node_values` has one row per function."""
        for start in range(0, len(points), _INTERPOLATION_CHUNK_SIZE):
            chunk = slice(start, start + _INTERPOLATION_CHUNK_SIZE)
            basis_x, basis_y = self._polynomials(points[chunk]) @ _TO_NODE_WEIGHTS
            yield chunk, node_values @ (
                basis_x[:, :, None] * basis_y[:, None, :]
            ).reshape(-1, len(_GRID)).T

    def stand_in(self, group: Grouped, count: int) -> Grouped:
        """Approximate a group by `count` weighted nodes per axis, or return it as is if float precision is too low."""
        if (self._half_sides() < 1e4 * np.spacing(np.abs(self.low))).any():
            return group
        # Nodes are rounded at large coordinates, so solve for the weights at their actual positions.
        diagonal = (
            chebyshev.chebpts1(count)[:, None] + 1
        ) * self._half_sides() + self.low
        basis_x, basis_y = self._polynomials(group.points, count) @ np.linalg.inv(
            self._polynomials(diagonal, count)
        )
        nodes = np.stack(np.meshgrid(*diagonal.T, indexing="ij"), axis=-1).reshape(
            -1, 2
        )
        return Grouped(
            nodes,
            ((basis_x.T * group.weights) @ basis_y).ravel(),
            np.full(len(nodes), group.groups[0]),
        )

    def _polynomials(
        self, points: np.ndarray, count: int = len(_CHEBYSHEV_NODES)
    ) -> np.ndarray:
        return chebyshev.chebvander(
            ((points - self.low) / self._half_sides() - 1).T, count - 1
        )

    def _half_sides(self) -> np.ndarray:
        sides = self.high - self.low
        return np.maximum(sides, 1e-3 * sides.max() + 1e-100) / 2


class Patch:
    """2D points of one group, approximated by their bounding box's weighted nodes from at least one box width away."""

    def __init__(self, group: Grouped):
        self._group = group
        self._box = ChebyshevBox(group.points.min(axis=0), group.points.max(axis=0))
        self._sides = self._box.high - self._box.low
        self._stand_in = cache(partial(self._box.stand_in, group))

    def seen_from(self, query_box: ChebyshevBox) -> Iterator[Grouped]:
        """Yield the fewest weighted points that preserve distance sums within `query_box` (Warren and Salmon, 1992)."""
        size = len(self._group.points)
        width = self._sides.max()
        gap = math.hypot(
            *np.maximum(
                query_box.low - self._box.high, self._box.low - query_box.high
            ).clip(0)
        )
        if 0 < width <= gap < np.inf:
            # A more distant query box needs fewer nodes for the same accuracy.
            count = min(
                math.ceil(
                    len(_CHEBYSHEV_NODES) * math.asinh(2) / math.asinh(2 * gap / width)
                )
                + 1,
                len(_CHEBYSHEV_NODES),
            )
            yield self._stand_in(count) if count**2 < size else self._group
        elif size > len(_GRID) and 0 < width < np.inf:
            for half in self._halves:
                yield from half.seen_from(query_box)
        else:
            yield self._group

    @cached_property
    def _halves(self) -> list["Patch"]:
        is_upper = (self._group.points - self._box.low)[
            :, self._sides.argmax()
        ] > self._sides.max() / 2
        return [Patch(self._group.take(mask)) for mask in (~is_upper, is_upper)]


def plane_sums(points: np.ndarray, sources: Grouped, members: np.ndarray) -> np.ndarray:
    """Sum distances from each 2D point to each set of groups. `members` is a (sets, groups) membership matrix."""
    sums = np.zeros((len(members), len(points)))
    _add_interpolated_sums(sums, members, points, np.arange(len(points)), sources)
    return sums


def mutual_sums(left: Grouped, right: Grouped) -> tuple[np.ndarray, np.ndarray]:
    """Sum distances from each left point to each right group, and from each right point to each left group."""
    if left.points.shape[1] == 2:
        to_right = plane_sums(left.points, right, np.eye(right.groups[-1] + 1))
        return to_right, plane_sums(right.points, left, np.eye(left.groups[-1] + 1))
    to_right = np.zeros((right.groups[-1] + 1, len(left.points)))
    to_left = np.zeros((left.groups[-1] + 1, len(right.points)))
    strips = _strips(left, _STRIP_POINTS)
    order = np.concatenate(strips)
    points, weights, groups = left.take(order)
    strip_distances = _StripDistances(
        points, np.cumsum([0, *map(len, strips)]).tolist()
    )
    for columns in _strips(right, _STRIP_POINTS):
        targets, target_weights, target_groups = right.take(columns)
        forward_sums = np.empty(len(points))
        reverse_sums = np.zeros((len(to_left), len(columns)))
        for rows, distances in strip_distances.to(targets):
            np.dot(target_weights, distances, out=forward_sums[rows])
            reverse_sums[groups[rows.start]] += distances.dot(weights[rows])
        to_right[target_groups[0]] += forward_sums
        to_left[:, columns] = reverse_sums
    return to_right[:, np.argsort(order)], to_left


def _strips(side: Grouped, size: int) -> list[np.ndarray]:
    """Partition row indices into strips of at most `size` nearby points from the same group."""
    pending = np.split(
        np.arange(len(side.groups)), np.flatnonzero(np.diff(side.groups)) + 1
    )
    strips = []
    axes = np.ascontiguousarray(side.points.T)
    while pending:
        rows = pending.pop()
        if len(rows) <= size:
            strips.append(rows)
        else:
            coords = axes.take(rows, axis=1)
            split_index = math.ceil(len(rows) / size) // 2 * size
            rows = rows[coords[coords.var(axis=1).argmax()].argsort(kind="stable")]
            pending += [rows[:split_index].copy(), rows[split_index:].copy()]
    return strips


class _StripDistances:
    """Distances from strips delimited by `offsets`. Uses a matrix product, which is faster than taking differences."""

    def __init__(self, points: np.ndarray, offsets: list[int]):
        self._axes = np.ascontiguousarray(points.T)
        self._strips = list(map(slice, offsets, offsets[1:]))
        self._lows, self._highs = (
            ufunc.reduceat(self._axes, offsets[:-1], axis=1).T
            for ufunc in (np.minimum, np.maximum)
        )
        self._terms = np.ones((len(self._axes) + 2, len(points)))
        buffer = np.empty(_STRIP_POINTS**2 + _CACHE_LINE_BYTES)
        self._room = buffer[
            -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :
        ]

    def to(self, targets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each strip (columns) with its distances to a strip of `targets` (rows), overwriting a shared buffer."""
        low, centre, high = np.sort(targets, axis=0)[[0, len(targets) // 2, -1]]
        centred_targets = targets - centre
        centred = np.subtract(self._axes, centre[:, None], out=self._terms[:-2])
        target_norms = np.einsum("ij,ij->i", centred_targets, centred_targets)
        norms = np.einsum("ij,ij->j", centred, centred, out=self._terms[-2])
        factors = np.column_stack(
            [-2 * centred_targets, np.ones(len(centred_targets)), target_norms]
        )
        gaps = np.maximum(np.maximum(self._lows - high, low - self._highs), 0)
        may_be_close = (gaps**2).sum(axis=1) <= 1.1e-4 * target_norms.max()
        for rows, needs_check in zip(self._strips, may_be_close):
            squares = self._room[: len(targets) * (rows.stop - rows.start)].reshape(
                len(targets), -1
            )
            np.matmul(factors, self._terms[:, rows], out=squares)
            if needs_check:
                _redo_close_pairs(squares, targets, self._axes[:, rows].T, norms[rows])
            yield rows, np.sqrt(squares, out=squares)


def _redo_close_pairs(
    squares: np.ndarray, targets: np.ndarray, points: np.ndarray, norms: np.ndarray
) -> None:
    """Recompute pairs much closer to each other than to the centre from differences, to avoid cancellation error."""
    row, column = np.divmod(np.flatnonzero(squares <= 1e-4 * norms), len(points))
    squares[row, column] = ((targets[row] - points[column]) ** 2).sum(axis=1)


def _add_interpolated_sums(
    sums: np.ndarray,
    members: np.ndarray,
    points: np.ndarray,
    rows: np.ndarray,
    sources: Grouped,
) -> None:
    """Add the distances from `points[rows]` to all `sources` into `sums`, in roughly O(n log n) time.

    Within a bounding box, the distance sum to sources at least one box width away (the far field) is very
    smooth, so it is evaluated on a grid of Chebyshev nodes and interpolated (Fong and Darve, 2009).
    Near-field sources are handled by recursing into each half of the box.
    """
    box_points = points[rows]
    low = box_points.min(axis=0)
    high = box_points.max(axis=0)
    width = (high - low).max()
    if (
        len(rows) <= _MIN_BOX_POINTS
        or len(sources.points) <= _MIN_BOX_POINTS
        or not width
    ):
        set_indices, totals = _sum_distances_directly(box_points, sources, members)
        sums[np.ix_(set_indices, rows)] += totals
        return
    is_far = ((sources.points - np.clip(sources.points, low, high)) ** 2).sum(
        axis=1
    ) >= width**2
    if is_far.any():
        box = ChebyshevBox(low, high)
        far = sources.take(is_far)
        set_indices, node_values = _sum_distances_directly(
            box.nodes(origin=low), far._replace(points=far.points - low), members
        )
        for chunk, totals in box.interpolate(node_values, box_points):
            sums[np.ix_(set_indices, rows[chunk])] += totals
    is_upper = (box_points - low)[:, (high - low).argmax()] > width / 2
    near = sources.take(~is_far)
    for half in (rows[~is_upper], rows[is_upper]):
        _add_interpolated_sums(sums, members, points, half, near)


def _sum_distances_directly(
    points: np.ndarray, sources: Grouped, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the group sets present in `sources`, and each point's exact distance sum to each set."""
    starts = np.flatnonzero(np.diff(sources.groups, prepend=-1))
    source_points = np.asfortranarray(sources.points)
    totals = np.empty((len(starts), len(points)))
    for rows in _split_into_chunks(np.arange(len(points)), len(sources.points)):
        distances = squared_distances(points[rows], source_points)
        np.sqrt(distances, out=distances)
        distances *= sources.weights
        totals[:, rows] = np.add.reduceat(distances, starts, axis=1).T
    membership = members[:, sources.groups[starts]]
    set_indices = np.flatnonzero(membership.any(axis=1))
    return set_indices, membership[set_indices] @ totals


def _split_into_chunks(rows: np.ndarray, num_sources: int) -> list[np.ndarray]:
    chunk_size = max(8, _DISTANCE_CHUNK_SIZE // max(num_sources, 1))
    return np.split(rows, range(chunk_size, len(rows), chunk_size))
