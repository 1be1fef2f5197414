"""Proxy points that approximate distance sums over many points with a few weighted nodes, in any dimension.

The distance to a point outside a bounding box is smooth inside the box, so polynomial interpolation approximates it
to about 13 digits. This works in both directions: the weighted nodes give a target box the same sum as the original
points, and the target's sums at the nodes can be interpolated to every point. The narrower an axis is relative to the
gap to the target, the fewer degrees it needs, capped at its number of distinct values. The original points are used
wherever nodes would not reduce the count.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from patronmap.functions.distance_sums import Grouped

# Each degree decays a term by its axis' rate, measured in 1/16 natural-log units. Terms whose total decay
# exceeds the budget are dropped.
_RATE_UNITS = 16
_DEGREE_BUDGET = 30 * _RATE_UNITS

# Cross terms decay more slowly, as if the gap to the target were scaled by this factor.
_GAP_RATIO = 0.7

# Gaps are rounded down to these multiples of the cell width, so that targets at similar distances share nodes.
_TIERS = np.outer(2.0 ** np.arange(-2, 8), [1, 1.4]).ravel()
NO_TIER = -1

_SMALL_CELL_POINTS = 128
_MAX_NODES = 4096
_TERM_CHUNK_SIZE = 65_536

# Cost of evaluating one term at one point, relative to one step of a matrix multiplication.
_PRODUCT_COST = 48

# Split a cell only if its proxy count exceeds the first fraction of its points, and splitting cuts that count
# to at most the second fraction of itself.
_SMALL_FRACTION = 1 / 32
_SPLIT_RATIO = 0.9


class ProxyPoints:
    """Source points and the proxy nodes that approximate them for each of several bounding boxes, the *targets*.

    Points and nodes share one index space, with the points first. Indices are deterministic for the same arguments.
    """

    def __init__(self, sites: Grouped, lows: np.ndarray, highs: np.ndarray):
        self._sites, self.size = sites, len(sites.points)
        self._shown: list[tuple[np.ndarray, np.ndarray]] = []
        self._nodes: dict[Cell, dict[int, np.ndarray]] = {}
        for rows in np.split(
            np.arange(self.size), np.flatnonzero(np.diff(sites.groups)) + 1
        ):
            for cell, tiers, targets in _build_cell_cover(
                sites.points, rows, lows, highs, np.ones(len(lows), bool)
            )[1]:
                for tier in np.unique(tiers[targets]):
                    indices = cell.rows
                    if tier != NO_TIER:
                        indices = self._nodes.setdefault(cell, {})[tier] = (
                            self.size + np.arange(cell.sizes[tier])
                        )
                        self.size += len(indices)
                    self._shown.append((indices, targets & (tiers == tier)))

    def sites(self) -> Grouped:
        """Return all points and weighted nodes, ordered by index rather than by group."""
        parts = [self._sites]
        for cell, tiers in self._nodes.items():
            points, weights, groups = self._sites.take(cell.rows)
            for nodes, node_weights in NewtonPolynomials(
                cell, points, list(tiers)
            ).stand_ins(weights):
                parts.append(
                    Grouped(nodes, node_weights, np.full(len(nodes), groups[0]))
                )
        return Grouped.joined(parts)

    def seen_by(self, targets: slice) -> np.ndarray:
        """Return a bitmask per point or node, marking which of the given targets use it."""
        bitmasks = np.zeros(self.size, np.int64)
        for indices, is_used in self._shown:
            if bits := (1 << np.flatnonzero(is_used[targets])).sum():
                bitmasks[indices] |= bits
        return bitmasks

    def at_points(self, indices: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Interpolate the targets' sums at the ascending `indices` to every source point (one column each)."""
        is_point = indices < len(self._sites.points)
        totals = np.zeros((len(sums), len(self._sites.points)))
        totals[:, indices[is_point].astype(np.intp)] = sums[:, is_point]
        for cell, tiers in self._nodes.items():
            node_sums = [
                sums[:, np.searchsorted(indices, nodes)] for nodes in tiers.values()
            ]
            totals[:, cell.rows] += NewtonPolynomials(
                cell, self._sites.points[cell.rows], list(tiers)
            ).through(node_sums)
        return totals


class Cell:
    """A subset of one group's points, with its bounding box and the node count required at each tier (`sizes`)."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        ordered = np.sort(np.ascontiguousarray(points[rows].T))
        self.rows = rows
        self.low = ordered[:, 0].copy()
        self.high = ordered[:, -1].copy()
        self._sides = self.high - self.low
        self._distinct = 1 + (ordered[:, 1:] > ordered[:, :-1]).sum(axis=1)
        self.width = self._sides.max()
        # The last entry corresponds to `NO_TIER`.
        self.sizes = np.full(len(_TIERS) + 1, len(rows))
        self.is_divisible = (
            len(rows) > _SMALL_CELL_POINTS and 1e-100 < self.width < np.inf
        )
        if self.is_divisible:
            self.axes = np.argsort(self._sides, kind="stable")[
                np.count_nonzero(self._sides == 0) :
            ]
            aspect_ratios = self.width / np.maximum(
                self._sides[self.axes], 1e-20 * self.width
            )
            self.rates = (
                _RATE_UNITS
                * np.arcsinh(2 * _GAP_RATIO * np.outer(_TIERS, aspect_ratios))
            ).astype(np.intp)
            for tier in range(len(_TIERS)):
                if (degrees := self.degrees(tier)) is not None:
                    self.sizes[tier:-1] = (
                        self.rates[tier:] @ degrees.astype(float) <= _DEGREE_BUDGET
                    ).sum(axis=1)
                    break

    def degrees(self, tier: int) -> np.ndarray | None:
        """Return the degree per axis (row) of each term a tier needs, or None if there are too many terms."""
        degrees, budget = [], np.array([_DEGREE_BUDGET])
        for rate, num_distinct in zip(self.rates[tier], self._distinct[self.axes]):
            counts = np.minimum(budget // rate + 1, num_distinct)
            ends = counts.cumsum()
            if ends[-1] > min(len(self.rows) // 2, _MAX_NODES):
                return None
            degree = np.arange(ends[-1]) - (ends - counts).repeat(counts)
            degrees, budget = [
                *(prev.repeat(counts) for prev in degrees),
                degree,
            ], budget.repeat(counts) - degree * rate
        return np.array(degrees)

    def tiers(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return each target's distance tier, or `NO_TIER` if it uses the original points."""
        gaps = np.sqrt(
            (np.maximum(lows - self.high, self.low - highs).clip(0) ** 2).sum(axis=1)
        )
        tiers = (gaps[:, None] >= _TIERS * self.width).sum(axis=1) - 1
        return np.where(self.sizes[tiers] < len(self.rows), tiers, NO_TIER)

    def halves(self, points: np.ndarray) -> list[np.ndarray]:
        """Split the cell's rows at the midpoint of its widest axis."""
        axis = self._sides.argmax()
        is_upper = points[self.rows, axis] - self.low[axis] > self.width / 2
        return [self.rows[~is_upper], self.rows[is_upper]]


def _build_cell_cover(
    points: np.ndarray,
    rows: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[Cell, np.ndarray, np.ndarray]]]:
    """Recursively split rows into cells; return the proxy count per target and (cell, tiers, target mask) tuples."""
    cell = Cell(points, rows)
    tiers = cell.tiers(lows, highs)
    sizes = cell.sizes[tiers]
    should_split = targets & (
        sizes > max(_SMALL_CELL_POINTS, _SMALL_FRACTION * len(rows))
    )
    if not cell.is_divisible or not should_split.any():
        return sizes, [(cell, tiers, targets)]
    children = [
        _build_cell_cover(points, half, lows, highs, should_split)
        for half in cell.halves(points)
    ]
    split_sizes = children[0][0] + children[1][0]
    should_split = should_split & (split_sizes <= _SPLIT_RATIO * sizes)
    cells = [(cell, tiers, targets & ~should_split)]
    cells += [
        (child, child_tiers, mask & should_split)
        for _, cover in children
        for child, child_tiers, mask in cover
    ]
    return np.where(should_split, split_sizes, sizes), [
        entry for entry in cells if entry[2].any()
    ]


class NewtonPolynomials:
    """Newton interpolation over a cell's points, with the terms needed by each of the given ascending tiers.

    Each term has one node. Because a tier's set of terms is downward closed, interpolation only needs the inverse of
    each axis' triangular basis matrix (Chkifa, Cohen and Schwab, 2014).
    """

    def __init__(self, cell: Cell, points: np.ndarray, tiers: Sequence[int]):
        self._cell = cell
        self._degrees = cell.degrees(tiers[0])
        self._kept = [
            np.flatnonzero(cell.rates[tier] @ self._degrees <= _DEGREE_BUDGET)
            for tier in tiers
        ]
        per_axis = map(
            _newton_basis, points.T[cell.axes], self._degrees.max(axis=1) + 1
        )
        self._places, self._bases, self._inverses = zip(*per_axis)

    def stand_ins(self, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each tier, the proxy nodes and node weights that approximate the weighted points."""
        moments = _Terms(self._bases, self._degrees).weighted_sums(weights)
        for kept in self._kept:
            nodes = np.tile(self._cell.low, (len(kept), 1))
            nodes[:, self._cell.axes] = np.column_stack(
                [*map(np.take, self._places, self._degrees[:, kept])]
            )
            yield nodes, self._to_coefficients(kept).combined(moments[None, kept])[0]

    def through(self, node_values: Sequence[np.ndarray]) -> np.ndarray:
        """Interpolate functions (rows) from each tier's nodes to the cell's points, and sum over the tiers."""
        coefficients = np.zeros((len(node_values[0]), self._degrees.shape[1]))
        for kept, values in zip(self._kept, node_values):
            # Subtract the value at the first node to preserve precision in the non-constant terms.
            coefficients[:, 0] += values[:, 0]
            coefficients[:, kept] += self._to_coefficients(
                kept, transposed=True
            ).combined(values - values[:, :1])
        return _Terms(self._bases, self._degrees).combined(coefficients)

    def _to_coefficients(self, kept: np.ndarray, transposed: bool = False) -> "_Terms":
        degrees = self._degrees[:, kept]
        inverses = map(np.transpose, self._inverses) if transposed else self._inverses
        return _Terms(
            [
                inverse.take(degree, axis=1)
                for inverse, degree in zip(inverses, degrees)
            ],
            degrees,
        )


class _Terms:
    """The `_products` matrix, with one row per term, applied without being materialised.

    Only the *prefixes* (terms without their last axis) are evaluated explicitly. The last axis is the widest and has
    the most degrees, so there are few prefixes and a matrix multiplication handles the rest.
    """

    def __init__(self, tables: Sequence[np.ndarray], degrees: np.ndarray):
        self._tables = tables
        self._degrees = degrees
        is_prefix = degrees[-1] == 0
        self._stem_tables = [np.ones((1, tables[0].shape[1])), *tables[:-1]]
        self._stems = np.roll(degrees[:, is_prefix], 1, axis=0)
        self._places = (degrees[-1], is_prefix.cumsum() - 1)

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute `matrix @ weights`, given one weight per column."""
        last_table = self._tables[-1] * weights
        chunks = _products(self._stem_tables, self._stems)
        return sum(last_table[:, chunk] @ prefixes.T for chunk, prefixes in chunks)[
            self._places
        ]

    def combined(self, factors: np.ndarray) -> np.ndarray:
        """Compute `factors @ matrix`, where each row of `factors` has one entry per term."""
        last_table = self._tables[-1][: self._degrees[-1].max() + 1]
        shape = len(factors), len(last_table), self._stems.shape[1]
        if math.prod(shape) > _PRODUCT_COST * factors.shape[1] + factors.size:
            return np.hstack(
                [factors @ terms for _, terms in _products(self._tables, self._degrees)]
            )
        grid = np.zeros(shape)
        values = np.empty((len(factors), last_table.shape[1]))
        grid[:, *self._places] = factors
        for chunk, prefixes in _products(
            self._stem_tables, self._stems, len(factors) * len(last_table)
        ):
            by_degree = (grid.reshape(-1, len(prefixes)) @ prefixes).reshape(
                *shape[:2], -1
            )
            values[:, chunk] = np.einsum("fdc,dc->fc", by_degree, last_table[:, chunk])
        return values


def _newton_basis(
    values: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `count` nodes chosen from `values`, the basis (rows) at all values, and the node-to-coefficient matrix.

    Each node maximises the magnitude of its basis polynomial (Leja, 1957), so no polynomial exceeds 1.
    """
    basis = np.ones((count, len(values)))
    nodes = [values.argmin()]
    for degree in range(1, count):
        product = basis[degree - 1] * (values - values[nodes[-1]])
        nodes.append(np.abs(product).argmax())
        basis[degree] = product / product[nodes[-1]]
    inverse = np.eye(count)
    for degree, node in enumerate(nodes):
        inverse[degree] -= basis[:degree, node] @ inverse[:degree]
    return values[nodes], basis, inverse


def _products(
    tables: Sequence[np.ndarray], degrees: np.ndarray, rows: int = 0
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (column slice, terms) chunks, where each term (row) is the product of the table rows its degrees index.

    Terms are in lexicographic order, so adjacent terms reuse the products of their leading axes. Chunks are narrow
    enough for the caller to build an array with `rows` rows from each.
    """
    steps = []
    parents = np.zeros(degrees.shape[1], np.intp)
    for degree, is_new in zip(
        degrees, np.logical_or.accumulate(np.diff(degrees, prepend=-1) != 0)
    ):
        steps.append((parents[is_new], degree[is_new]))
        parents = is_new.cumsum() - 1
    chunk_size = math.ceil(_TERM_CHUNK_SIZE / max(degrees.shape[1], rows))
    for start in range(0, tables[0].shape[1], chunk_size):
        chunk = slice(start, start + chunk_size)
        terms = tables[0][steps[0][1], chunk]
        for table, (parent_indices, degree) in zip(tables[1:], steps[1:]):
            terms = terms.take(parent_indices, axis=0)
            terms *= table[:, chunk].take(degree, axis=0)
        yield chunk, terms
