"""Near-field distance sums between two adjacent point sets, or within one set, in any number of dimensions.

The sets are too close to approximate either as a whole by interpolation nodes, but most of their subsets (*parts*)
are not. A dual-tree traversal (Dehnen, 2002) bisects both recursively, so that each point pair belongs to exactly one
*interaction* of two parts, each represented by its points or its nodes. Interactions minimise distance evaluations.
"""

from functools import cached_property
from itertools import chain, combinations_with_replacement, product, starmap

import numpy as np

from patronmap.functions.distance_sums import Grouped, mutual_sums
from patronmap.functions.outlines import NO_TIER, Cell, NewtonPolynomials

# Sets with at most FEW_PAIRS pairs skip the traversal, and parts with at most FEW_POINTS points are not split.
FEW_PAIRS = 2**25
FEW_POINTS = 2048

# Overheads in distance evaluations: per interaction, per site (point or node), and per site mapped to nodes and back.
_MEETING_COST = 100_000
_SITE_COST = 400
_TRANSFER_COST = 600


def close_sums(left: Grouped, right: Grouped) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same sums as `mutual_sums`. If both sides are the same object, each pair is visited once."""
    if len(left.points) * len(right.points) <= FEW_PAIRS:
        return mutual_sums(left, right)
    left_root = _Part.whole(left, facing=right)
    right_root = left_root if left is right else _Part.whole(right, facing=left)
    _, interactions = _plan_interactions(left_root, right_root)
    tiers_by_part: dict[_Part, set[int]] = {}
    for part, tier in chain.from_iterable(interactions):
        if tier != NO_TIER:
            tiers_by_part.setdefault(part, set()).add(tier)
    nodes_by_part = {
        part: _TieredNodes(part, sorted(tiers)) for part, tiers in tiers_by_part.items()
    }
    for interaction in interactions:
        sites = [
            part.sites() if tier == NO_TIER else nodes_by_part[part].sites[tier]
            for part, tier in interaction
        ]
        # Deduplicate the pair so that a self-interaction is accumulated only once.
        for (part, tier), (other, _), sums in zip(
            dict.fromkeys(interaction), interaction[::-1], mutual_sums(*sites)
        ):
            if tier == NO_TIER:
                part.sums[other.groups, part.rows] += sums
            else:
                nodes_by_part[part].sums[tier][other.groups] += sums
    for part, nodes in nodes_by_part.items():
        nodes.add_to(part)
    return left_root.sums, right_root.sums


class _Part:
    """A subset of one side's points, given by ascending `rows`. All parts of a side accumulate into the same `sums`."""

    def __init__(self, side: Grouped, sums: np.ndarray, rows: np.ndarray):
        self._side = side
        self.sums = sums
        self.rows = rows
        self.groups = slice(side.groups[rows[0]], side.groups[rows[-1]] + 1)
        self.cell = (
            Cell(side.points, rows)
            if self.groups.stop - self.groups.start == 1
            else None
        )
        # The wider of two parts is split. A part spanning several groups takes priority, as it has no nodes.
        self.halving_width = 0.0
        if len(rows) > FEW_POINTS and (self.cell is None or self.cell.is_divisible):
            self.halving_width = self.cell.width if self.cell else np.inf

    @classmethod
    def whole(cls, side: Grouped, facing: Grouped) -> "_Part":
        return cls(
            side,
            np.zeros((facing.groups[-1] + 1, len(side.points))),
            np.arange(len(side.points)),
        )

    def sites(self) -> Grouped:
        points, weights, groups = self._side.take(self.rows)
        return Grouped(points, weights, groups - self.groups.start)

    def choices(self, other: "_Part") -> list[tuple[int, int, int]]:
        """Return (tier, site count, overhead) for each way to represent this part in an interaction with `other`."""
        choices = [(NO_TIER, len(self.rows), _SITE_COST * len(self.rows))]
        if self.cell and (tier := int(self.cell.tiers(*other.box)[0])) != NO_TIER:
            num_nodes = int(self.cell.sizes[tier])
            choices.append(
                (
                    tier,
                    num_nodes,
                    _SITE_COST * num_nodes
                    + _TRANSFER_COST * (num_nodes + len(self.rows)),
                )
            )
        return choices

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        points = (
            np.array([self.cell.low, self.cell.high])
            if self.cell
            else self._side.points[self.rows]
        )
        return points.min(axis=0, keepdims=True), points.max(axis=0, keepdims=True)

    @cached_property
    def halves(self) -> list["_Part"]:
        """Split at the mean group id or, for a single group, at the mean of the highest-variance axis."""
        split_values = self._side.groups[self.rows]
        if self.cell:
            offsets = (
                np.ascontiguousarray((self._side.points[self.rows] - self.cell.low).T)
                / self.cell.width
            )
            split_values = offsets[offsets.var(axis=1).argmax()]
        is_upper = split_values > split_values.mean()
        return [
            _Part(self._side, self.sums, self.rows[mask])
            for mask in (~is_upper, is_upper)
        ]


class _TieredNodes:
    """A part's weighted interpolation nodes and their accumulated sums, per tier. Tiers must be in ascending order."""

    def __init__(self, part: _Part, tiers: list[int]):
        points, weights, _ = part.sites()
        self._polynomials = NewtonPolynomials(part.cell, points, tiers)
        self.sites = {}
        self.sums = {}
        for tier, (nodes, node_weights) in zip(
            tiers, self._polynomials.stand_ins(weights)
        ):
            self.sites[tier] = Grouped(
                nodes, node_weights, np.zeros(len(nodes), np.intp)
            )
            self.sums[tier] = np.zeros((len(part.sums), len(nodes)))

    def add_to(self, part: _Part) -> None:
        """Interpolate the node sums at the part's points and add them to its sums, skipping all-zero groups."""
        active_groups = np.flatnonzero(
            np.any([sums.any(axis=1) for sums in self.sums.values()], axis=0)
        )
        if len(active_groups):
            part.sums[np.ix_(active_groups, part.rows)] += self._polynomials.through(
                [sums[active_groups] for sums in self.sums.values()]
            )


def _plan_interactions(
    first: _Part, second: _Part
) -> tuple[int, list[tuple[tuple[_Part, int], tuple[_Part, int]]]]:
    """Return the minimum cost of covering all point pairs of two parts, and its interactions as pairs of (part, tier)."""
    cost, first_tier, second_tier = min(
        (
            _MEETING_COST + size * other_size + overhead + other_overhead,
            tier,
            other_tier,
        )
        for tier, size, overhead in first.choices(second)
        for other_tier, other_size, other_overhead in second.choices(first)
    )
    unsplit_plan = cost, [((first, first_tier), (second, second_tier))]
    if not (first.halving_width or second.halving_width):
        return unsplit_plan
    if first is second:
        pairs = combinations_with_replacement(first.halves, 2)
    elif first.halving_width >= second.halving_width:
        pairs = product(first.halves, [second])
    else:
        pairs = product([first], second.halves)
    costs, interactions = zip(*starmap(_plan_interactions, pairs))
    return (
        (sum(costs), list(chain.from_iterable(interactions)))
        if sum(costs) < cost
        else unsplit_plan
    )
