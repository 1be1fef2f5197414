"""Sum the distances from each point to each *cohort* (points with identical labels) without a row per pair.

Each spatial block is packed into one matrix. In the general case, each pair of blocks forms a *tile* and is compared
using `ProxyPoints`: exact points where the blocks are close, and weighted interpolation nodes elsewhere. Blocks are
assigned round-robin to *bands*, and each task processes the tiles between two bands. The sums at a block's nodes are
interpolated to its points at the end. For adjacent blocks, and within a block, `close_sums` applies the same scheme
to their subdivisions.

The 2D case does not use tiles. Blocks separated by more than their widths (far field) approximate their points with
256 weighted nodes and receive sums only at their own nodes. To each remaining block (near field), a block sends a
*view*: its points close to the receiver, and weighted nodes for the rest. Partial sums and views are merged by tree
aggregation, which bounds the fan-in of each task.

A *report* is a matrix of distance sums with one row per cohort: a header (labels and size), then one value per point
or node of a block. If cohorts outnumber the clusters of all runs, it has one row per cluster instead, labelled only
in that cluster's run. An *indexed* report covers a subset of the proxy points and stores their indices in its first row.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from patronmap.functions.arrays import squared_distances
from patronmap.functions.close_sums import close_sums
from patronmap.functions.distance_sums import ChebyshevBox, Grouped, Patch, plane_sums
from patronmap.functions.outlines import ProxyPoints
from patronmap.functions.rows import aggregate
from patronmap.operators.blocks import FAN_IN, Blocks, get_block_count

BlockMessages = Iterator[tuple[int, np.ndarray]]

# Most tiles are too small to justify their own task, but inputs with few blocks still need enough parallelism.
BLOCKS_PER_BAND = 8
MIN_BANDS = 16

# Sentinel source ID that distinguishes a block's own points from the reports sent to it.
_OWNER = -1


@dataclass(frozen=True)
class Tiling:
    """Block bounding boxes. Each row of a packed block holds a point's `runs` labels, count and coordinates."""

    runs: int
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(
        cls,
        partitioned_df: DataFrame,
        columns: Sequence[str],
        num_blocks: int,
        runs: int,
    ) -> "Tiling":
        """Build a tiling by computing each block's bounding box."""
        lows, highs = np.zeros((2, num_blocks, len(columns)))
        low_expr, high_expr = (
            f"array({', '.join(f'double({agg}({name}))' for name in columns)})"
            for agg in ("min", "max")
        )
        for row in aggregate(
            partitioned_df.groupBy("block"), low=low_expr, high=high_expr
        ).collect():
            lows[row.block], highs[row.block] = row.low, row.high
        return cls(runs, lows, highs)

    def box(self, block_id: int) -> ChebyshevBox:
        """Return the bounding box of a block."""
        return ChebyshevBox(self.lows[block_id], self.highs[block_id])

    def is_far(self, block_id: int) -> np.ndarray:
        """Return a mask of the blocks whose gap to `block_id` exceeds the width of either block."""
        gaps = np.maximum(
            self.lows - self.highs[block_id], self.lows[block_id] - self.highs
        ).clip(0)
        widths = (self.highs - self.lows).max(axis=1)
        return np.linalg.norm(gaps, axis=1) > np.maximum(widths, widths[block_id])

    def reports(self, blocks: Blocks) -> DataFrame:
        """Compute a few partial results per `block`.

        Each `payload` is a report on the block's nodes if `at_nodes` is true, otherwise a view or a report on its points.
        """
        if not self._is_plane:
            return self._tile_reports(blocks).frame.selectExpr("*", "false AS at_nodes")
        near_counts = [
            np.count_nonzero(~self.is_far(block_id)) for block_id in range(blocks.count)
        ]
        views_df = self._views(blocks, max(near_counts)).frame.selectExpr(
            "*", "false AS at_nodes"
        )
        if min(near_counts) == blocks.count:
            return views_df
        return views_df.unionByName(
            self._far_reports(blocks).frame.selectExpr("*", "true AS at_nodes")
        )

    def total(
        self,
        block_id: int,
        points: np.ndarray,
        near_payloads: Iterable[np.ndarray],
        far_reports: list[np.ndarray],
    ) -> np.ndarray:
        """Combine partial results into the final report for a block's points. `far_reports` hold sums at its nodes."""
        if not self._is_plane:
            return self.add(near_payloads)
        view = _View.merged(near_payloads, self.runs)
        far_total = self.add(far_reports) if far_reports else view.heads[:0]
        headers, membership = _compact_cohort_labels(
            np.vstack([view.heads, far_total[:, : self.runs + 1]])
        )
        sums = plane_sums(points, view.sites, membership[:, : len(view.heads)])
        if far_reports:
            node_sums = membership[:, len(view.heads) :] @ far_total[:, self.runs + 1 :]
            for chunk, values in self.box(block_id).interpolate(node_sums, points):
                sums[:, chunk] += values
        return np.hstack([headers, sums])

    def add(self, reports: Iterable[np.ndarray]) -> np.ndarray:
        """Sum reports by cohort. All reports must cover the same points or nodes."""
        cohort_totals: dict[bytes, np.ndarray] = {}
        for row in (row for report in reports for row in report):
            if (cohort_key := row[: self.runs].tobytes()) in cohort_totals:
                cohort_totals[cohort_key][self.runs :] += row[self.runs :]
            else:
                cohort_totals[cohort_key] = row.copy()
        return self._shortened(np.array(list(cohort_totals.values())))

    @property
    def _is_plane(self) -> bool:
        return self.lows.shape[1] == 2

    def _shortened(self, report: np.ndarray) -> np.ndarray:
        headers, membership = _compact_cohort_labels(report[:, : self.runs + 1])
        return (
            np.hstack([headers, membership @ report[:, self.runs + 1 :]])
            if len(headers) < len(report)
            else report
        )

    def _numbered(
        self, indices: np.ndarray, headers: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        return np.vstack(
            [
                np.append(np.zeros(self.runs + 1), indices),
                self._shortened(np.hstack([headers, sums])),
            ]
        )

    def _add_numbered(self, reports: Iterable[np.ndarray]) -> np.ndarray:
        """Sum indexed reports on the same block's proxy points."""
        reports, header_width = list(reports), self.runs + 1
        indices = np.unique(
            np.concatenate([report[0, header_width:] for report in reports])
        )
        headers = np.vstack([report[1:, :header_width] for report in reports])
        headers, cohort_ids = _group_into_cohorts(headers[:, :-1], headers[:, -1])
        sums = np.zeros((len(headers), len(indices)))
        for report, rows in zip(
            reports,
            np.split(cohort_ids, np.cumsum([len(report) - 1 for report in reports])),
        ):
            sums[
                np.ix_(rows, np.searchsorted(indices, report[0, header_width:]))
            ] += report[1:, header_width:]
        return self._numbered(indices, headers, sums)

    def _tile_reports(self, blocks: Blocks) -> Blocks:
        num_blocks = blocks.count
        num_bands = get_block_count(
            blocks.count, BLOCKS_PER_BAND, min_rows=1, min_blocks=MIN_BANDS
        )

        def send_to_tiles(block_id: int, matrix: np.ndarray) -> BlockMessages:
            cohorts = _CohortBlock(matrix, self.runs)
            proxies = ProxyPoints(cohorts.sites, self.lows, self.highs)
            proxy_sites = proxies.sites()
            group_order = np.argsort(proxy_sites.groups, kind="stable")
            for band in range(num_bands):
                bitmasks = proxies.seen_by(slice(band, None, num_bands))
                indices, (low_band, high_band) = group_order[
                    bitmasks[group_order] > 0
                ], sorted((band, block_id % num_bands))
                side = _Side(
                    cohorts.heads, indices, bitmasks[indices], proxy_sites.take(indices)
                )
                yield math.comb(high_band + 1, 2) + low_band, side.to_array()

        def compute_tile_sums(
            _: int, payloads: Mapping[int, np.ndarray]
        ) -> BlockMessages:
            sides = {
                block_id: _Side.from_array(array, self.runs)
                for block_id, array in payloads.items()
            }
            reports = {}
            task_bands = {block_id % num_bands for block_id in sides}
            for left, right in combinations_with_replacement(sides, 2):
                if {left % num_bands, right % num_bands} != task_bands:
                    continue
                tile = {
                    left: sides[left].seen_by(right // num_bands),
                    right: sides[right].seen_by(left // num_bands),
                }
                pair_sums = close_sums(tile[left].sites, tile[right].sites)
                for (receiver, source), sums in dict(
                    zip([(left, right), (right, left)], pair_sums)
                ).items():
                    target = source % num_bands // FAN_IN * num_blocks + receiver
                    report = self._numbered(
                        tile[receiver].numbers, tile[source].heads, sums
                    )
                    reports[target] = (
                        self._add_numbered([reports[target], report])
                        if target in reports
                        else report
                    )
            yield from reports.items()

        def interpolate_to_points(
            block_id: int, payloads: Mapping[int, np.ndarray]
        ) -> BlockMessages:
            cohorts = _CohortBlock(payloads[_OWNER], self.runs)
            header_width = self.runs + 1
            total = self._add_numbered(
                report for source, report in payloads.items() if source != _OWNER
            )
            sums = ProxyPoints(cohorts.sites, self.lows, self.highs).at_points(
                total[0, header_width:], total[1:, header_width:]
            )
            yield block_id, np.hstack(
                [total[1:, :header_width], sums[:, cohorts.places]]
            )

        tiles = blocks.send(math.comb(num_bands + 1, 2), send_to_tiles).meet(
            math.ceil(num_bands / FAN_IN) * num_blocks, compute_tile_sums
        )
        own_points_df = blocks.frame.selectExpr(
            "block", f"{_OWNER} AS source", "payload"
        )
        return Blocks(
            tiles.thinned(self._add_numbered, num_blocks).frame.union(own_points_df),
            num_blocks,
        ).meet(num_blocks, interpolate_to_points)

    def _views(self, blocks: Blocks, max_near_blocks: int) -> Blocks:
        num_blocks = blocks.count

        def send_views(block_id: int, matrix: np.ndarray) -> BlockMessages:
            cohorts = _CohortBlock(matrix, self.runs)
            patches = list(map(Patch, cohorts.sites.split()))
            for receiver in np.flatnonzero(~self.is_far(block_id)):
                group = np.count_nonzero(~self.is_far(receiver)[:block_id]) // FAN_IN
                yield group * num_blocks + receiver, build_view(
                    receiver, cohorts.heads, patches
                )

        def merge_views(views: Iterable[np.ndarray]) -> np.ndarray:
            receiver, headers, sites = _View.merged(views, self.runs)
            return build_view(receiver, headers, map(Patch, sites.split()))

        def build_view(
            receiver: int, headers: np.ndarray, patches: Iterable[Patch]
        ) -> np.ndarray:
            proxy_sites = Grouped.joined(
                part
                for patch in patches
                for part in patch.seen_from(self.box(receiver))
            )
            return _View(receiver, headers, proxy_sites).to_array()

        return blocks.send(
            math.ceil(max_near_blocks / FAN_IN) * num_blocks, send_views
        ).thinned(merge_views, num_blocks)

    def _far_reports(self, blocks: Blocks) -> Blocks:
        """Compute far-field sums between nodes. Each task handles one source and one receiver group of blocks."""
        num_blocks = blocks.count
        num_groups = math.ceil(blocks.count / FAN_IN)

        def send_node_weights(block_id: int, matrix: np.ndarray) -> BlockMessages:
            cohorts = _CohortBlock(matrix, self.runs)
            weights = [
                self.box(block_id).node_weights(points, counts)
                for points, counts, _ in cohorts.sites.split()
            ]
            payload = np.hstack([cohorts.heads, weights])
            return (
                (block_id // FAN_IN * num_groups + group, payload)
                for group in range(num_groups)
            )

        def compute_node_sums(
            receiver: int, source: int, payload: np.ndarray
        ) -> np.ndarray:
            headers, weights = np.hsplit(payload, [self.runs + 1])
            source_nodes, receiver_nodes = (
                self.box(block_id).nodes(origin=self.lows[receiver])
                for block_id in (source, receiver)
            )
            return np.hstack(
                [
                    headers,
                    weights @ np.sqrt(squared_distances(source_nodes, receiver_nodes)),
                ]
            )

        def compute_group_reports(
            task_id: int, payloads: Mapping[int, np.ndarray]
        ) -> BlockMessages:
            source_group, receiver_group = divmod(task_id, num_groups)
            for receiver in range(num_blocks)[
                receiver_group * FAN_IN : (receiver_group + 1) * FAN_IN
            ]:
                is_far = self.is_far(receiver)
                if reports := [
                    compute_node_sums(receiver, *message)
                    for message in payloads.items()
                    if is_far[message[0]]
                ]:
                    yield source_group * num_blocks + receiver, self.add(reports)

        return (
            blocks.send(num_groups**2, send_node_weights)
            .meet(num_groups * num_blocks, compute_group_reports)
            .thinned(self.add, num_blocks)
        )


def _compact_cohort_labels(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return report headers and a membership matrix mapping cohorts (columns) to report rows.

    Use one row per cluster if that gives fewer rows than one per cohort.
    """
    labels, sizes = headers[:, :-1], headers[:, -1]
    clusters = [
        (run, cluster)
        for run, run_labels in enumerate(labels.T)
        for cluster in np.unique(run_labels[run_labels >= 0])
    ]
    if not 0 < len(clusters) < len(headers):
        return headers, np.eye(len(headers))
    run, cluster = np.array(clusters, dtype=np.intp).T
    membership = (labels.T[run] == cluster[:, None]).astype(np.float64)
    cluster_labels = np.where(
        run[:, None] == np.arange(labels.shape[1]), cluster[:, None], -1
    )
    return np.column_stack([cluster_labels, membership @ sizes]), membership


def _group_into_cohorts(
    labels: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct label rows with their total sizes, and the cohort index of each input row."""
    # Sorting label rows as byte strings is much faster than comparing them element by element.
    _, first_indices, cohort_ids = np.unique(
        [row.tobytes() for row in labels], return_index=True, return_inverse=True
    )
    return (
        np.column_stack([labels[first_indices], np.bincount(cohort_ids, sizes)]),
        cohort_ids,
    )


class _CohortBlock:
    """A packed block sorted by cohort. `places` maps each original row to its sorted position."""

    def __init__(self, matrix: np.ndarray, runs: int):
        labels = matrix[:, :runs]
        counts = matrix[:, runs]
        points = matrix[:, runs + 1 :]
        self.heads, cohort_ids = _group_into_cohorts(labels, counts)
        order = np.argsort(cohort_ids, kind="stable")
        self.sites = Grouped(points, counts, cohort_ids).take(order)
        self.places = np.argsort(order)


class _Side(NamedTuple):
    """A block's proxy points for one band. `viewers` is a per-site bitmask of the band's blocks that use the site."""

    heads: np.ndarray
    numbers: np.ndarray
    viewers: np.ndarray
    sites: Grouped

    def seen_by(self, index_in_band: int) -> "_Side":
        rows = np.flatnonzero(self.viewers >> index_in_band & 1)
        return _Side(
            self.heads, self.numbers[rows], self.viewers[rows], self.sites.take(rows)
        )

    def to_array(self) -> np.ndarray:
        points, weights, groups = self.sites
        columns = [self.numbers, self.viewers, groups, weights, *points.T]
        return np.concatenate(
            [[len(points), self.heads.size], self.heads.ravel(), *columns]
        )

    @classmethod
    def from_array(cls, array: np.ndarray, runs: int) -> "_Side":
        header_end = 2 + int(array[1])
        columns = array[header_end:].reshape(-1, int(array[0]))
        indices, bitmasks, groups = columns[:3].astype(np.intp)
        return cls(
            array[2:header_end].reshape(-1, runs + 1),
            indices,
            bitmasks,
            Grouped(columns[4:].T, columns[3], groups),
        )


class _View(NamedTuple):
    """Weighted points that approximate source blocks for the `receiver`. `heads` holds each group's labels and size."""

    receiver: int
    heads: np.ndarray
    sites: Grouped

    def to_array(self) -> np.ndarray:
        points, weights, groups = self.sites
        return np.concatenate(
            [
                [self.receiver, self.heads.size],
                self.heads.ravel(),
                *points.T,
                weights,
                groups,
            ]
        )

    @classmethod
    def merged(cls, arrays: Iterable[np.ndarray], runs: int) -> "_View":
        """Merge views for the same receiver, each serialised by `to_array`."""
        headers, parts = np.zeros((0, runs + 1)), []
        for array in arrays:
            receiver = int(array[0])
            header_end = 2 + int(array[1])
            x, y, weights, groups = array[header_end:].reshape(4, -1)
            parts.append(
                Grouped(
                    np.column_stack([x, y]),
                    weights,
                    len(headers) + groups.astype(np.intp),
                )
            )
            headers = np.vstack([headers, array[2:header_end].reshape(-1, runs + 1)])
        points, weights, groups = Grouped.joined(parts)
        headers, cohort_ids = _group_into_cohorts(headers[:, :runs], headers[:, runs])
        sites = Grouped(points, weights, cohort_ids[groups])
        return cls(
            receiver, headers, sites.take(np.argsort(sites.groups, kind="stable"))
        )
