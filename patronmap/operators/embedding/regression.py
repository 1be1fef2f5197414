"""Random forest regression with level-wise training across all trees (Panda et al., 2009).

Each level is one Spark job that finds splits from target histograms for the open (splittable) nodes. MLlib shuffles
a histogram per node and partition, which for hundreds of deep trees is far larger than the input. Here the binned
rows are materialised once instead: a task reads a *shard* of a few blocks for one batch of trees and aggregates their
histograms locally. Only those aggregates are shuffled, only the best splits are collected, and a completed level leaves
nothing on disk. This implementation also lets each batch use its own permuted (shadow) features.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.arrays import matrix_to_list_array
from patronmap.operators.blocks import FAN_IN, Blocks, cached, pack
from patronmap.operators.embedding.forest import Forest
from patronmap.operators.trees import NO_AXIS, Trees
from patronmap.workspace import broadcast, materialise, short_lived_shuffles

# Large shards keep the histograms small relative to the rows they summarise.
ROWS_PER_BLOCK = 262_144
BLOCKS_PER_SHARE = 8

# During tree traversal, rows that can no longer reach an open node are filtered out at this interval of levels.
_LEVELS_PER_LOOKUP = 3

# Extra bin edges per tail beyond the evenly spaced quantiles, and the factor by which each shrinks the tail mass.
TAIL_EDGES = 16
TAIL_SHRINK = 0.6

# A row's count in a bootstrap sample follows Poisson(1). An inverse CDF lookup table makes sampling fast.
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

_NODE_DTYPE = np.dtype(
    [
        ("tree", int),
        ("axis", np.int16),
        ("cut", float),
        ("gain", float),
        ("children", np.int32, 2),
        ("mean", float),
    ]
)
_SPLIT_DTYPE = np.dtype(
    [
        ("node", int),
        ("axis", int),
        ("cut", float),
        ("gain", float),
        ("rows", float, 2),
        ("means", float, 2),
    ]
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. With `shadows`, each batch of trees also gets its own permuted copy of every feature."""

    trees: int = 500
    max_depth: int = 10
    min_leaf_rows: int = 10
    features_per_split: int = 2
    bins: int = 64
    trees_per_batch: int = 25
    shadows: bool = False
    seed: int = 42

    @property
    def batches(self) -> int:
        """The number of batches of trees."""
        return math.ceil(self.trees / self.trees_per_batch)


@dataclass(frozen=True)
class RegressionForest:
    """A fitted forest with each node's mean training target and split gain (reduction in squared error)."""

    forest: Forest
    means: np.ndarray
    gains: np.ndarray

    def predict(self, customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each customer's leaf index per tree (`leaves`) and the average of those leaf means (`prediction`)."""
        forest = self.forest
        means = self.means
        passthrough_columns = ["customer_id", *keep]

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, nodes in forest.walk(batches):
                predicted = batch.select(passthrough_columns).append_column(
                    "prediction", pa.array(means[nodes].mean(axis=1))
                )
                yield predicted.append_column(
                    "leaves", matrix_to_list_array(nodes - forest.trees.roots)
                )

        schema = f"{customers.select(passthrough_columns).schema.toDDL()}, prediction double, leaves array<int>"
        return forest.inputs(customers, *keep).mapInArrow(predict_batches, schema)

    def importances(self) -> np.ndarray:
        """Return a (trees, features) matrix of each feature's fraction of each tree's total split gain."""
        trees = self.forest.trees
        splits = np.flatnonzero(trees.axes != NO_AXIS)
        gains = np.zeros((len(trees.roots), len(self.forest.features)))
        np.add.at(
            gains,
            (np.searchsorted(trees.roots, splits, "right") - 1, trees.axes[splits]),
            self.gains[splits],
        )
        return np.divide(
            gains, gains.sum(axis=1, keepdims=True), out=gains, where=gains > 0
        )


def fit_forest(
    customers: DataFrame, features: Sequence[str], target: str, settings: ForestSettings
) -> RegressionForest:
    """Fit trees to Poisson bootstrap samples of all customers, using squared error as the split criterion."""
    feature_names = [
        *features,
        *(f"shuffled_{name}" for name in features if settings.shadows),
    ]
    rng = np.random.default_rng(settings.seed)
    with cached(pack(customers, [*features, target], ROWS_PER_BLOCK)) as blocks:
        edges, mean = _compute_bin_edges_and_mean(blocks, len(features), settings.bins)
        shards = _build_binned_shards(blocks, edges, settings.batches)
    edges = np.tile(edges, (1 + settings.shadows, 1))
    builder = _ForestBuilder(settings.trees, mean)
    for depth in range(settings.max_depth):
        if not len(builder.open_nodes):
            break
        permutations = rng.random(
            (len(builder.open_nodes), len(feature_names))
        ).argsort(axis=1)
        candidates = permutations[:, : settings.features_per_split].astype(
            np.int16, order="F"
        )
        first_slots = np.searchsorted(
            builder.nodes["tree"][builder.open_nodes], np.arange(settings.trees + 1)
        )
        level = _Level(
            builder.routes(edges, depth),
            builder.open_nodes,
            first_slots,
            candidates,
            edges,
            settings,
        )
        with broadcast(
            customers.sparkSession, level
        ) as get_level, short_lived_shuffles(customers.sparkSession):
            builder.extend(
                _find_best_splits(shards, get_level, settings),
                2 * settings.min_leaf_rows,
            )
    return builder.finish(feature_names)


def _build_binned_shards(blocks: Blocks, edges: np.ndarray, num_batches: int) -> Blocks:
    """Bin rows into arrays of (`block`, `bins`, `target`) records, keyed by shard * `num_batches` + batch.

    All batches read the same materialised copy of a shard.
    """
    num_shards = math.ceil(blocks.count / BLOCKS_PER_SHARE)
    bin_dtype = np.min_scalar_type(edges.shape[1])
    fields = [
        ("block", np.min_scalar_type(blocks.count)),
        ("bins", bin_dtype, (len(edges),)),
        ("target", float),
    ]

    def bin_block(block_id: int, rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
        binned = np.empty(len(rows), fields)
        binned["block"], binned["target"] = block_id, rows[:, -1]
        binned["bins"] = np.column_stack([*map(np.searchsorted, edges, rows.T)])
        return [(block_id % num_shards, binned)]

    # Spark runs a union of single-partition inputs as one task, so pad a single shard with an empty partition.
    partitioned = blocks.send(max(num_shards, 2), bin_block)
    shards = materialise(
        partitioned.meet(
            num_shards,
            lambda shard, parts: [(shard, np.concatenate(list(parts.values())))],
        ).frame
    )
    batch_inputs = (
        shards.withColumn("block", F.col("block") * num_batches + batch)
        for batch in range(num_batches)
    )
    return Blocks(reduce(DataFrame.union, batch_inputs), num_shards * num_batches)


def _find_best_splits(
    shards: Blocks, get_level: Callable[[], "_Level"], settings: ForestSettings
) -> np.ndarray:
    """Return the best split for each open node in a level."""
    num_batches = settings.batches
    num_trees = settings.trees

    def select_splits(batch: int, rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
        return [
            (
                batch,
                get_level().choose_all(
                    part for _, part in get_level().histograms(batch, rows)
                ),
            )
        ]

    def emit_histograms(
        task: int, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        shard, batch = divmod(task, num_batches)
        return (
            (shard // FAN_IN * num_trees + tree, _compress_histogram(part))
            for tree, part in get_level().histograms(batch, rows)
        )

    if shards.count == num_batches:
        best_splits = shards.send(num_batches, select_splits)
    else:
        partial_histograms = shards.send(
            math.ceil(shards.count / num_batches / FAN_IN) * num_trees, emit_histograms
        )
        reduced = partial_histograms.thinned(
            lambda parts: _compress_histogram(_merge_histograms(parts)), num_trees
        )
        best_splits = reduced.gather(
            lambda parts: get_level().choose_all([_merge_histograms(parts)])
        )
    return np.concatenate(
        [np.zeros(0, _SPLIT_DTYPE), *(splits for _, splits in best_splits.collect())]
    )


def _compute_bin_edges_and_mean(
    blocks: Blocks, num_features: int, num_bins: int
) -> tuple[np.ndarray, float]:
    """Compute the bin edges (one row per feature) and the target mean over all customers.

    Edges lie at `num_bins` evenly spaced quantiles, with finer spacing in both tails to resolve the top customers.
    Each block is a random sample of the customers, so averaging the blocks' exact quantiles is a close approximation.
    """
    tail = TAIL_SHRINK ** np.arange(1, TAIL_EDGES + 1) / num_bins
    levels = np.concatenate([tail[::-1], np.arange(1, num_bins) / num_bins, 1 - tail])

    def compute_block_stats(rows: np.ndarray) -> np.ndarray:
        return len(rows) * np.concatenate(
            [[1, rows[:, -1].mean()], np.quantile(rows[:, :-1].T, levels, 1).T.ravel()]
        )

    sums = np.zeros(2 + num_features * len(levels)) + blocks.total(compute_block_stats)
    means = sums / max(sums[0], 1)
    return np.sort(means[2:].reshape(num_features, -1)), means[1]


@dataclass(frozen=True)
class _NodeRouter:
    """Routes rows from the roots to the open nodes, which are all at `depth`. A root's node index is its tree index.

    A row moves to a node's `lefts` entry, or to the following node if its bin for the split feature exceeds `last_bins`.
    A node's *slot* is its index among the open nodes.
    """

    depth: int
    axes: np.ndarray
    last_bins: np.ndarray
    lefts: np.ndarray
    leads_on: np.ndarray
    slots: np.ndarray

    def follow(
        self, tree: int, bins: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `row_indices` into `bins` that reach an open node of the tree, and the slot each one reaches."""
        nodes = np.full(len(row_indices), tree)
        for start_depth in range(0, self.depth, _LEVELS_PER_LOOKUP):
            offsets = row_indices * bins.shape[1]
            for _ in range(min(_LEVELS_PER_LOOKUP, self.depth - start_depth)):
                goes_right = bins.take(
                    offsets + self.axes.take(nodes)
                ) > self.last_bins.take(nodes)
                np.add(self.lefts.take(nodes), goes_right, out=nodes)
            if not (is_active := self.leads_on.take(nodes)).all():
                active_indices = np.flatnonzero(is_active)
                row_indices = row_indices.take(active_indices)
                nodes = nodes.take(active_indices)
        return row_indices, self.slots.take(nodes)


class _ForestBuilder:
    """Training state: all nodes in creation order, and the open (splittable) nodes in tree order."""

    def __init__(self, trees: int, mean: float):
        self.nodes = np.zeros(0, _NODE_DTYPE)
        self.roots = self.open_nodes = self._add_leaves(np.arange(trees), mean)

    def routes(self, edges: np.ndarray, depth: int) -> _NodeRouter:
        axes, (lefts, rights) = (
            self.nodes["axis"].copy(),
            self.nodes["children"].T.copy(),
        )
        last_bins = np.full(
            len(axes), edges.shape[1], np.min_scalar_type(edges.shape[1])
        )
        for axis, thresholds in enumerate(edges):
            splits = np.flatnonzero(axes == axis)
            last_bins[splits] = np.searchsorted(thresholds, self.nodes["cut"][splits])
        slots = np.full(len(axes), -1, np.int32)
        slots[self.open_nodes] = np.arange(len(self.open_nodes))
        reaches_open_node = slots >= 0
        for _ in range(depth):
            reaches_open_node = reaches_open_node.take(lefts) | reaches_open_node.take(
                rights
            )
        return _NodeRouter(depth, axes, last_bins, lefts, reaches_open_node, slots)

    def extend(self, splits: np.ndarray, min_split_rows: int) -> None:
        unsplit = splits[splits["gain"] == 0]
        splits = splits[splits["gain"] > 0]
        self.nodes["mean"][unsplit["node"]] = unsplit["means"][:, 0]
        leaves = self._add_leaves(
            np.repeat(self.nodes["tree"][splits["node"]], 2), splits["means"].ravel()
        )
        for field in ("axis", "cut", "gain"):
            self.nodes[field][splits["node"]] = splits[field]
        self.nodes["children"][splits["node"]] = leaves.reshape(-1, 2)
        self.open_nodes = leaves[splits["rows"].ravel() >= min_split_rows]

    def finish(self, features: Sequence[str]) -> RegressionForest:
        order = np.argsort(self.nodes["tree"], kind="stable")
        nodes = self.nodes[order]
        new_index = np.argsort(order).astype(np.int32)
        trees = Trees(
            new_index[self.roots],
            nodes["axis"].copy(),
            nodes["cut"].copy(),
            new_index[nodes["children"]],
        )
        forest = Forest(features, np.arange(len(self.roots)), trees)
        return RegressionForest(forest, nodes["mean"].copy(), nodes["gain"].copy())

    def _add_leaves(self, trees: np.ndarray, means: np.ndarray | float) -> np.ndarray:
        indices = len(self.nodes) + np.arange(len(trees))
        leaves = np.zeros(len(trees), _NODE_DTYPE)
        leaves["tree"], leaves["axis"], leaves["children"], leaves["mean"] = (
            trees,
            NO_AXIS,
            indices[:, None],
            means,
        )
        self.nodes = np.concatenate([self.nodes, leaves])
        return indices


@dataclass(frozen=True)
class _Level:
    """Finds the best split for each open node in a level among its candidate features.

    A histogram has one row per non-empty bin: a flattened (slot, candidate, bin) key, the number of
    distinct training rows, their bootstrap weight and their weighted target sum.
    `first_slots` holds the offset of each tree's first open node.
    """

    routes: _NodeRouter
    open_nodes: np.ndarray
    first_slots: np.ndarray
    candidates: np.ndarray
    edges: np.ndarray
    settings: ForestSettings

    def histograms(
        self, batch: int, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (tree, histogram) for each tree in a batch, computed over one shard."""
        first_tree = batch * self.settings.trees_per_batch
        blocks = []
        for block in np.split(rows, np.flatnonzero(np.diff(rows["block"])) + 1):
            # Seed by block and batch so every level sees the same bootstrap samples and permutations.
            rng = np.random.default_rng(
                [self.settings.seed, int(block["block"][0]), first_tree]
            )
            bins = block["bins"]
            if self.settings.shadows:
                bins = np.hstack([bins, bins[rng.permutation(len(bins))]])
            blocks.append((rng, np.ascontiguousarray(bins), block["target"].copy()))
        num_bins = self.edges.shape[1] + 1
        keys_per_slot = self.candidates.shape[1] * num_bins
        for tree in range(self.settings.trees)[
            first_tree : first_tree + self.settings.trees_per_batch
        ]:
            start_slot, end_slot = self.first_slots[tree : tree + 2]
            candidates = self.candidates[start_slot:end_slot].T.astype(np.intp)
            totals = np.zeros((3, len(candidates), (end_slot - start_slot) * num_bins))
            for rng, bins, target in blocks:
                draws = _POISSON_QUANTILES.take(
                    rng.integers(len(_POISSON_QUANTILES), size=len(bins))
                )
                if start_slot == end_slot:
                    continue
                row_indices, slot = self.routes.follow(
                    tree, bins, np.flatnonzero(draws > 0)
                )
                slot = slot - start_slot
                weight = draws.take(row_indices).astype(float)
                offsets = row_indices * bins.shape[1]
                measures = (None, weight, weight * target.take(row_indices))
                base_keys = slot * num_bins
                for candidate, axes in enumerate(candidates):
                    keys = base_keys + bins.take(offsets + axes.take(slot))
                    for total, measure in zip(totals[:, candidate], measures):
                        total += np.bincount(keys, measure, len(total))
            totals = (
                totals.reshape(3, len(candidates), end_slot - start_slot, num_bins)
                .swapaxes(1, 2)
                .reshape(3, -1)
            )
            non_empty = np.flatnonzero(totals[0] > 0)
            yield tree, np.vstack(
                [non_empty + start_slot * keys_per_slot, totals.take(non_empty, axis=1)]
            ).T

    def choose_all(self, histograms: Iterable[np.ndarray]) -> np.ndarray:
        """Select the best splits for several trees, holding only one tree's histogram in memory at a time."""
        splits, prefix_sums = [], np.zeros((1, 3))
        for histogram in histograms:
            prefix_sums = np.cumsum(
                np.vstack([prefix_sums[-1], histogram[:, 1:]]), axis=0
            )
            splits.append(self._choose(histogram, prefix_sums))
        return np.concatenate(splits)

    def _choose(self, histogram: np.ndarray, prefix_sums: np.ndarray) -> np.ndarray:
        """Return the best split per node. A node with no valid split gets a `gain` of 0 and its own mean."""
        slot_candidate, bin_index = np.divmod(
            histogram[:, 0].astype(int), self.edges.shape[1] + 1
        )
        slot, candidate = np.divmod(slot_candidate, self.candidates.shape[1])
        bounds = np.flatnonzero(np.diff(slot_candidate, prepend=-1, append=-2))
        left = prefix_sums[1:] - np.repeat(
            prefix_sums[bounds[:-1]], np.diff(bounds), axis=0
        )
        right = (
            np.repeat(prefix_sums[bounds[1:]], np.diff(bounds), axis=0)
            - prefix_sums[1:]
        )
        row_counts, weights, sums = np.stack([left.T, right.T], axis=2)
        means = sums / np.maximum(weights, 1)
        gains = (
            weights[:, 0]
            * weights[:, 1]
            / (weights[:, 0] + weights[:, 1])
            * (means[:, 0] - means[:, 1]) ** 2
        )
        gains[
            np.minimum(row_counts[:, 0], row_counts[:, 1]) < self.settings.min_leaf_rows
        ] = 0
        # Break ties by the last bin. If all gains are 0, every row falls on its left, which gives the node's mean.
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        is_max_gain = gains == np.repeat(
            np.maximum.reduceat(gains, starts), np.diff(starts, append=len(slot))
        )
        best = np.maximum.reduceat(is_max_gain * np.arange(len(gains)), starts)
        splits = np.zeros(len(best), _SPLIT_DTYPE)
        splits["node"], splits["axis"] = (
            self.open_nodes[slot[best]],
            self.candidates[slot[best], candidate[best]],
        )
        splits["cut"] = self.edges[
            splits["axis"], np.minimum(bin_index[best], self.edges.shape[1] - 1)
        ]
        splits["gain"], splits["rows"], splits["means"] = (
            gains[best],
            row_counts[best],
            means[best],
        )
        return splits


def _compress_histogram(histogram: np.ndarray) -> np.ndarray:
    """Compress a histogram for the shuffle by delta-encoding keys and downcasting integers to the smallest dtype.

    The first key may be large, so it is stored in the `sum` field of a header row.
    """
    keys, row_counts, weights, sums = histogram.T
    int_columns = {
        "step": np.diff(keys, prepend=keys[:1]),
        "rows": row_counts,
        "weight": weights,
    }
    fields = [
        (name, np.min_scalar_type(int(values.max(initial=0))))
        for name, values in int_columns.items()
    ]
    compressed = np.zeros(len(keys) + 1, [*fields, ("sum", float)])
    for name, values in {**int_columns, "sum": sums}.items():
        compressed[name][1:] = values
    compressed["sum"][0] = keys[:1].sum()
    return compressed


def _merge_histograms(compressed: Iterable[np.ndarray]) -> np.ndarray:
    """Decode and sum one tree's partial histograms, as encoded by `_compress_histogram`."""
    parts = [
        (int(part["sum"][0]) + np.cumsum(part["step"][1:], dtype=np.intp), part[1:])
        for part in compressed
    ]
    min_key = min((keys[0] for keys, _ in parts if len(keys)), default=0)
    totals = np.zeros(
        (3, max(keys.max(initial=min_key) for keys, _ in parts) - min_key + 1)
    )
    for keys, part in parts:
        for total, name in zip(totals, ("rows", "weight", "sum")):
            total[keys - min_key] += part[name]
    non_empty = np.flatnonzero(totals[0] > 0)
    return np.vstack([non_empty + min_key, totals.take(non_empty, axis=1)]).T
