"""Compute a 2D customer embedding with UMAP's force-directed layout.

The layout reuses the blocks of the neighbour search, since most edges fall within a block. In each step, every
block optimises its own customers for several epochs. Attraction uses the last known positions of neighbours in
other blocks, and repulsion uses a fresh random sample of all customers. One shuffle then propagates the updates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from patronmap.functions.arrays import (
    columns_to_matrix,
    to_ragged_list_array,
    column_to_numpy,
)
from patronmap.functions.rows import explode_records
from patronmap.operators.blocks import by_block, random_block_id
from patronmap.operators.embedding.graph import with_edge_weights
from patronmap.operators.embedding.neighbours import Neighbours
from patronmap.operators.space import sample_points
from patronmap.workspace import materialise

# Embedding similarity is 1 / (1 + A * distance^(2 * B)); these values correspond to a UMAP min_dist of about 0.1.
CURVE_A = 1.577
CURVE_B = 0.895

# Target number of edges per sub-partition when building a block's adjacency lists.
LINKS_PER_PART = 262_144

_MAX_FORCE = 4.0
_INIT_WIDTH = 20.0
_INIT_SAMPLE_SIZE = 512

# `watchers` lists the blocks that need the customer's position.
_POSITIONS_SCHEMA = "customer_id bigint, watchers array<int>, x float, y float"


@dataclass(frozen=True)
class LayoutSettings:
    """Layout hyperparameters. The learning rate decays linearly to 0 over `steps * epochs_per_step` epochs."""

    steps: int = 5
    epochs_per_step: int = 40
    pushes_per_pull: int = 5
    learning_rate: float = 0.25
    seed: int = 42


def compute_layout(neighbours: Neighbours, settings: LayoutSettings) -> DataFrame:
    """Compute `embedding_x` and `embedding_y` for every customer. The result is deterministic."""
    graph_df = materialise(_build_initial_graph(neighbours, settings.seed))
    positions_df = graph_df
    adjacency_df = graph_df.selectExpr(
        "block AS home", "customer_id AS owner", "other_ids", "weights"
    )
    for step in range(settings.steps):
        positions_df = _run_layout_step(
            positions_df, adjacency_df, neighbours.space.count, step, settings
        )
    embedding_df = positions_df.selectExpr(
        "customer_id", "double(x) AS embedding_x", "double(y) AS embedding_y"
    )
    return neighbours.share_with_copies(embedding_df)


def _build_initial_graph(neighbours: Neighbours, seed: int) -> DataFrame:
    """Return one row per site with its block, initial position and undirected edges (`other_ids`, `weights`)."""
    axes = neighbours.metric.axes
    num_blocks = neighbours.space.count
    initialiser = _LayoutInitialiser(
        sample_points(neighbours.sites, neighbours.site_count, axes, _INIT_SAMPLE_SIZE)
    )
    edge_directions = [
        {
            "home": "block",
            "head": "customer_id",
            "tail": "other",
            "tail_home": "other_block",
        },
        {
            "home": "other_block",
            "head": "other",
            "tail": "customer_id",
            "tail_home": "block",
        },
    ]
    edges_df = (
        with_edge_weights(neighbours.site_lists, neighbours.k)
        .selectExpr(
            "*",
            "inline(arrays_zip(neighbour_ids, neighbour_blocks, weights)) AS (other, other_block, weight)",
        )
        .selectExpr(explode_records(edge_directions), "weight")
    )
    parts_per_block = max(
        math.ceil(
            2 * neighbours.k * neighbours.site_count / num_blocks / LINKS_PER_PART
        ),
        1,
    )

    def group_by_part(df: DataFrame, block_col: str, id_col: str) -> GroupedData:
        part_expr = f"int(pmod(xxhash64({id_col}), {parts_per_block}) * {num_blocks} + {block_col}) AS part"
        return by_block(df.selectExpr("*", part_expr), num_blocks, "part")

    def initialise_positions(sites: pa.Table) -> pa.Table:
        sites = sites.sort_by("customer_id")
        x, y = initialiser.places(
            columns_to_matrix(sites, axes),
            np.random.default_rng([seed, sites["block"][0].as_py()]),
        )
        return pa.table(
            {
                "block": sites["block"],
                "customer_id": sites["customer_id"],
                "x": x,
                "y": y,
            }
        )

    def add_adjacency_lists(sites: pa.Table, edges: pa.Table) -> pa.Table:
        sites = sites.sort_by("customer_id").drop_columns("part")
        adjacency = _build_adjacency_lists(
            column_to_numpy(sites, "customer_id"), sites["block"][0].as_py(), edges
        )
        return pa.table({**dict(zip(sites.column_names, sites.columns)), **adjacency})

    sites_by_block = by_block(
        neighbours.sites.selectExpr("block", "customer_id", *axes), num_blocks
    )
    positions_df = sites_by_block.applyInArrow(
        initialise_positions, "block int, customer_id bigint, x float, y float"
    )
    schema = (
        f"block int, {_POSITIONS_SCHEMA}, other_ids array<bigint>, weights array<float>"
    )
    return (
        group_by_part(positions_df, "block", "customer_id")
        .cogroup(group_by_part(edges_df, "home", "head"))
        .applyInArrow(add_adjacency_lists, schema)
    )


def _build_adjacency_lists(
    ids: np.ndarray, home: int, edges: pa.Table
) -> dict[str, pa.Array]:
    """Build `watchers` and an adjacency list for each ID, combining the two directed weights as a + b - ab."""
    edges = edges.sort_by([("head", "ascending"), ("tail", "ascending")])
    heads = np.searchsorted(ids, column_to_numpy(edges, "head"))
    tails = column_to_numpy(edges, "tail")
    pair_starts = np.flatnonzero(
        (np.diff(heads, prepend=-1) != 0) | (tails != np.roll(tails, 1))
    )
    weights = 1 - np.multiply.reduceat(
        1 - column_to_numpy(edges, "weight"), pair_starts
    )
    packed_watchers = np.union1d(
        heads << 32 | column_to_numpy(edges, "tail_home"),
        np.arange(len(ids)) << 32 | home,
    )
    return {
        "watchers": to_ragged_list_array(
            packed_watchers >> 32, packed_watchers.astype(np.int32), len(ids)
        ),
        "other_ids": to_ragged_list_array(
            heads[pair_starts], tails[pair_starts], len(ids)
        ),
        "weights": to_ragged_list_array(
            heads[pair_starts], weights.astype(np.float32), len(ids)
        ),
    }


class _LayoutInitialiser:
    """Initialises positions in a square by rank along the first two principal components of a sample."""

    def __init__(self, sample: np.ndarray):
        if not len(sample):
            sample = np.zeros((1, sample.shape[1]))
        # Clip outliers so they do not dominate the principal components.
        clipped = np.clip(sample, *np.quantile(sample, [0.02, 0.98], axis=0))
        components = np.linalg.svd(clipped - clipped.mean(axis=0), full_matrices=False)[
            2
        ]
        self.directions = np.vstack([components, np.zeros((2, sample.shape[1]))])[:2]
        self.knots = np.sort(self.directions @ sample.T, axis=1)

    def places(self, points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return initial x and y coordinates as a (2, n) array, with jitter so identical points can separate."""
        levels = np.linspace(0, _INIT_WIDTH, self.knots.shape[1])
        ranks = [
            np.interp(projection, knots, levels)
            for projection, knots in zip(self.directions @ points.T, self.knots)
        ]
        return rng.normal(ranks, 1e-3).astype(np.float32)


def _run_layout_step(
    positions_df: DataFrame,
    adjacency_df: DataFrame,
    blocks: int,
    step: int,
    settings: LayoutSettings,
) -> DataFrame:
    """Replicate each position to its `watchers` and to one random block, then optimise every block."""
    messages_df = positions_df.withColumn(
        "drawn_for", random_block_id(blocks, seed=settings.seed + step)
    ).selectExpr(
        "explode(array_union(watchers, array(drawn_for))) AS receiver",
        "drawn_for",
        "customer_id",
        "watchers",
        "x",
        "y",
    )
    cogrouped = by_block(messages_df, blocks, "receiver").cogroup(
        by_block(adjacency_df, blocks, "home")
    )
    return cogrouped.applyInArrow(
        lambda messages, adjacency: _optimise_block(
            messages, adjacency, step, settings
        ),
        _POSITIONS_SCHEMA,
    )


def _optimise_block(
    messages: pa.Table, adjacency: pa.Table, step: int, settings: LayoutSettings
) -> pa.Table:
    """Run one step's epochs on the customers in a block. Positions are represented as complex numbers x + iy."""
    messages = messages.sort_by("customer_id")
    adjacency = adjacency.sort_by("owner")
    block_id = adjacency["home"][0].as_py()
    ids = column_to_numpy(messages, "customer_id")
    rng = np.random.default_rng([settings.seed, block_id, step + 1])
    positions = column_to_numpy(messages, "x") + np.complex64(1j) * column_to_numpy(
        messages, "y"
    )
    local_idx = np.searchsorted(ids, column_to_numpy(adjacency, "owner"))
    negative_pool = np.flatnonzero(column_to_numpy(messages, "drawn_for") == block_id)
    negative_pool = negative_pool if len(negative_pool) else local_idx
    heads = np.asarray(pc.list_parent_indices(adjacency["other_ids"]))
    tails = np.searchsorted(ids, np.asarray(pc.list_flatten(adjacency["other_ids"])))
    weights = np.asarray(pc.list_flatten(adjacency["weights"]))

    total_epochs = settings.steps * settings.epochs_per_step
    for epoch in range(
        step * settings.epochs_per_step, (step + 1) * settings.epochs_per_step
    ):
        is_sampled = rng.random(len(weights), dtype=np.float32) < weights
        sampled_heads = heads[is_sampled]
        head_positions = positions[local_idx][sampled_heads]
        negative_samples = positions[negative_pool][
            rng.integers(
                len(negative_pool), size=(settings.pushes_per_pull, len(sampled_heads))
            )
        ]
        forces = _compute_attraction(
            head_positions - positions[tails[is_sampled]]
        ) + _compute_repulsion(head_positions - negative_samples).sum(axis=0)
        net_forces = np.bincount(
            sampled_heads, forces.real, len(local_idx)
        ) + 1j * np.bincount(sampled_heads, forces.imag, len(local_idx))
        positions[local_idx] += (
            settings.learning_rate * (1 - epoch / total_epochs) * net_forces
        )
    coordinates = {"x": positions[local_idx].real, "y": positions[local_idx].imag}
    return pa.table(
        {
            "customer_id": ids[local_idx],
            "watchers": messages["watchers"].take(local_idx),
            **coordinates,
        }
    )


def _compute_attraction(offsets: np.ndarray) -> np.ndarray:
    """Compute the attractive force towards a neighbour, doubled to account for both directions of the edge."""
    sq_distances = offsets.real**2 + offsets.imag**2 + 1e-12
    power_term = CURVE_A * sq_distances**CURVE_B
    return offsets * (-4 * CURVE_B * power_term / (sq_distances * (1 + power_term)))


def _compute_repulsion(offsets: np.ndarray) -> np.ndarray:
    """Compute the repulsive force from a negative sample, capped at `_MAX_FORCE`."""
    sq_distances = offsets.real**2 + offsets.imag**2 + 1e-3
    strength = 2 * CURVE_B / (sq_distances * (1 + CURVE_A * sq_distances**CURVE_B))
    return offsets * np.minimum(strength, _MAX_FORCE / np.sqrt(sq_distances))
