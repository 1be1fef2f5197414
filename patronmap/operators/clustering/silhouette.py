"""Euclidean silhouette scores (Rousseeuw, 1987) for many clusterings of the same points at once.

MLlib's evaluator uses squared distances, which gives different values. The input here has a `labels` array
with one entry per clustering, or *run*. A point with a negative label is excluded from that run entirely.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.arrays import (
    list_column_to_matrix,
    columns_to_matrix,
    squared_distances,
    column_to_numpy,
)
from patronmap.functions.rows import aggregate
from patronmap.operators.blocks import (
    get_block_count,
    by_block,
    decode,
    pack,
    pack_placed,
)
from patronmap.operators.clustering.summary import SUMMARY_CELLS, Cells, merge_summaries
from patronmap.operators.clustering.tiles import Tiling
from patronmap.operators.relational import join_lookup, create_literal_table
from patronmap.operators.space import partition_space
from patronmap.workspace import materialise

# Small tables are partitioned into fewer blocks than elsewhere, because each pair of blocks needs a task.
SITES_PER_BLOCK = 24_576
_MIN_BLOCKS = 4

_METRIC_COLUMNS = ("own_distance", "other_distance", "silhouette")
_SCORES_SCHEMA = (
    "run int, customer_id bigint, cluster int, copies bigint, "
    "own_distance double, other_distance double, silhouette double"
)


def silhouette_samples(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mean intra-cluster distance, mean nearest-cluster distance and `silhouette` per `run` and point.

    A point in a singleton cluster scores 0. With fewer than two clusters the score is null.
    """
    sites = _sites(points, columns)
    scores = materialise(_score_sites(sites, columns)).withColumnRenamed(
        "customer_id", "site"
    )
    shared_sites = sites.filter("copies > 1").selectExpr(
        *columns, "labels", "customer_id AS site"
    )
    duplicate_points = join_lookup(points, shared_sites, [*columns, "labels"]).select(
        "customer_id", "site"
    )
    unique_point_scores = scores.filter("copies = 1").selectExpr(
        "run", "site AS customer_id", "cluster", *_METRIC_COLUMNS
    )
    return unique_point_scores.unionByName(
        join_lookup(duplicate_points, scores.filter("copies > 1"), ["site"]).select(
            unique_point_scores.columns
        )
    )


def mean_silhouettes(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the cluster count, min and max cluster sizes and exact mean `silhouette` for each non-empty `run`."""
    scores = _score_sites(_sites(points, columns), columns)
    cluster_stats = aggregate(
        scores.groupBy("run", "cluster"),
        size="sum(copies)",
        total="sum(silhouette * copies)",
    )
    return aggregate(
        cluster_stats.groupBy("run"),
        point_count="sum(size)",
        clusters_used="int(count(*))",
        smallest_cluster="min(size)",
        largest_cluster="max(size)",
        # Round for reproducibility: further digits depend on task completion order.
        silhouette="round(sum(total) / sum(size), 12)",
    )


def estimate_silhouettes(
    points: DataFrame, columns: Sequence[str], runs: int, cells: int = SUMMARY_CELLS
) -> DataFrame:
    """Return the exact `point_count` and `clusters_used` and an estimated mean `silhouette` for each non-empty `run`.

    Runs in linear time. Each run's points are summarised into cells that never span clusters, and the
    cells are scored against each other. There is no sampling, so even tiny clusters are represented.
    """
    label_columns = {f"label_{run}": F.expr(f"labels[{run}]") for run in range(runs)}
    num_features = len(columns)

    def summarise_runs(_: int, block: np.ndarray) -> Iterator[np.ndarray]:
        for run_labels in block[:, num_features:].T:
            yield Cells.of_points(
                block[run_labels >= 0, :num_features], run_labels[run_labels >= 0]
            ).compress(cells).to_matrix()

    def merge(partials: Iterable[np.ndarray]) -> np.ndarray:
        return merge_summaries(partials, cells)

    scores = []
    if runs:
        summaries = pack(
            points.withColumns(label_columns), [*columns, *label_columns]
        ).fold(summarise_runs, merge, runs)
        scores = summaries.gather(
            lambda partials: _score_cells(Cells.from_matrix(merge(partials)))
        ).collect()
    rows = [
        (
            run,
            int(num_points),
            int(num_clusters),
            float(mean) if num_clusters > 1 else None,
        )
        for run, (num_points, num_clusters, mean) in scores
        if num_points
    ]
    return create_literal_table(
        points.sparkSession,
        rows,
        "run int, point_count bigint, clusters_used int, silhouette double",
    )


def _sites(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate labelled points into *sites*, each with its minimum `customer_id` and row count (`copies`)."""
    return materialise(
        aggregate(
            points.groupBy(*columns, "labels"),
            customer_id="min(customer_id)",
            copies="count(*)",
        )
    )


def _score_sites(sites: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the silhouette metrics for each site in each run.

    Every pair of sites contributes, but pairs are never materialised as rows. Spatial blocks exchange only
    distance sums or weighted points per cohort, which are reused across all runs; see `tiles`. Each block
    covers a rectangular region, so it contains few cohorts.
    """
    num_sites, num_runs = sites.selectExpr(
        "count(*)", "nvl(max(size(labels)), 0)"
    ).first()
    partitioner = partition_space(
        sites,
        num_sites,
        columns,
        get_block_count(num_sites, SITES_PER_BLOCK, min_blocks=_MIN_BLOCKS),
    )
    assigned_sites = partitioner.assign(sites)
    tiling = Tiling.of(assigned_sites, columns, partitioner.count, num_runs)
    label_columns = {
        f"label_{run}": F.expr(f"labels[{run}]") for run in range(num_runs)
    }
    messages = tiling.reports(
        pack_placed(
            assigned_sites.withColumns(label_columns),
            [*label_columns, "copies", *columns],
            partitioner.count,
        )
    )
    cogrouped = by_block(assigned_sites, partitioner.count).cogroup(
        by_block(messages, partitioner.count)
    )
    return cogrouped.applyInArrow(
        lambda block_sites, block_messages: _score_block(
            block_sites, block_messages, tiling, columns
        ),
        _SCORES_SCHEMA,
    )


def _score_block(
    sites: pa.Table, messages: pa.Table, tiling: Tiling, columns: Sequence[str]
) -> pa.Table:
    sites = sites.sort_by("customer_id")
    source_order = np.argsort(column_to_numpy(messages, "source"))
    at_nodes = messages["at_nodes"].to_pylist()
    near_payloads = (
        decode(messages["payload"][row].as_py())
        for row in source_order
        if not at_nodes[row]
    )
    far_payloads = [
        decode(messages["payload"][row].as_py())
        for row in source_order
        if at_nodes[row]
    ]
    totals = tiling.total(
        sites["block"][0].as_py(),
        columns_to_matrix(sites, columns),
        near_payloads,
        far_payloads,
    )
    cohorts = totals[:, : tiling.runs]
    cohort_sizes = totals[:, tiling.runs]
    distance_sums = totals[:, tiling.runs + 1 :]
    tables = []
    for run, (labels, cohort_labels) in enumerate(
        zip(list_column_to_matrix(sites, "labels").T, cohorts.T)
    ):
        is_clustered = labels >= 0
        metrics = _compute_silhouettes(
            labels[is_clustered],
            cohort_labels,
            cohort_sizes,
            distance_sums if is_clustered.all() else distance_sums[:, is_clustered],
        )
        tables.append(
            pa.table(
                {
                    "run": np.full(is_clustered.sum(), run, dtype=np.int32),
                    "customer_id": column_to_numpy(sites, "customer_id")[is_clustered],
                    "cluster": labels[is_clustered],
                    "copies": column_to_numpy(sites, "copies")[is_clustered],
                    **{
                        name: pa.array(values, mask=~np.isfinite(values))
                        for name, values in zip(_METRIC_COLUMNS, metrics)
                    },
                }
            )
        )
    return pa.concat_tables(tables) if tables else pa.table({})


def _score_cells(cells: Cells) -> np.ndarray:
    """Return the point count, cluster count and mean silhouette of a summary."""
    variances = cells.errors / cells.weights
    # Use the root mean square distance between points in two cells, and between different points in the same cell.
    distances = np.sqrt(
        squared_distances(cells.centres, cells.centres) + variances + variances[:, None]
    )
    distance_sums = distances * cells.weights[:, None]
    np.fill_diagonal(distance_sums, np.sqrt(2 * cells.errors * (cells.weights - 1)))
    scores = _compute_silhouettes(
        cells.groups, cells.groups, cells.weights, distance_sums
    )[2]
    num_points = cells.weights.sum()
    return np.array(
        [
            num_points,
            len(np.unique(cells.groups)),
            scores @ cells.weights / max(num_points, 1),
        ]
    )


def _compute_silhouettes(
    labels: np.ndarray,
    cohort_labels: np.ndarray,
    cohort_sizes: np.ndarray,
    distance_sums: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each point's mean intra-cluster distance, mean nearest-cluster distance and silhouette.

    `distance_sums` has one row per cohort and one column per point; `cohort_labels` and `labels` give their
    respective clusters. Undefined metrics are NaN or infinite.
    """
    clusters = np.unique(cohort_labels[cohort_labels >= 0])
    membership = (clusters[:, None] == cohort_labels).astype(np.float64)
    cluster_sizes = membership @ cohort_sizes
    cluster_sums = membership @ distance_sums
    cluster_indices = np.searchsorted(clusters, labels)
    point_indices = np.arange(len(labels))
    with np.errstate(invalid="ignore"):
        intra_distances = cluster_sums[cluster_indices, point_indices] / (
            cluster_sizes[cluster_indices] - 1
        )
        cluster_sums[cluster_indices, point_indices] = np.inf
        inter_distances = (cluster_sums / cluster_sizes[:, None]).min(
            axis=0, initial=np.inf
        )
        scores = np.nan_to_num(
            (inter_distances - intra_distances)
            / np.maximum(intra_distances, inter_distances)
        )
    return (
        intra_distances,
        inter_distances,
        np.where(np.isfinite(inter_distances), scores, np.nan),
    )
