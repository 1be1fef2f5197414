"""K-means that fits many restarts and cluster counts in a few shared passes over the data.

MLlib's k-means supports neither restarts nor custom initial centroids, and a sweep here has up to 950 runs.
Each run is initialised from random customers or by k-means++ on the data summary, then fitted to near
convergence on that summary. All runs then continue with Lloyd's iterations over the full dataset, sharing
one Spark job per iteration, and the run with the lowest within-cluster sum of squares (WSS) is selected.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.arrays import group_sums, squared_distances
from patronmap.operators.blocks import Blocks, cached, pack
from patronmap.operators.clustering.summary import SUMMARY_CELLS, Cells, run_trials
from patronmap.operators.scoring import find_nearest_centroid

# A run has converged when updating its centroids would reduce its WSS by less than this fraction.
GAIN_TOLERANCE = 1e-4

# The best run continues until at most this fraction of customers is reassigned in an iteration.
REASSIGNMENT_TOLERANCE = 0.002


@dataclass(frozen=True)
class KMeansSettings:
    """Initialisation method, restarts per cluster count, iteration limit per run and random seed."""

    start: Literal["k-means++", "random"] = "k-means++"
    restarts: int = 1
    max_iterations: int = 300
    seed: int = 42


@dataclass(frozen=True)
class KMeansFit:
    """Centroids and their cluster statistics from one pass. All arrays have one row per cluster."""

    centroids: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray
    means: np.ndarray
    switched: float
    iterations: int

    @property
    def wss(self) -> float:
        """The sum of squared distances from each point to its nearest centroid."""
        return float(self.errors.sum())

    def recentred(self) -> "KMeansFit":
        """Return a fit with the same assignments and each centroid moved to its cluster mean."""
        error_reductions = self.sizes * ((self.means - self.centroids) ** 2).sum(axis=1)
        return replace(
            self,
            centroids=self.means,
            errors=np.maximum(self.errors - error_reductions, 0),
        )


def fit_kmeans(
    points: DataFrame, columns: Sequence[str], k: int, settings: KMeansSettings
) -> KMeansFit:
    """Fit `k` clusters and return the best restart. Raise ValueError with fewer than `k` distinct points."""
    fits = sweep_kmeans(points, columns, [k], settings)
    if not fits:
        raise ValueError(f"Cannot fit {k} clusters to fewer than {k} distinct points")
    return fits[0]


def fit_kmeans_up_to_k(
    points: DataFrame, columns: Sequence[str], k: int, settings: KMeansSettings
) -> KMeansFit:
    """Fit k-means with `k` capped at the number of distinct points. Empty input gives one empty cluster."""
    if fits := sweep_kmeans(points, columns, [k], settings):
        return fits[0]
    distinct_count = points.select(*columns).distinct().count()
    return (
        fit_kmeans(points, columns, distinct_count, settings)
        if distinct_count
        else _make_empty_fit(np.zeros((1, len(columns))))
    )


def sweep_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    settings: KMeansSettings,
) -> list[KMeansFit]:
    """Return the best restart for each k in `k_values` that does not exceed the number of distinct points."""
    if max(k_values) > SUMMARY_CELLS:
        raise ValueError(f"Cannot fit more than {SUMMARY_CELLS} clusters")
    runs = [(k, restart) for k in k_values for restart in range(settings.restarts)]

    def has_converged(fit: KMeansFit, is_best_run: bool) -> bool:
        is_stable = (
            not is_best_run or fit.switched <= REASSIGNMENT_TOLERANCE * fit.sizes.sum()
        )
        return (
            is_stable
            and fit.sizes.all()
            and fit.recentred().wss >= (1 - GAIN_TOLERANCE) * fit.wss
        )

    sample = (
        _sample_points(points, columns, sum(k for k, _ in runs), settings.seed)
        if settings.start == "random"
        else None
    )
    with cached(pack(points, columns)) as blocks:
        initial_centroids = run_trials(
            blocks,
            len(runs),
            lambda run, cells: fit_kmeans_on_cells(cells, *runs[run], settings, sample),
        )
        fits = _run_iterations(
            blocks,
            initial_centroids,
            settings.max_iterations,
            has_converged,
            lambda fit: _reseed_empty_cluster(blocks, fit),
        )
    return [fits[run] for run in _select_best_runs(fits)]


def refine_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    centroids: np.ndarray,
    max_iterations: int = 300,
) -> KMeansFit:
    """Run Lloyd's iterations from `centroids` until no point is reassigned. Empty clusters keep their centroids."""
    if points.isEmpty():
        return _make_empty_fit(centroids)
    with cached(pack(points, columns)) as blocks:
        (fit,) = _run_iterations(
            blocks,
            [centroids],
            max_iterations,
            lambda fit, _: not fit.switched,
            lambda fit: fit.means,
        )
    return fit.recentred()


def fit_kmeans_on_cells(
    cells: Cells,
    k: int,
    restart: int,
    settings: KMeansSettings,
    customers: np.ndarray | None = None,
) -> np.ndarray | None:
    """Fit one seeded run on a summary and return its sorted centroids, or None with fewer than `k` cells.

    Random initialisation picks distinct points from the random sample `customers`.
    """
    if len(cells.centres) < k:
        return None
    rng = np.random.default_rng([settings.seed, k, restart])
    if settings.start == "random":
        shuffled = rng.permutation(customers)
        unique_indices = np.sort(np.unique(shuffled, axis=0, return_index=True)[1])
        # If deduplication leaves fewer than k points, centroids repeat and the empty clusters are reseeded later.
        centroids = shuffled[np.resize(unique_indices, k)]
    else:
        centroids = _init_kmeans_plus_plus(cells, k, rng)
    weighted_centres = cells.weights[:, None] * cells.centres
    for _ in range(settings.max_iterations):
        labels, _ = find_nearest_centroid(cells.centres, centroids)
        means = _update_centroids(
            group_sums(labels, weighted_centres, k),
            np.bincount(labels, cells.weights, k),
            centroids,
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return centroids[np.lexsort(centroids.T[::-1])]


def _sample_points(
    points: DataFrame, columns: Sequence[str], count: int, seed: int
) -> np.ndarray:
    """Uniformly sample at least `count` customers, if available. Each task keeps only its top N rows by hash."""
    sample = (
        points.orderBy(F.xxhash64("customer_id", F.lit(seed)), "customer_id")
        .select(*columns)
        .take(count + 256)
    )
    return np.array(sample, dtype=np.float64).reshape(len(sample), len(columns))


def _make_empty_fit(centroids: np.ndarray) -> KMeansFit:
    zeros = np.zeros(len(centroids))
    return KMeansFit(centroids, zeros, zeros, centroids, switched=0, iterations=0)


def _init_kmeans_plus_plus(
    cells: Cells, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), picking the best of a few distant candidates per step."""
    centroids = [rng.choice(cells.centres, p=cells.weights / cells.weights.sum())]
    min_sq_distances = squared_distances(np.array(centroids), cells.centres)[0]
    while len(centroids) < k:
        sampling_weights = cells.weights * min_sq_distances
        candidates = rng.choice(
            cells.centres,
            2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, squared_distances(candidates, cells.centres)
        )
        best_index = (candidate_sq_distances @ cells.weights).argmin()
        centroids.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]
    return np.array(centroids)


def _run_iterations(
    blocks: Blocks,
    initial_centroids: Sequence[np.ndarray],
    max_iterations: int,
    has_converged: Callable[[KMeansFit, bool], bool],
    get_next_centroids: Callable[[KMeansFit], np.ndarray],
) -> list[KMeansFit]:
    """Iterate all unconverged runs together, sharing one pass over the blocks per iteration."""
    fits: dict[int, KMeansFit] = {}
    pending = dict(enumerate(initial_centroids))
    while pending:
        new_fits = _evaluate_runs(
            blocks, [(centroids, fits.get(run)) for run, centroids in pending.items()]
        )
        fits.update(zip(pending, new_fits))
        best_runs = _select_best_runs(list(fits.values()))
        next_centroids = {
            run: get_next_centroids(fit)
            for run, fit in fits.items()
            if fit.iterations < max_iterations
            and not has_converged(fit, run in best_runs)
        }
        pending = {
            run: updated
            for run, updated in next_centroids.items()
            if not np.array_equal(updated, fits[run].centroids)
        }
    return list(fits.values())


def _evaluate_runs(
    blocks: Blocks, runs: Sequence[tuple[np.ndarray, KMeansFit | None]]
) -> list[KMeansFit]:
    """Assign all points to their nearest centroid in each run, and count reassignments since its previous fit."""

    def compute_cluster_stats(
        points: np.ndarray, centroids: np.ndarray, previous_fit: KMeansFit | None
    ) -> np.ndarray:
        labels, sq_distances = find_nearest_centroid(points, centroids)
        reassigned = (
            labels != find_nearest_centroid(points, previous_fit.centroids)[0]
            if previous_fit
            else None
        )
        sums = [
            np.bincount(labels, values, len(centroids))
            for values in (None, sq_distances, reassigned, *points.T)
        ]
        return np.column_stack(sums)

    totals = blocks.total(
        lambda points: np.concatenate(
            [compute_cluster_stats(points, *run) for run in runs]
        )
    )
    split_indices = np.cumsum([len(centroids) for centroids, _ in runs])
    return [
        KMeansFit(
            centroids,
            sizes=stats[:, 0],
            errors=stats[:, 1],
            means=_update_centroids(stats[:, 3:], stats[:, 0], centroids),
            switched=stats[:, 2].sum(),
            iterations=previous_fit.iterations + 1 if previous_fit else 1,
        )
        for (centroids, previous_fit), stats in zip(
            runs, np.split(totals, split_indices)
        )
    ]


def _update_centroids(
    sums: np.ndarray, sizes: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.divide(
        sums, sizes[:, None], out=centroids.copy(), where=sizes[:, None] > 0
    )


def _select_best_runs(fits: Sequence[KMeansFit]) -> list[int]:
    """Return the index of the lowest-WSS run for each k, in ascending order of k. Ties go to the earliest run."""
    best_run_by_k: dict[int, int] = {}
    for run in sorted(range(len(fits)), key=lambda run: fits[run].wss):
        best_run_by_k.setdefault(len(fits[run].centroids), run)
    return [best_run_by_k[k] for k in sorted(best_run_by_k)]


def _reseed_empty_cluster(blocks: Blocks, fit: KMeansFit) -> np.ndarray:
    """Return the next centroids, reseeding one empty cluster, if any, at the point farthest from the non-empty ones."""
    if fit.sizes.all():
        return fit.means

    def find_farthest_point(batches: Iterable[np.ndarray]) -> np.ndarray:
        points = np.concatenate(list(batches))
        return points[
            [find_nearest_centroid(points, fit.means[fit.sizes > 0])[1].argmax()]
        ]

    candidates = blocks.fold(
        lambda _, points: [find_farthest_point([points])], find_farthest_point
    ).collect()
    centroids = fit.means.copy()
    centroids[fit.sizes.argmin()] = find_farthest_point(
        point for _, point in candidates
    )[0]
    return centroids
