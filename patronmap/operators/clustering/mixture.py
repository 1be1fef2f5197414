"""Full-covariance Gaussian mixtures, fitting many restarts and component counts in a few shared passes.

MLlib's Gaussian mixture has no k-means initialisation, restarts or variance floor. Here each run is initialised
by k-means and warm-started on the data summary. All runs then continue with expectation-maximisation (EM) over
the full dataset, sharing one Spark job per iteration, and the run with the highest likelihood is selected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronmap.functions.arrays import columns_to_matrix, matrix_to_list_array
from patronmap.operators.blocks import Blocks, cached, pack
from patronmap.operators.clustering.kmeans import KMeansSettings, fit_kmeans_on_cells
from patronmap.operators.clustering.summary import Cells, run_trials
from patronmap.operators.scoring import find_nearest_centroid

# Prevents division by zero for an empty component.
_MIN_MASS = 1e-14


@dataclass(frozen=True)
class MixtureSettings:
    """EM settings. A run stops once an iteration improves the mean log-likelihood by less than `tolerance`."""

    restarts: int = 10
    max_iterations: int = 300
    added_variance: float = 1e-6
    tolerance: float = 1e-3
    seed: int = 42


class Mixture(NamedTuple):
    """The weight, mean and covariance matrix of each component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def posterior(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior probability per component (row) and point (column), and each point's log density."""
        cholesky_factors = np.linalg.cholesky(self.covariances)
        whitened = np.linalg.inv(cholesky_factors) @ (points.T - self.means[:, :, None])
        log_coefficients = np.log(self.weights) - np.log(
            math.sqrt(math.tau) * np.diagonal(cholesky_factors, 0, 1, 2)
        ).sum(axis=1)
        log_joint = (
            log_coefficients[:, None]
            - np.square(whitened, out=whitened).sum(axis=1) / 2
        )
        max_log_joint = log_joint.max(axis=0)
        joint = np.exp(log_joint - max_log_joint)
        normaliser = joint.sum(axis=0)
        return joint / normaliser, max_log_joint + np.log(normaliser)


class MixtureFit(NamedTuple):
    """A fitted mixture and its mean log-likelihood over all points."""

    mixture: Mixture
    log_likelihood: float


def fit_mixture(
    points: DataFrame, columns: Sequence[str], k: int, settings: MixtureSettings
) -> MixtureFit:
    """Fit `k` components and return the best restart. Raise ValueError with fewer than `k` distinct points."""
    fits = sweep_mixtures(points, columns, [k], settings)
    if not fits:
        raise ValueError(f"Cannot fit {k} components to fewer than {k} distinct points")
    return fits[0]


def sweep_mixtures(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    settings: MixtureSettings,
) -> list[MixtureFit]:
    """Return the best restart for each k in `k_values` that does not exceed the number of distinct points."""
    runs = [(k, restart) for k in k_values for restart in range(settings.restarts)]
    with cached(pack(points, columns)) as blocks:
        initial_params = run_trials(
            blocks,
            len(runs),
            lambda run, cells: _fit_mixture_on_cells(cells, *runs[run], settings),
        )
        fits = _run_em(
            blocks,
            [
                Mixture(*_unpack_matrix(params, len(columns)))
                for params in initial_params
            ],
            settings,
        )
    best_fit_by_k: dict[int, MixtureFit] = {}
    for fit in sorted(fits, key=lambda fit: -fit.log_likelihood):
        best_fit_by_k.setdefault(len(fit.mixture.weights), fit)
    return [best_fit_by_k[k] for k in sorted(best_fit_by_k)]


def predict_soft_labels(
    points: DataFrame, columns: Sequence[str], mixture: Mixture
) -> DataFrame:
    """Return each customer's most likely `cluster`, component `probabilities` and `log_density`."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probabilities, log_density = mixture.posterior(
                columns_to_matrix(batch, columns)
            )
            yield pa.record_batch(
                {
                    "customer_id": batch["customer_id"],
                    "cluster": probabilities.argmax(axis=0).astype(np.int32),
                    "probabilities": matrix_to_list_array(probabilities.T),
                    "log_density": log_density,
                }
            )

    return points.mapInArrow(
        predict_batches,
        "customer_id bigint, cluster int, probabilities array<double>, log_density double",
    )


def label_with_mixtures(
    points: DataFrame, columns: Sequence[str], mixtures: Sequence[Mixture]
) -> DataFrame:
    """Add a `labels` array column with the point's most likely component in each mixture."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = columns_to_matrix(batch, columns)
            labels = np.empty((len(features), len(mixtures)), dtype=np.int32)
            for index, mixture in enumerate(mixtures):
                labels[:, index] = mixture.posterior(features)[0].argmax(axis=0)
            yield batch.append_column("labels", matrix_to_list_array(labels))

    return points.mapInArrow(
        label_batches, f"{points.schema.toDDL()}, labels array<int>"
    )


def _run_em(
    blocks: Blocks, initial_mixtures: Sequence[Mixture], settings: MixtureSettings
) -> list[MixtureFit]:
    """Run EM for all runs together. When an update gains less than the tolerance, the run stops and discards it."""
    fits: dict[int, MixtureFit] = {}
    pending = dict(enumerate(initial_mixtures))
    for iteration in range(settings.max_iterations):
        if not pending:
            break
        e_step_results = dict(zip(pending, _run_e_step(blocks, list(pending.values()))))
        pending = {}
        for run, (fit, moments) in e_step_results.items():
            # The initial mixture was fitted only on the summary, so always accept its first update.
            if (
                iteration < 2
                or fit.log_likelihood - fits[run].log_likelihood >= settings.tolerance
            ):
                fits[run] = fit
                pending[run] = _run_m_step(
                    fit.mixture.means, moments, settings.added_variance
                )
    return list(fits.values())


def _run_e_step(
    blocks: Blocks, mixtures: Sequence[Mixture]
) -> list[tuple[MixtureFit, np.ndarray]]:
    """Compute each mixture's mean log-likelihood and the moments for its M-step in a single pass."""

    def compute_component_stats(points: np.ndarray, mixture: Mixture) -> np.ndarray:
        responsibilities, log_density = mixture.posterior(points)
        return np.column_stack(
            [
                _compute_moments(points, responsibilities, mixture.means),
                responsibilities @ log_density,
            ]
        )

    totals = blocks.total(
        lambda points: np.concatenate(
            [compute_component_stats(points, mixture) for mixture in mixtures]
        )
    )
    split_indices = np.cumsum([len(mixture.weights) for mixture in mixtures])
    return [
        (
            MixtureFit(mixture, float(stats[:, -1].sum() / stats[:, 0].sum())),
            stats[:, :-1],
        )
        for mixture, stats in zip(mixtures, np.split(totals, split_indices))
    ]


def _fit_mixture_on_cells(
    cells: Cells, k: int, restart: int, settings: MixtureSettings
) -> np.ndarray | None:
    """Fit one seeded run on a summary and return its parameter matrix, or None with fewer than `k` cells."""
    means = fit_kmeans_on_cells(cells, k, restart, KMeansSettings(seed=settings.seed))
    if means is None:
        return None
    responsibilities = np.eye(k)[:, find_nearest_centroid(cells.centres, means)[0]]
    log_likelihood = -math.inf
    for _ in range(settings.max_iterations):
        moments = _compute_moments(
            cells.centres, responsibilities * cells.weights, means
        )
        # Include the within-cell variance so a component cannot collapse onto a single cell's centre.
        within_cell_variance = (
            responsibilities
            @ cells.errors
            / (moments[:, 0] + _MIN_MASS)
            / means.shape[1]
        )
        mixture = _run_m_step(
            means,
            moments,
            settings.added_variance + within_cell_variance[:, None, None],
        )
        means = mixture.means
        responsibilities, log_density = mixture.posterior(cells.centres)
        previous_log_likelihood = log_likelihood
        log_likelihood = np.average(log_density, weights=cells.weights)
        if log_likelihood - previous_log_likelihood < settings.tolerance / 2:
            break
    return np.column_stack(
        [mixture.weights, mixture.means, mixture.covariances.reshape(k, -1)]
    )


def _compute_moments(
    points: np.ndarray, responsibilities: np.ndarray, origins: np.ndarray
) -> np.ndarray:
    """Return one row per component with its mass and its first and second moments about its origin."""
    offsets = points.T - origins[:, :, None]
    weighted_offsets = offsets * responsibilities[:, None, :]
    second_moments = weighted_offsets @ offsets.transpose(0, 2, 1)
    return np.column_stack(
        [
            responsibilities.sum(axis=1),
            weighted_offsets.sum(axis=2),
            second_moments.reshape(len(origins), -1),
        ]
    )


def _run_m_step(
    origins: np.ndarray, moments: np.ndarray, added_variance: float | np.ndarray
) -> Mixture:
    num_features = origins.shape[1]
    mass, first_moments, second_moments = _unpack_matrix(moments, num_features)
    mass = mass + _MIN_MASS
    mean_shifts = first_moments / mass[:, None]
    covariances = (
        second_moments / mass[:, None, None]
        - mean_shifts[:, :, None] * mean_shifts[:, None, :]
    )
    return Mixture(
        mass / mass.sum(),
        origins + mean_shifts,
        covariances + added_variance * np.eye(num_features),
    )


def _unpack_matrix(
    packed: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each row into a scalar, a vector and a square matrix."""
    return (
        packed[:, 0],
        packed[:, 1 : 1 + num_features],
        packed[:, 1 + num_features :].reshape(-1, num_features, num_features),
    )
