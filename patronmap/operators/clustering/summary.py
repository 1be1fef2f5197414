"""Summarise any number of points as a fixed number of weighted cells.

Each point belongs to exactly one cell. Blocks are compressed independently, then merged and recompressed
in a tree aggregation (merge and reduce; Har-Peled and Mazumdar, 2004). Clustering algorithms use the summary
to run their early iterations on about a thousand cells instead of on every customer.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from patronmap.functions.arrays import group_sums
from patronmap.operators.blocks import Blocks, get_block_count

SUMMARY_CELLS = 1024

# Bounds on the number of trials (small fits on the summary) per task.
MAX_TRIALS_PER_TASK = 128
MIN_TRIALS_PER_TASK = 24


class Cells(NamedTuple):
    """Per-cell statistics: group, point count, sum of squared errors (SSE) and centroid."""

    groups: np.ndarray
    weights: np.ndarray
    errors: np.ndarray
    centres: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray, groups: np.ndarray | None = None) -> "Cells":
        """Create one unit-weight cell per point."""
        zeros = np.zeros(len(points))
        return cls(zeros if groups is None else groups, zeros + 1, zeros, points)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Cells":
        """Deserialise cells from the output of `to_matrix`."""
        return cls(
            matrix[:, 0], matrix[:, 1], matrix[:, 2], np.asfortranarray(matrix[:, 3:])
        )

    def to_matrix(self) -> np.ndarray:
        """Serialise to a matrix with one row per cell."""
        return np.column_stack(self)

    def compress(self, budget: int) -> "Cells":
        """Compress to `budget` cells without merging across groups; return fewer only if fewer are distinct.

        Start with one bucket per group and repeatedly split the buckets with the largest share of the error
        or weight along their highest-variance axis. This quickly isolates distant outliers in their own cells.
        """
        groups, bucket_ids = np.unique(self.groups, return_inverse=True)
        while True:
            num_buckets = len(groups)
            weights = np.bincount(bucket_ids, self.weights, num_buckets)
            # Use offsets from a bucket member so that the mean of identical points has no rounding error.
            origins = np.empty((num_buckets, self.centres.shape[1]))
            origins[bucket_ids] = self.centres
            offsets = self.centres - origins[bucket_ids]
            mean_offsets = (
                group_sums(bucket_ids, self.weights[:, None] * offsets, num_buckets)
                / weights[:, None]
            )
            offsets -= mean_offsets[bucket_ids]
            axis_errors = group_sums(
                bucket_ids, self.weights[:, None] * offsets**2, num_buckets
            )
            errors = axis_errors.sum(axis=1)
            if num_buckets >= budget or not errors.any():
                return Cells(
                    groups,
                    weights,
                    errors + np.bincount(bucket_ids, self.errors, num_buckets),
                    origins + mean_offsets,
                )
            scores = (errors > 0) * (errors / errors.sum() + weights / weights.sum())
            split_ids = np.argsort(-scores, kind="stable")[
                : min(budget - num_buckets, (scores >= scores.max() / 3).sum())
            ]
            upper_bucket_ids = np.arange(num_buckets)
            upper_bucket_ids[split_ids] = num_buckets + np.arange(len(split_ids))
            is_upper = (
                offsets[
                    np.arange(len(bucket_ids)), axis_errors.argmax(axis=1)[bucket_ids]
                ]
                > 0
            )
            bucket_ids = np.where(is_upper, upper_bucket_ids[bucket_ids], bucket_ids)
            groups = np.concatenate([groups, groups[split_ids]])


def merge_summaries(summaries: Iterable[np.ndarray], budget: int) -> np.ndarray:
    """Merge cell matrices into a single matrix of at most `budget` cells."""
    return (
        Cells.from_matrix(np.concatenate(list(summaries))).compress(budget).to_matrix()
    )


def summarise(blocks: Blocks, budget: int = SUMMARY_CELLS) -> Blocks:
    """Summarise all points into a single block holding a matrix of at most `budget` cells."""

    def merge(summaries: Iterable[np.ndarray]) -> np.ndarray:
        return merge_summaries(summaries, budget)

    return blocks.fold(
        lambda _, points: [Cells.of_points(points).compress(budget).to_matrix()], merge
    ).gather(merge)


def run_trials(
    blocks: Blocks, num_trials: int, trial_fn: Callable[[int, Cells], np.ndarray | None]
) -> list[np.ndarray]:
    """Run numbered trials in parallel on the summary of `blocks` and return the deduplicated results."""
    num_tasks = get_block_count(num_trials, MAX_TRIALS_PER_TASK, MIN_TRIALS_PER_TASK)

    def run_task_trials(
        task_id: int, summary: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        cells = Cells.from_matrix(summary)
        for trial_id in range(task_id, num_trials, num_tasks):
            if (result := trial_fn(trial_id, cells)) is not None:
                yield trial_id, result

    summaries = summarise(blocks)
    if num_tasks > 1:
        summaries = summaries.send(
            num_tasks,
            lambda _, summary: ((task_id, summary) for task_id in range(num_tasks)),
        ).spread()
    results = summaries.send(num_trials, run_task_trials).collect()
    return list({result.tobytes(): result for _, result in results}.values())
