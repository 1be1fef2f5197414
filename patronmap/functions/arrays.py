"""Small helpers for the NumPy work that tasks do on Arrow batches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

Batch = pa.Table | pa.RecordBatch


def column_to_numpy(batch: Batch, name: str) -> np.ndarray:
    """One column of a batch."""
    return np.asarray(batch.column(name))


def columns_to_matrix(batch: Batch, names: Sequence[str]) -> np.ndarray:
    """The named columns as a rows-by-columns float matrix in which each column is contiguous."""
    columns = np.array(
        [column_to_numpy(batch, name) for name in names], dtype=np.float64
    )
    return columns.reshape(len(names), batch.num_rows).T


def list_column_to_matrix(batch: Batch, name: str) -> np.ndarray:
    """A column of equally long lists as a matrix. The batch must have a row."""
    lists = batch.column(name)
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return np.asarray(lists.flatten()).reshape(batch.num_rows, -1)


def matrix_to_list_array(values: np.ndarray) -> pa.ListArray:
    """A matrix as one list per row."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, values.ravel()
    )


def to_ragged_list_array(
    owners: np.ndarray, values: np.ndarray, rows: int
) -> pa.ListArray:
    """One list for each of `rows` rows; `owners` gives the row of each value, in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32), values
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, a row per left point and a column per right point.

    They are summed from differences rather than dot products, so equal points are exactly 0 apart.
    """
    total = np.subtract.outer(left[:, 0], right[:, 0])
    total *= total
    step = np.empty_like(total)
    for axis in range(1, left.shape[1]):
        np.subtract.outer(left[:, axis], right[:, axis], out=step)
        step *= step
        total += step
    return total


def group_sums(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Column sums of `values` for each of `count` groups."""
    return np.column_stack([np.bincount(groups, column, count) for column in values.T])
