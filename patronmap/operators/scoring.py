"""Assignment of customers to the nearest centroid of a fitted model."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronmap.functions.arrays import (
    columns_to_matrix,
    matrix_to_list_array,
    squared_distances,
)
from patronmap.functions.numbers import double
from patronmap.functions.rows import alias_expressions
from patronmap.operators.scaling import Scaler, all_finite


@dataclass(frozen=True)
class SegmentModel:
    """A scaler and centroids in the scaled feature space. A cluster's ID is the index of its centroid."""

    scaler: Scaler
    centroids: Sequence[Sequence[float]]

    def __post_init__(self) -> None:
        num_features = len(self.scaler.features)
        if not self.centroids or not all(
            c and len(c) == num_features and all_finite(c) for c in self.centroids
        ):
            raise ValueError(
                "Malformed model: it needs centroids, each with one finite value per feature"
            )

    @classmethod
    def unscaled(cls, features: Sequence[str], centroids: np.ndarray) -> "SegmentModel":
        """Create a model that applies no feature scaling."""
        return cls(Scaler.identity(features), centroids.tolist())

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add `cluster`: the nearest centroid by Euclidean distance (lowest index on ties), or -1 for a null feature."""
        self.scaler.require_features(customers)
        scaled_exprs = {
            f"scaled_{axis}": expr for axis, expr in enumerate(self.scaler.formulas())
        }

        def squared_distance_expr(centroid: Sequence[float]) -> str:
            diffs = (
                f"({name} - {double(value)})"
                for name, value in zip(scaled_exprs, centroid)
            )
            return " + ".join(f"{diff} * {diff}" for diff in diffs)

        # Keep `cluster` non-nullable, or a join on it would push down a copy of the whole expression as a null check.
        return (
            customers.drop("cluster")
            .selectExpr("*", *alias_expressions(scaled_exprs))
            .selectExpr(
                "*",
                f"array({', '.join(map(squared_distance_expr, self.centroids))}) AS squares",
            )
            .selectExpr(
                "*",
                "int(coalesce(array_position(squares, array_min(squares)), 0) - 1) AS cluster",
            )
            .drop("squares", *scaled_exprs)
        )


def find_nearest_centroid(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid (lowest on ties) and the squared distance to it."""
    sq_distances = squared_distances(centroids, points)
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def assign_clusters_per_model(
    points: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Add the array columns `labels` and `distances`: each model's nearest centroid and the distance to it.

    Uses NumPy because an expression over hundreds of centroids is too large for Spark's code generation.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.empty((batch.num_rows, len(models)), dtype=np.int32)
            sq_distances = np.empty(labels.shape)
            for index, model in enumerate(models):
                scaled = (
                    columns_to_matrix(batch, model.scaler.features)
                    - model.scaler.shifts
                ) / model.scaler.scales
                labels[:, index], sq_distances[:, index] = find_nearest_centroid(
                    scaled, np.array(model.centroids)
                )
            labelled = batch.append_column("labels", matrix_to_list_array(labels))
            yield labelled.append_column(
                "distances", matrix_to_list_array(np.sqrt(sq_distances))
            )

    return points.mapInArrow(
        label_batches,
        f"{points.schema.toDDL()}, labels array<int>, distances array<double>",
    )
