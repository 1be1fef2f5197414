"""Persistence for segment models and forests, stored as small Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronmap.operators.embedding.forest import Forest
from patronmap.operators.relational import create_literal_table
from patronmap.operators.scaling import Scaler
from patronmap.operators.scoring import SegmentModel
from patronmap.sources.files import list_committed_folders, write_committed_folder
from patronmap.sources.tables import table_path

MODEL_SCHEMA = "features array<string>, shifts array<double>, scales array<double>, centroids array<array<double>>"

# Models are serialised to every task, so loading more models or trees than this is an error.
MAX_STORED_ROWS = 10_000


def load_named_model(spark: SparkSession, data_dir: str, name: str) -> SegmentModel:
    """Load a model by name from `data_dir`. Raise if it is missing or malformed."""
    saved_models = _read_saved_models(spark, data_dir)
    rows = _collect_bounded(saved_models.filter(F.col("model_name") == name))
    if len(rows) != 1:
        raise LookupError(f"Expected one saved model named {name!r}, found {len(rows)}")
    return _to_model(rows[0])


def load_models_for_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> dict[str, SegmentModel]:
    """Load the models in `data_dir` whose inputs exactly match `features`, sorted by name."""
    saved_models = _read_saved_models(spark, data_dir)
    rows = _collect_bounded(
        saved_models.filter(F.col("features") == F.lit(list(features)))
    )
    return {
        row.model_name: _to_model(row)
        for row in sorted(rows, key=lambda row: row.model_name)
    }


def load_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the forest from `data_dir`. Raise if any tree is malformed."""
    rows = _collect_bounded(spark.read.parquet(table_path(data_dir, "saved_trees")))
    return Forest.from_trees(
        {
            row.tree_id: [
                (node.feature, node.threshold, node.left_node, node.right_node)
                for node in row.nodes
            ]
            for row in rows
        }
    )


def save_model(spark: SparkSession, model: SegmentModel, model_dir: str) -> None:
    """Save `model` as the latest version in `model_dir`.

    The scaler and centroids are written together to a folder with the next version number. A version is
    visible only after its write commits, so an interrupted run leaves the previous model active.
    """
    version = max(map(int, list_committed_folders(spark, model_dir)), default=0) + 1
    row = (
        model.scaler.features,
        model.scaler.shifts,
        model.scaler.scales,
        model.centroids,
    )
    write_committed_folder(
        create_literal_table(spark, [row], MODEL_SCHEMA), f"{model_dir}/{version:06d}"
    )


def load_model(spark: SparkSession, model_dir: str) -> SegmentModel:
    """Load the latest committed model from `model_dir`. Raise if it is missing or malformed."""
    versions = list_committed_folders(spark, model_dir)
    if not versions:
        raise LookupError(f"No model has been saved in {model_dir}")
    return _to_model(
        spark.read.schema(MODEL_SCHEMA).parquet(f"{model_dir}/{versions[-1]}").first()
    )


def _read_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(f"model_name string, {MODEL_SCHEMA}").parquet(
        table_path(data_dir, "saved_models")
    )


def _collect_bounded(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_STORED_ROWS + 1)
    if len(rows) > MAX_STORED_ROWS:
        raise ValueError(
            f"Cannot load more than {MAX_STORED_ROWS} models or trees at once"
        )
    return rows


def _to_model(row: Row) -> SegmentModel:
    return SegmentModel(Scaler(row.features, row.shifts, row.scales), row.centroids)
