"""The two production commands: train a segment model, and score customers with it."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators.cleaning import (
    SALE_COLUMNS,
    clean_lines,
    deduplicate_feed_sales,
)
from patronmap.operators.clustering.kmeans import KMeansSettings, fit_kmeans
from patronmap.operators.features import BEHAVIOUR_FEATURES, customer_features
from patronmap.operators.scaling import fit_standard_scaler
from patronmap.operators.scoring import SegmentModel
from patronmap.sources import exports, landing, tables
from patronmap.sources.database import SqlTable
from patronmap.sources.files import write_table
from patronmap.sources.models import load_model, save_model
from patronmap.workspace import materialise, new_folder_path

InputFormat = Literal["csv", "lines", "feed"]

PRODUCTION_CLUSTERS = 3
PRODUCTION_KMEANS_SETTINGS = KMeansSettings(restarts=50, max_iterations=300, seed=42)

log = logging.getLogger(__name__)


def load_invoice_lines(
    spark: SparkSession,
    path: str,
    input_format: InputFormat = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Load raw invoice lines from a CSV export of any size, a directory of exports, or a Parquet table.

    For CSV input, unreadable files, malformed records and invalid dates are written to the
    `quarantine` table under `output_dir`, and their counts are logged.
    """
    if input_format == "lines":
        return tables.read_declared_columns(spark, path, tables.LINE_COLUMNS)
    if input_format == "feed":
        return deduplicate_feed_sales(
            tables.read_declared_columns(spark, path, tables.FEED_COLUMNS)
        )
    validated = exports.reject_undated(landing.LandingFolder(spark, path).parse_all())
    # Drop descriptions before materialising: they make up most of a line's bytes, and no feature needs them.
    parsed = materialise(
        validated.select(
            *exports.RECORD_KEY, "status", "reason", "bad_value", *SALE_COLUMNS
        )
    )
    quarantine_path = f"{output_dir or new_folder_path(spark, 'input')}/quarantine"
    rejection_counts = (
        write_table(exports.get_rejections(parsed), quarantine_path)
        .groupBy("reason")
        .count()
    )
    log.info("Set aside in %s: %s", quarantine_path, dict(rejection_counts.collect()))
    return parsed.filter(exports.IS_ACCEPTED).select(*SALE_COLUMNS)


def train(lines: DataFrame, model_dir: str) -> DataFrame:
    """Fit a scaler and k-means (k=3) on customer features from raw invoice lines, and save the model to `model_dir`.

    Returns each customer's standardised (`z_`) features and `cluster`, computed with the reloaded model.
    """
    customers = customer_features(clean_lines(lines))
    scaler = fit_standard_scaler(customers, BEHAVIOUR_FEATURES)
    kmeans_fit = fit_kmeans(
        scaler.transform(customers),
        BEHAVIOUR_FEATURES,
        PRODUCTION_CLUSTERS,
        PRODUCTION_KMEANS_SETTINGS,
    )
    save_model(
        lines.sparkSession,
        SegmentModel(scaler, kmeans_fit.centroids.tolist()),
        model_dir,
    )
    log.info(
        "Saved a model with clusters of %s customers in %s",
        kmeans_fit.sizes.astype(int).tolist(),
        model_dir,
    )
    model = load_model(lines.sparkSession, model_dir)
    return select_scaled_features(model.transform(customers), model)


def predict(lines: DataFrame, model: SegmentModel, table: SqlTable) -> DataFrame:
    """Score customers from raw invoice lines, overwrite `table`, and return the rows read back from it."""
    return table.publish(model.transform(customer_features(clean_lines(lines))))


def select_scaled_features(scored: DataFrame, model: SegmentModel) -> DataFrame:
    """Select `customer_id`, the model's scaled features (prefixed with `z_`) and `cluster`."""
    scaled_columns = [f"z_{name}" for name in model.scaler.features]
    return model.scaler.transform(scored, prefix="z_").select(
        "customer_id", *scaled_columns, "cluster"
    )
