"""Jobs that run the train and predict commands on a data directory through the CLI entry point."""

from pyspark.sql import DataFrame, SparkSession

from patronmap.cli import run_command
from patronmap.commands import select_scaled_features
from patronmap.sources.landing import unpack_archive
from patronmap.sources.models import load_model
from patronmap.sources.tables import read_export_archive, table_path
from patronmap.workspace import output_path


def train_segment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the CSV exports and save the `model`; return each customer's standardised features and cluster."""
    target_dir = output_path(spark, output_dir, "train_segment_model")
    landing_dir = unpack_archive(read_export_archive(spark, data_dir))
    return run_command(
        [
            "train",
            "--input",
            landing_dir,
            "--model",
            f"{target_dir}/model",
            "--output",
            target_dir,
        ],
        spark,
    )


def predict_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "scored_customers",
) -> DataFrame:
    """Score the customers in the CSV exports with the production model, publish the results and read them back."""
    target_dir = output_path(spark, output_dir, "predict_and_publish")
    landing_dir = unpack_archive(read_export_archive(spark, data_dir))
    model_args = ["--model", data_dir, "--model-name", "production"]
    return run_command(
        [
            "predict",
            "--input",
            landing_dir,
            *model_args,
            "--table",
            table,
            "--output",
            target_dir,
        ],
        spark,
    )


def train_then_score_later(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "later_customers",
) -> DataFrame:
    """Train on the historical invoice lines, then score and publish the feed's customers with the saved model.

    Returns both batches, 'train' and 'later', standardised with the training set statistics.
    """
    model_dir = output_path(spark, output_dir, "yearly_model")
    historical_args = [
        "--input",
        table_path(data_dir, "invoice_lines"),
        "--format",
        "lines",
    ]
    feed_args = ["--input", table_path(data_dir, "invoice_feed"), "--format", "feed"]
    train_batch = run_command(["train", *historical_args, "--model", model_dir], spark)
    published = run_command(
        ["predict", *feed_args, "--model", model_dir, "--table", table], spark
    )
    later_batch = select_scaled_features(published, load_model(spark, model_dir))
    return train_batch.selectExpr("'train' AS batch", "*").unionByName(
        later_batch.selectExpr("'later' AS batch", "*")
    )
