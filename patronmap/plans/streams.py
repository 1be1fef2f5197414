"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same `output_dir` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from patronmap.sources import landing
from patronmap.sources.models import load_named_model
from patronmap.sources.tables import read_export_archive, invoice_lines, table_path
from patronmap.streaming.customers import track_clusters, track_rfm
from patronmap.streaming.lines import clean_feed, ingest_exports
from patronmap.streaming.quality import monitor_feed
from patronmap.streaming.runner import read_feed
from patronmap.workspace import output_path


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived exports into the landing folder, then ingest and clean each file exactly once."""
    job_dir = output_path(spark, output_dir, "stream_csv_ingest")
    landing_dir = landing.unpack_archive(
        read_export_archive(spark, data_dir), f"{job_dir}/landing"
    )
    return ingest_exports(
        landing.LandingFolder(spark, landing_dir, is_archive=True), job_dir
    )


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the at-least-once feed into a table of invoice lines."""
    return clean_feed(
        _read_invoice_stream(spark, data_dir),
        output_path(spark, output_dir, "stream_clean_lines"),
    )


def stream_rfm_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update recency, frequency and revenue for the customers in the feed."""
    return track_rfm(
        _read_invoice_stream(spark, data_dir),
        output_path(spark, output_dir, "stream_rfm_features"),
    )


def stream_segment_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update every customer's production cluster as feed lines are added to the year of history."""
    model = load_named_model(spark, data_dir, "production")
    job_dir = output_path(spark, output_dir, "stream_segment_scoring")
    return track_clusters(
        invoice_lines(spark, data_dir),
        _read_invoice_stream(spark, data_dir),
        model,
        job_dir,
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily counts of redelivered, invalid and backdated lines in the feed."""
    return monitor_feed(
        _read_invoice_stream(spark, data_dir),
        output_path(spark, output_dir, "stream_quality_monitor"),
    )


def _read_invoice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "invoice_feed"))
