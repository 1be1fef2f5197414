"""Periodic jobs that refresh features, cluster assignments and membership."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators.cleaning import (
    SALE_COLUMNS,
    clean_lines,
    deduplicate_feed_sales,
    clean_lines_strict,
)
from patronmap.operators.features import RFM_FEATURES
from patronmap.operators.history import (
    compute_cluster_migration,
    compute_features_before_and_after,
    assign_month_end_clusters,
)
from patronmap.operators.programme import review_membership
from patronmap.operators.segments import (
    rank_segments,
    build_value_profile,
    with_segments,
)
from patronmap.sources.files import overwrite_day_partitions, write_table
from patronmap.sources.models import load_named_model
from patronmap.sources.tables import invoice_feed, invoice_lines
from patronmap.streaming.customers import FeatureTable
from patronmap.workspace import output_path


def membership_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each customer's features, including the feed, against thresholds from the historical champions segment."""
    baseline, current = compute_features_before_and_after(
        clean_lines_strict(_union_history_and_feed(spark, data_dir)), "is_fed"
    )
    labelled = load_named_model(spark, data_dir, "analysis").transform(baseline)
    return review_membership(
        current, with_segments(labelled, rank_segments(build_value_profile(labelled)))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer and revenue migration between production clusters after adding the feed."""
    model = load_named_model(spark, data_dir, "production")
    before, after = compute_features_before_and_after(
        clean_lines(_union_history_and_feed(spark, data_dir)), "is_fed"
    )
    return compute_cluster_migration(model.transform(before), model.transform(after))


def incremental_feature_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table from historical invoice lines, then merge the feed in monthly batches.

    Rerunning with the same `output_dir` merges only unprocessed lines, regardless of how late they arrive.
    """
    table = FeatureTable(spark, output_path(spark, output_dir, "incremental_features"))
    table.merge(invoice_lines(spark, data_dir), "history")
    table.merge_months(invoice_feed(spark, data_dir))
    return table.read()


def monthly_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month_ends: Sequence[date] | None = None,
) -> DataFrame:
    """Write month-end snapshots of every customer's production cluster and return all snapshots.

    If `month_ends` is given, only those partitions are overwritten. A month with no customers gets an empty one.
    """
    model = load_named_model(spark, data_dir, "production")
    snapshots = assign_month_end_clusters(
        clean_lines(invoice_lines(spark, data_dir)), model
    ).select(
        "as_of",
        "customer_id",
        *RFM_FEATURES,
        "unique_products",
        "cluster",
        "previous_cluster"
    )
    path = output_path(spark, output_dir, "monthly_clusters")
    if month_ends is None:
        return write_table(snapshots, path, partition_by=["as_of"])
    return overwrite_day_partitions(snapshots, path, "as_of", month_ends)


def _union_history_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    history = invoice_lines(spark, data_dir).selectExpr(
        *SALE_COLUMNS, "false AS is_fed"
    )
    return history.unionByName(
        deduplicate_feed_sales(invoice_feed(spark, data_dir)).selectExpr(
            "*", "true AS is_fed"
        )
    )
