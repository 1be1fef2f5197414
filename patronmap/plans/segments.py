"""Jobs that profile, score and name the clusters assigned by the stored models."""

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators import segments
from patronmap.operators.features import (
    CUSTOMER_FEATURES,
    RFM_FEATURES,
    RFM_TICKET_FEATURES,
)
from patronmap.operators.profiling import QUARTILES, sketch_cluster_quantiles
from patronmap.plans import customers
from patronmap.plans.clusters import dbscan_cluster
from patronmap.sources.models import load_named_model
from patronmap.workspace import run_concurrently, materialise

RETURNS_PROFILE_FEATURES = (*RFM_TICKET_FEATURES, "return_rate")


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict customer features with cluster labels from the stored analysis model."""
    return load_named_model(spark, data_dir, "analysis").transform(
        customers.customer_features_strict(spark, data_dir)
    )


def cluster_profile_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored baseline model's clusters and rank them by total revenue."""
    labelled = load_named_model(spark, data_dir, "rfm").transform(
        customers.rfm_features(spark, data_dir)
    )
    return segments.rank_by_revenue(
        segments.build_rounded_profile(labelled, RFM_FEATURES)
    )


def cluster_score_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored ticket model's clusters on revenue, frequency, recency and size."""
    profile = segments.build_rounded_profile(
        _assign_ticket_clusters(spark, data_dir), RFM_FEATURES
    )
    return segments.score_clusters(profile, segments.RFM_SCORE).drop(
        "total_gross_revenue", "perc_revenue"
    )


def cluster_score_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored returns model's clusters, additionally favouring a low return rate."""
    labelled = load_named_model(spark, data_dir, "rfm_returns").transform(
        customers.rfm_return_features(spark, data_dir)
    )
    profile = segments.build_rounded_profile(labelled, RETURNS_PROFILE_FEATURES)
    return segments.score_clusters(profile, segments.RETURNS_SCORE).drop(
        "total_gross_revenue", "perc_revenue"
    )


def cluster_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pair plot data for the ticket model's clusters as customer counts on a 20 by 20 grid."""
    return segments.pair_density(
        _assign_ticket_clusters(spark, data_dir), RFM_TICKET_FEATURES
    )


def cluster_profile_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each analysis cluster's size, revenue, median ticket, activity, product variety and returns."""
    return segments.build_value_profile(labelled_customers(spark, data_dir))


def approx_cluster_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 85th percentile of each feature per analysis cluster."""
    return sketch_cluster_quantiles(
        labelled_customers(spark, data_dir),
        CUSTOMER_FEATURES,
        {**QUARTILES, "p85": 0.85},
    )


def cv_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights for the four scoring metrics from their coefficient of variation across analysis clusters."""
    return segments.compute_metric_weights(cluster_profile_value(spark, data_dir))


def segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the analysis clusters by value score, from 'Champions' to 'Lost'."""
    rank_columns = [f"rank_{metric}" for metric in segments.VALUE_METRICS]
    ranking = segments.rank_segments(cluster_profile_value(spark, data_dir))
    return ranking.select(
        "cluster", "customer_count", *rank_columns, "score", "position", "segment"
    )


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segment names and tiers to the embedding's DBSCAN clusters, treating noise points as one segment."""
    features, labels = run_concurrently(
        spark,
        lambda: customers.customer_features_strict(spark, data_dir),
        lambda: dbscan_cluster(spark, data_dir),
    )
    labelled = materialise(features.join(labels, "customer_id"))
    return segments.build_segment_overview(
        segments.rank_segments(segments.build_value_profile(labelled))
    )


def _assign_ticket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_named_model(spark, data_dir, "rfm_ticket").transform(
        customers.rfm_ticket_features(spark, data_dir)
    )
