"""Loyalty programme jobs. Members (champions) are the customers in the top-ranked analysis cluster."""

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators import programme
from patronmap.operators.bootstrap import bootstrap_mean_intervals
from patronmap.operators.features import CUSTOMER_FEATURES
from patronmap.operators.segments import (
    rank_segments,
    build_value_profile,
    with_segments,
)
from patronmap.plans.segments import labelled_customers
from patronmap.sources.database import get_sql_table
from patronmap.sources.files import write_table, write_tables
from patronmap.workspace import output_path

INTERVAL_FEATURES = (
    "gross_revenue",
    "frequency",
    "recency_days",
    "unique_products",
    "revenue_velocity",
    "return_rate",
)


def segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled customers with their cluster's `score`, `segment` and `is_champion` flag."""
    labelled = labelled_customers(spark, data_dir)
    return with_segments(labelled, rank_segments(build_value_profile(labelled)))


def publish_segments(segmented: DataFrame, table: str) -> DataFrame:
    """Recreate a SQL table with features, cluster and champion flag (0 or 1), then read it back."""
    output_df = segmented.selectExpr(
        "customer_id", *CUSTOMER_FEATURES, "cluster", "int(is_champion) AS is_champion"
    )
    return get_sql_table(segmented.sparkSession, table).publish(output_df)


def programme_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the member list with every customer's segment and membership status."""
    members = programme.build_member_list(segmented_customers(spark, data_dir))
    return write_table(members, output_path(spark, output_dir, "programme_members"))


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer's revenue for the next 30 days, with and without recency weighting."""
    return programme.with_expected_revenue(segmented_customers(spark, data_dir)).select(
        "customer_id",
        "is_champion",
        "expected_revenue_30d",
        "recency_weight",
        "expected_revenue_30d_adj",
    )


def membership_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive programme entry and removal thresholds from the champions' behaviour."""
    return programme.membership_thresholds(segmented_customers(spark, data_dir))


def champions_vs_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champions with other customers on seven features, reporting group means and their ratio."""
    return programme.champions_vs_others(segmented_customers(spark, data_dir))


def business_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate seven hypotheses about the champions and return metrics and a verdict for each."""
    return programme.evaluate_hypotheses(segmented_customers(spark, data_dir))


def group_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means with 95% bootstrap confidence intervals to assess differences between champions and others."""
    return bootstrap_mean_intervals(
        segmented_customers(spark, data_dir), "is_champion", INTERVAL_FEATURES
    )


def programme_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the member list, comparison, thresholds and hypothesis results, and return the programme's KPIs."""
    report = programme.build_report_tables(segmented_customers(spark, data_dir))
    write_tables(report, output_path(spark, output_dir, "programme_report"))
    return report["key_figures"]


def publish_segment_table(
    spark: SparkSession, data_dir: str, table: str = "customer_segments"
) -> DataFrame:
    """Publish the labelled customers with their champion flag as a typed SQL table, then read it back."""
    return publish_segments(segmented_customers(spark, data_dir), table)
