"""Customer feature tables and supporting diagnostic views."""

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators import activity, features
from patronmap.operators.cleaning import (
    clean_lines,
    clean_lines_strict,
    filter_usable_lines,
)
from patronmap.operators.scaling import fit_min_max_scaler
from patronmap.sources.files import write_table
from patronmap.sources.tables import LINE_COLUMNS, invoice_lines
from patronmap.workspace import output_path

# Of the eight purchase and return features, these are scaled; the others are small counts and ratios.
MIN_MAX_FEATURES = (
    "gross_revenue",
    "recency_days",
    "frequency",
    "avg_ticket",
    "return_value",
)


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the core table of 17 value, purchase cadence, basket and return features, excluding heavy returners."""
    feature_table = features.customer_features(
        clean_lines(invoice_lines(spark, data_dir))
    )
    return write_table(
        feature_table, output_path(spark, output_dir, "customer_features")
    )


def customer_features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 17 features used in the analysis, counting purchases only if their quantity is positive."""
    return features.customer_features(
        clean_lines_strict(invoice_lines(spark, data_dir))
    )


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and revenue per customer, including return lines."""
    return features.rfm_features(filter_usable_lines(invoice_lines(spark, data_dir)))


def rfm_ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, revenue and mean line amount per customer."""
    return features.rfm_ticket_features(
        filter_usable_lines(invoice_lines(spark, data_dir))
    )


def rfm_return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight purchase and return features per buyer, including heavy returners."""
    return features.rfm_return_features(
        filter_usable_lines(invoice_lines(spark, data_dir))
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight purchase and return features and min-max scale the five large-valued ones to [0, 1]."""
    customers = rfm_return_features(spark, data_dir)
    return fit_min_max_scaler(customers, MIN_MAX_FEATURES).transform(customers)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned lines to the order grain used for ticket and basket size features."""
    return activity.order_totals(clean_lines(invoice_lines(spark, data_dir)))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned purchase line with the days since the customer's previous purchase line."""
    return activity.purchase_gaps(clean_lines(invoice_lines(spark, data_dir)))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and last purchase and return totals per customer from cleaned lines, before customer exclusions."""
    return activity.customer_activity(clean_lines(invoice_lines(spark, data_dir)))


def return_only_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the usable lines of customers with returns but no purchases."""
    return activity.return_only_lines(
        filter_usable_lines(invoice_lines(spark, data_dir))
    ).select(*LINE_COLUMNS)


def removed_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers that each heavy-returner rule excludes from the strict features."""
    return activity.removed_customer_audit(
        features.compute_buyer_features(
            clean_lines_strict(invoice_lines(spark, data_dir))
        )
    )


def top_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 buyers with the highest ratio of returns to purchases."""
    return activity.top_returners(
        features.compute_buyer_features(
            clean_lines_strict(invoice_lines(spark, data_dir))
        )
    )


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible random sample of 20 buyers with their purchase and return features for spot checks."""
    return activity.draw_customers(rfm_return_features(spark, data_dir))
