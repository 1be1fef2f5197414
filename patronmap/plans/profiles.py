"""Data profiling and quality checks for raw invoice lines and customer features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.functions.numbers import finite_or_null
from patronmap.operators import audits, profiling
from patronmap.operators.features import CUSTOMER_FEATURES
from patronmap.plans.customers import customer_features_strict
from patronmap.sources.files import write_table
from patronmap.sources.tables import invoice_lines
from patronmap.workspace import output_path


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values per column, for all lines and for lines with a customer ID."""
    stage_filters = {"raw": "true", "with_customer": "customer_id IS NOT NULL"}
    return profiling.column_profile(
        _nullify_non_finite_prices(invoice_lines(spark, data_dir)),
        stage_filters,
        dates=["invoice_date"],
    )


def approx_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles per invoice line column in a single scan without a wide shuffle."""
    return profiling.sketch_columns(
        _nullify_non_finite_prices(invoice_lines(spark, data_dir))
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns of lines with a customer ID."""
    lines = _nullify_non_finite_prices(_read_customer_lines(spark, data_dir))
    return profiling.describe(
        lines, profiling.get_numeric_columns(lines), {"median": 0.5}
    ).selectExpr(
        "feature AS attribute",
        "min",
        "max",
        "max - min AS range",
        "mean",
        "median",
        "population_std AS std",
        "skew",
        "kurtosis",
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and skewness for each of the 17 strict customer features."""
    stats = profiling.describe(
        customer_features_strict(spark, data_dir),
        CUSTOMER_FEATURES,
        profiling.QUARTILES,
    )
    return stats.selectExpr(
        "feature",
        "count AS customers",
        "mean",
        "sample_std AS std",
        "min",
        *profiling.QUARTILES,
        "max",
        "skew"
    )


def multi_date_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that violate the assumption of one date per invoice."""
    return audits.multi_date_invoices(invoice_lines(spark, data_dir))


def customers_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of customers per invoice to check that each invoice has exactly one customer."""
    return audits.customers_per_invoice(invoice_lines(spark, data_dir))


def invoice_prefix_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines with a non-numeric invoice number and count them by letter prefix."""
    irregular_lines = audits.irregular_invoice_lines(
        _read_customer_lines(spark, data_dir)
    )
    written_lines = write_table(
        irregular_lines, output_path(spark, output_dir, "irregular_invoice_lines")
    )
    return audits.prefix_counts(written_lines, "invoice_no", distinct_name="invoices")


def stock_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock codes containing a letter by letter prefix, which distinguishes fees and vouchers from products."""
    lettered_code_lines = audits.lettered_code_lines(
        _read_customer_lines(spark, data_dir)
    )
    return audits.prefix_counts(
        lettered_code_lines, "stock_code", distinct_name="codes"
    )


def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's line count, share and rank over lines with a customer ID."""
    return audits.country_distribution(_read_customer_lines(spark, data_dir))


def zero_price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products invoiced to customers at a zero price, most frequent first."""
    return audits.zero_price_products(_read_customer_lines(spark, data_dir))


def top_cheap_bulk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lines by quantity with a unit price below 1, before and after the positive-price filter."""
    return audits.top_cheap_bulk_lines(_read_customer_lines(spark, data_dir))


def _read_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_lines(spark, data_dir).filter("customer_id IS NOT NULL")


def _nullify_non_finite_prices(lines: DataFrame) -> DataFrame:
    return lines.withColumn("unit_price", F.expr(finite_or_null("unit_price")))
