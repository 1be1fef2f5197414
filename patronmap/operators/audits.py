"""Data quality checks that test raw invoice lines against the assumptions behind the features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.numbers import is_finite
from patronmap.functions.rows import aggregate
from patronmap.functions.text import has_letter, letter_prefix
from patronmap.operators.relational import get_top_rows, with_position
from patronmap.workspace import materialise


def multi_date_invoices(lines: DataFrame) -> DataFrame:
    """Return invoices with more than one distinct date string."""
    return _count_distinct_per_invoice(lines, "invoice_date", "date_count").filter(
        "date_count > 1"
    )


def customers_per_invoice(lines: DataFrame) -> DataFrame:
    """Count invoices by their number of distinct customers, which is 0 for anonymous invoices."""
    counts = _count_distinct_per_invoice(lines, "customer_id", "customer_count")
    return counts.groupBy("customer_count").agg(F.count("*").alias("invoices"))


def irregular_invoice_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose invoice number contains characters other than ASCII digits."""
    return lines.filter("invoice_no RLIKE '[^0-9]'")


def lettered_code_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose stock code contains a letter: product variants, freight, fees and vouchers."""
    return lines.filter(has_letter("stock_code"))


def prefix_counts(lines: DataFrame, column: str, distinct_name: str) -> DataFrame:
    """Count distinct values and lines for each alphabetic prefix of `column`."""
    value_counts = (
        lines.groupBy(column)
        .count()
        .selectExpr(f"{letter_prefix(column)} AS prefix", "count AS lines")
    )
    return aggregate(
        value_counts.groupBy("prefix"),
        **{distinct_name: "count(*)"},
        line_count="sum(lines)",
    )


def first_line_per_code(lines: DataFrame) -> DataFrame:
    """Return the first exported line for each stock code, by file name and record number."""
    line = F.struct("file_name", "record_no", "invoice_no", "description", "country")
    return (
        lines.groupBy("stock_code")
        .agg(F.min(line).alias("line"))
        .select("stock_code", "line.*")
    )


def country_distribution(lines: DataFrame) -> DataFrame:
    """Return each country's line count, fraction of lines and rank, ignoring lines with a null country."""
    counts = _count_lines_by_key(lines, "country")
    share = F.col("line_count") / counts.agg(F.sum("line_count")).scalar()
    return _rank_by_line_count(counts.withColumn("percentage", share), "country")


def zero_price_products(lines: DataFrame) -> DataFrame:
    """Rank products by their number of zero-price lines."""
    counts = _count_lines_by_key(
        lines.filter("unit_price = 0"), "stock_code", "description"
    )
    return _rank_by_line_count(counts, "stock_code", "description")


def top_cheap_bulk_lines(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the largest quantities with a unit price below 1, 'before' and 'after' dropping non-positive prices."""
    priced_lines = lines.select("quantity", "unit_price").filter(
        is_finite("unit_price")
    )
    low_price_lines = priced_lines.filter("quantity IS NOT NULL AND unit_price < 1")
    before, after = (
        get_top_rows(df, [F.desc("quantity"), "unit_price"], limit).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, df in (
            ("before", low_price_lines),
            ("after", low_price_lines.filter("unit_price > 0")),
        )
    )
    return before.unionByName(after)


def _count_distinct_per_invoice(lines: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        lines.filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(F.count_distinct(column).alias(alias))
    )


def _count_lines_by_key(lines: DataFrame, *key_columns: str) -> DataFrame:
    return materialise(
        lines.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("line_count"))
    )


def _rank_by_line_count(counts: DataFrame, *key_columns: str) -> DataFrame:
    ranked = with_position(counts, [F.desc("line_count"), *key_columns])
    return ranked.withColumn("position", F.col("position").cast("int"))
