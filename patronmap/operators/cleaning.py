"""Cleaning rules for raw invoice lines, and audits of the lines that fail them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.dates import is_valid_date, parse_readable_date
from patronmap.functions.numbers import is_finite
from patronmap.functions.rows import explode_records
from patronmap.functions.text import is_all_digits

# The raw columns required for cleaning and the 17 features.
SALE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)

# An invoice number starting with an uppercase C marks a return, regardless of the sign of the quantity.
IS_RETURN = "startswith(invoice_no, 'C')"

# Maps each rule name to its failure condition, in evaluation order.
CLEANING_RULES = {
    "no_customer": "customer_id IS NULL",
    "unreadable_date": f"NOT {is_valid_date('invoice_date')}",
    "price_not_positive": f"NOT ({is_finite('unit_price')} AND unit_price > 0)",
    "code_not_digits": f"NOT {is_all_digits('stock_code')}",
    "incomplete": "(invoice_no IS NULL OR quantity IS NULL)",
}
STRICT_RULES = {
    **CLEANING_RULES,
    "purchase_not_positive": f"(NOT {IS_RETURN} AND quantity <= 0)",
}

IS_CLEAN = f"NOT ({' OR '.join(CLEANING_RULES.values())})"
IS_STRICTLY_CLEAN = f"NOT ({' OR '.join(STRICT_RULES.values())})"
IS_USABLE = f"""(
    customer_id IS NOT NULL AND description IS NOT NULL AND invoice_no IS NOT NULL AND quantity IS NOT NULL
    AND {is_finite("unit_price")} AND {is_valid_date("invoice_date")})"""

# A sale to a known customer that is rejected for an invalid date, which could be corrected upstream.
IS_UNDATED_SALE = f"(customer_id IS NOT NULL AND {CLEANING_RULES['unreadable_date']})"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `invoice_date` as a date, and add `is_return` and `amount`."""
    parsed = lines.withColumn(
        "invoice_date", F.expr(parse_readable_date("invoice_date"))
    )
    return parsed.selectExpr(
        "*", f"{IS_RETURN} AS is_return", "quantity * unit_price AS amount"
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Keep and parse product sales and returns for known customers, excluding fees and free items."""
    return parse_lines(lines.filter(IS_CLEAN))


def clean_lines_strict(lines: DataFrame) -> DataFrame:
    """Like `clean_lines`, but also drop purchases with a non-positive quantity."""
    return parse_lines(lines.filter(IS_STRICTLY_CLEAN))


def filter_usable_lines(lines: DataFrame) -> DataFrame:
    """Apply the baseline models' looser filter: complete lines with a description and any price or stock code."""
    return parse_lines(lines.filter(IS_USABLE))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed. Duplicates are identical in every column, so no sort is needed to pick one."""
    return feed.distinct()


def deduplicate_feed_sales(feed: DataFrame) -> DataFrame:
    """Return the `SALE_COLUMNS` of the deduplicated feed, pruning columns first to avoid shuffling long descriptions."""
    return deduplicate_feed(feed.select("line_id", *SALE_COLUMNS)).drop("line_id")


def dropped_row_audit(
    lines: DataFrame, rules: Mapping[str, str] = CLEANING_RULES
) -> DataFrame:
    """Count the lines removed by and remaining after each rule, attributing each line to the first rule it fails."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {step}"
        for step, condition in enumerate(rules.values(), start=1)
    )
    step_metrics = [
        {
            "step": str(step),
            "rule": f"'{rule}'",
            "removed": f"count_if(failed = {step})",
            "remaining": f"count_if(failed IS NULL OR failed > {step})",
            "share_removed": f"try_divide(count_if(failed = {step}), count(*))",
        }
        for step, rule in enumerate(rules, start=1)
    ]
    return lines.selectExpr(f"CASE {when_clauses} END AS failed").selectExpr(
        explode_records(step_metrics)
    )


def sign_anomalies(cleaned_lines: DataFrame) -> DataFrame:
    """Select cleaned lines whose quantity has the wrong sign for their invoice type, and add a `reason`."""
    return cleaned_lines.filter(
        "(is_return AND quantity > 0) OR (NOT is_return AND quantity < 0)"
    ).selectExpr(
        "customer_id",
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        "unit_price",
        "if(is_return, 'positive_return', 'negative_purchase') AS reason",
    )
