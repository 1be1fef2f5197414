"""Customer purchase and return activity views, used to validate features against invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.numbers import round_money, random_fraction
from patronmap.functions.rows import aggregate
from patronmap.operators.cleaning import IS_RETURN
from patronmap.operators.features import (
    IS_HEAVY_RETURNER,
    REMOVAL_RULES,
    aggregate_customer_totals,
    build_order_ledger,
)
from patronmap.operators.relational import get_top_rows, join_lookup
from patronmap.workspace import materialise

# Maximum number of gap rows exploded from a single input row.
LINES_PER_RUN = 1000


def order_totals(lines: DataFrame) -> DataFrame:
    """Return totals per customer and invoice, using the earliest line date as the invoice date."""
    return build_order_ledger(lines).selectExpr(
        "customer_id",
        "invoice_no",
        f"{IS_RETURN} AS is_return",
        "first_date AS invoice_date",
        "line_count",
        "units",
        f"{round_money('amount')} AS amount",
    )


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute first and last purchase dates and return totals per customer, including those with no purchases."""
    return aggregate_customer_totals(build_order_ledger(lines)).selectExpr(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "bigint(datediff(last_purchase, first_purchase)) AS customer_lifetime_days",
        f"{round_money('abs(return_amount)')} AS return_value",
        "return_orders",
    )


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Number each customer's purchase lines by date and compute the days since the previous line.

    Only the first line of a day has a gap, so the window runs over daily aggregates. These are then
    exploded in small chunks, which distributes high-volume customers across tasks to avoid skew.
    """
    date_window = "OVER (PARTITION BY customer_id ORDER BY invoice_date)"
    return (
        aggregate(
            lines.filter("NOT is_return").groupBy("customer_id", "invoice_date"),
            lines="count(*)",
        )
        .selectExpr(
            "customer_id",
            "invoice_date",
            f"sum(lines) {date_window} - lines + 1 AS first_no",
            f"sum(lines) {date_window} AS last_no",
            f"datediff(invoice_date, lag(invoice_date) {date_window}) AS gap",
        )
        .selectExpr(
            "*", f"explode(sequence(first_no, last_no, {LINES_PER_RUN})) AS run_start"
        )
        .repartition("customer_id", "run_start")
        .selectExpr(
            "*",
            f"explode(sequence(run_start, least(run_start + {LINES_PER_RUN - 1}, last_no))) AS line_no",
        )
        .selectExpr(
            "customer_id",
            "line_no",
            "invoice_date",
            "if(line_no = first_no, gap, 0L) AS days_between",
        )
    )


def return_only_lines(lines: DataFrame) -> DataFrame:
    """Select the lines of customers who have returns but no purchases."""
    customers = aggregate(
        lines.groupBy("customer_id"), only_returns="bool_and(is_return)"
    )
    return_only_ids = materialise(
        customers.filter("only_returns").select("customer_id")
    )
    return join_lookup(
        lines.filter("is_return"), return_only_ids, ["customer_id"], "left_semi"
    ).selectExpr(*lines.columns)


def removed_customer_audit(buyers: DataFrame) -> DataFrame:
    """Return one row counting the buyers removed by each heavy-returner rule. A buyer may match several rules."""
    counts = buyers.selectExpr(
        "count(*) AS customers_before",
        *(
            f"count_if({condition}) AS removed_{rule}"
            for rule, condition in REMOVAL_RULES.items()
        ),
        f"count_if({IS_HEAVY_RETURNER}) AS removed_total",
    )
    return counts.selectExpr(
        "*",
        "customers_before - removed_total AS customers_after",
        "try_divide(removed_total, customers_before) AS share_removed",
    )


def top_returners(buyers: DataFrame, limit: int = 20) -> DataFrame:
    """Select the buyers with the highest `return_value_ratio`."""
    metrics = buyers.select(
        "customer_id",
        "gross_revenue",
        "return_value",
        "return_orders",
        "return_value_ratio",
    )
    return get_top_rows(metrics, [F.desc("return_value_ratio"), "customer_id"], limit)


def draw_customers(
    customers: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a uniform sample without replacement, numbered by `draw_no`. It depends only on the ids and the seed."""
    random_order = [F.expr(random_fraction("customer_id", seed)), "customer_id"]
    return get_top_rows(customers, random_order, sample_size).withColumnRenamed(
        "position", "draw_no"
    )
