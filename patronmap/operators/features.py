"""Customer feature engineering in three steps: typed invoice lines -> ledger -> totals -> features.

The ledger has one row per customer and invoice, and one per customer and purchased product. Shuffling by
this finer key avoids skew (a reseller with a third of all lines is spread over every task) and turns exact
distinct counts into plain counts. Totals can be merged across batches, so incremental and streaming jobs
reuse the formulas of the batch job.

Recency is the only feature that depends on other customers. *Metrics* tables hold the customer's
`last_day` instead, and `with_recency` converts metrics into features.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from patronmap.functions.numbers import round_money
from patronmap.functions.rows import aggregate, alias_expressions
from patronmap.operators.cleaning import IS_RETURN
from patronmap.workspace import materialise

RFM_FEATURES = ("gross_revenue", "recency_days", "frequency")
RFM_TICKET_FEATURES = (*RFM_FEATURES, "avg_ticket")
RFM_RETURN_FEATURES = (
    *RFM_TICKET_FEATURES,
    "return_value",
    "return_orders",
    "return_rate",
    "return_value_ratio",
)
CUSTOMER_FEATURES = (
    *RFM_TICKET_FEATURES,
    "customer_lifetime_days",
    "revenue_velocity",
    "total_items",
    "items_velocity",
    "basket_size",
    "unique_products",
    "product_loyalty",
    "avg_recency_days",
    "return_value",
    "return_orders",
    "return_rate",
    "return_value_ratio",
    "net_revenue",
)

# Input features of the deployed model and the revenue forest.
BEHAVIOUR_FEATURES = (
    "revenue_velocity",
    "total_items",
    "items_velocity",
    "return_orders",
    "product_loyalty",
)

# Days added to the customer lifetime so that one large first order does not inflate `items_velocity`.
ITEMS_SMOOTHING_DAYS = 30

# A heavy returner returns all, or nearly all, of what they buy.
REMOVAL_RULES = {"net": "net_revenue <= 0", "ratio": "return_value_ratio >= 0.95"}
IS_HEAVY_RETURNER = f"({' OR '.join(REMOVAL_RULES.values())})"

_LEDGER_MEASURES = {
    "first_date": "min(invoice_date)",
    "last_date": "max(invoice_date)",
    "line_count": "count(*)",
    "units": "sum(quantity)",
    "amount": "sum(amount)",
}

# Column name -> (aggregate expression over ledger rows, aggregate function that merges it across batches).
_TOTALS = {
    "purchase_amount": ("sum(if(is_purchase, amount, 0D))", "sum"),
    "purchase_lines": ("sum(if(is_purchase, line_count, 0))", "sum"),
    "purchase_orders": ("count_if(is_purchase AND is_new)", "sum"),
    "total_items": ("sum(if(is_purchase, units, 0))", "sum"),
    "unique_products": ("count_if(product IS NOT NULL AND is_new)", "sum"),
    "first_purchase": ("min(if(is_purchase, first_date, NULL))", "min"),
    "last_purchase": ("max(if(is_purchase, last_date, NULL))", "max"),
    "return_amount": ("sum(if(is_return, amount, 0D))", "sum"),
    "return_lines": ("sum(if(is_return, line_count, 0))", "sum"),
    "return_orders": ("count_if(is_return AND is_new)", "sum"),
    "last_date": ("max(last_date)", "max"),
}
COMBINED_TOTALS = {
    name: f"{merge_func}({name})" for name, (_, merge_func) in _TOTALS.items()
}


def build_order_ledger(lines: DataFrame) -> DataFrame:
    """Build an invoice-only ledger for features that do not count products."""
    orders = aggregate(lines.groupBy("customer_id", "invoice_no"), **_LEDGER_MEASURES)
    return orders.selectExpr("*", "string(NULL) AS product")


def build_full_ledger(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a ledger of invoices (`product` is null) and purchased products (`invoice_no` is null) in one scan."""
    keys = ["customer_id", *by]
    keyed = lines.selectExpr("*", "if(is_return, NULL, stock_code) AS product")
    grouped = keyed.groupingSets(
        [[*keys, "invoice_no"], [*keys, "product"]], *keys, "invoice_no", "product"
    )
    return aggregate(grouped, **_LEDGER_MEASURES).filter(
        "invoice_no IS NOT NULL OR product IS NOT NULL"
    )


def aggregate_customer_totals(
    ledger: DataFrame, by: Sequence[str] = (), is_new: str = "true"
) -> DataFrame:
    """Aggregate a ledger per customer. Rows that fail `is_new` add to sums but not to order or product counts."""
    flags = {
        "is_return": IS_RETURN,
        "is_purchase": f"NOT {IS_RETURN}",
        "is_new": is_new,
    }
    flagged = ledger.selectExpr("*", *alias_expressions(flags))
    return aggregate(
        flagged.groupBy("customer_id", *by),
        **{name: expr for name, (expr, _) in _TOTALS.items()},
    )


def compute_buyer_metrics(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute the 17 metrics for each customer with a purchase, including heavy returners."""
    formulas = {
        "revenue_velocity": "gross_revenue / greatest(customer_lifetime_days, 1)",
        "items_velocity": f"total_items / (customer_lifetime_days + {ITEMS_SMOOTHING_DAYS})",
        "basket_size": "total_items / frequency",
        "product_loyalty": "total_items / unique_products",
        # Gaps between consecutive lines add up to the lifetime, so their mean needs no sort.
        "avg_recency_days": "customer_lifetime_days / greatest(purchase_lines - 1, 1)",
        "return_rate": "return_orders / (return_orders + frequency)",
        "return_value_ratio": "if(gross_revenue > 0, least(return_value / gross_revenue, 1D), 0D)",
        "net_revenue": "gross_revenue - return_value",
    }
    return (
        _derive_buyer_columns(totals)
        .selectExpr("*", *alias_expressions(formulas))
        .selectExpr(*_get_metric_columns(CUSTOMER_FEATURES), *keep)
    )


def compute_baseline_metrics(totals: DataFrame) -> DataFrame:
    """Compute revenue, last activity date, frequency and mean line amount per customer, counting returns like sales."""
    revenue = round_money("purchase_amount + return_amount")
    return totals.selectExpr(
        "customer_id",
        f"{revenue} AS gross_revenue",
        "last_date AS last_day",
        "purchase_orders + return_orders AS frequency",
        f"{revenue} / (purchase_lines + return_lines) AS avg_ticket",
    )


def get_max_date_literal(df: DataFrame, column: str = "last_day") -> str:
    """Return the latest date in a column of a materialised DataFrame as a SQL literal."""
    (epoch_day,) = df.selectExpr(f"unix_date(max({column}))").first()
    return f"date_from_unix_date({epoch_day or 0})"


def with_recency(metrics: DataFrame, today: str | None = None) -> DataFrame:
    """Replace `last_day` with `recency_days`, measured up to `today` (default: the latest `last_day` overall)."""
    recency = f"bigint(datediff({today or get_max_date_literal(metrics)}, last_day)) AS recency_days"
    return metrics.selectExpr(
        *(recency if name == "last_day" else name for name in metrics.columns)
    )


def compute_buyer_features(lines: DataFrame, today: date | None = None) -> DataFrame:
    """Compute the 17 features for every buyer. Recency is relative to `today` (default: the latest purchase overall)."""
    metrics = materialise(
        compute_buyer_metrics(aggregate_customer_totals(build_full_ledger(lines)))
    )
    return with_recency(metrics, f"DATE '{today}'" if today else None)


def exclude_heavy_returners(buyers: DataFrame) -> DataFrame:
    """Filter out buyers who match either removal rule."""
    return buyers.filter(f"NOT {IS_HEAVY_RETURNER}")


def customer_features(lines: DataFrame, today: date | None = None) -> DataFrame:
    """Compute the 17 features for every buyer, excluding heavy returners."""
    return exclude_heavy_returners(compute_buyer_features(lines, today))


def rfm_ticket_features(lines: DataFrame) -> DataFrame:
    """Compute the baseline RFM features plus `avg_ticket`, the mean line amount."""
    return with_recency(
        materialise(
            compute_baseline_metrics(
                aggregate_customer_totals(build_order_ledger(lines))
            )
        )
    )


def rfm_features(lines: DataFrame) -> DataFrame:
    """Compute the baseline RFM features. Returns are included, so revenue may be negative."""
    return rfm_ticket_features(lines).drop("avg_ticket")


def rfm_return_features(lines: DataFrame) -> DataFrame:
    """Compute eight features that treat purchases and returns separately. Neither return ratio is capped."""
    buyers = _derive_buyer_columns(
        aggregate_customer_totals(build_order_ledger(lines))
    ).selectExpr(
        "*",
        "return_orders / frequency AS return_rate",
        "if(gross_revenue = 0 OR return_value = 0, 0D, return_value / gross_revenue) AS return_value_ratio",
    )
    return with_recency(
        materialise(buyers.selectExpr(*_get_metric_columns(RFM_RETURN_FEATURES)))
    )


def _derive_buyer_columns(totals: DataFrame) -> DataFrame:
    formulas = {
        "gross_revenue": round_money("purchase_amount"),
        "last_day": "last_purchase",
        "frequency": "purchase_orders",
        "avg_ticket": f"{round_money('purchase_amount')} / purchase_orders",
        "customer_lifetime_days": "bigint(datediff(last_purchase, first_purchase))",
        "return_value": round_money("abs(return_amount)"),
    }
    return totals.filter("purchase_orders > 0").selectExpr(
        "*", *alias_expressions(formulas)
    )


def _get_metric_columns(features: Sequence[str]) -> list[str]:
    return [
        "customer_id",
        *("last_day" if name == "recency_days" else name for name in features),
    ]
