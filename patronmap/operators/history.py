"""Customer feature snapshots and cluster migration over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.rows import aggregate
from patronmap.operators import features
from patronmap.operators.scoring import SegmentModel
from patronmap.workspace import materialise

# Sentinel cluster for a customer who is not yet, or no longer, in the feature table.
ABSENT_CLUSTER = -1


def compute_features_before_and_after(
    lines: DataFrame, after_condition: str
) -> tuple[DataFrame, DataFrame]:
    """Compute customer features excluding and including the typed lines that match `after_condition`, in one scan."""
    ledger = features.build_full_ledger(
        lines.selectExpr("*", f"{after_condition} AS period"), by=["period"]
    )
    is_new = "period = min(period) OVER (PARTITION BY customer_id, invoice_no, product)"
    totals = materialise(
        features.aggregate_customer_totals(ledger, by=["period"], is_new=is_new)
    )
    before, after = (
        features.exclude_heavy_returners(
            features.with_recency(materialise(features.compute_buyer_metrics(snapshot)))
        )
        for snapshot in (
            totals.filter("NOT period"),
            aggregate(totals.groupBy("customer_id"), **features.COMBINED_TOTALS),
        )
    )
    return before, after


def compute_cluster_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Aggregate customer count and revenue for each cluster transition between two labelled DataFrames."""
    before_clusters, after_clusters = (
        df.selectExpr(
            "customer_id",
            f"cluster AS cluster_{suffix}",
            f"gross_revenue AS revenue_{suffix}",
        )
        for suffix, df in (("before", before), ("after", after))
    )
    return (
        before_clusters.join(after_clusters, "customer_id", "full")
        .fillna(
            {
                "cluster_before": ABSENT_CLUSTER,
                "cluster_after": ABSENT_CLUSTER,
                "revenue_before": 0.0,
                "revenue_after": 0.0,
            }
        )
        .groupBy("cluster_before", "cluster_after")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("revenue_before").alias("revenue_before"),
            F.sum("revenue_after").alias("revenue_after"),
        )
    )


def compute_month_end_features(lines: DataFrame) -> DataFrame:
    """Compute customer feature snapshots at the end (`as_of`) of each month with a purchase, with `previous_as_of`.

    The lines are scanned once and aggregated per customer and month, then turned into running totals. Two-digit
    years allow at most 1,200 months, which bounds every window and the calendar sent to each task.
    """
    ledger = features.build_full_ledger(
        lines.selectExpr("*", "last_day(invoice_date) AS month_end"), by=["month_end"]
    )
    is_new = "month_end = min(month_end) OVER (PARTITION BY customer_id, invoice_no, product)"
    monthly_totals = materialise(
        features.aggregate_customer_totals(ledger, by=["month_end"], is_new=is_new)
    )
    months = aggregate(
        monthly_totals.filter("purchase_lines > 0").groupBy("month_end"),
        today="max(last_purchase)",
    )
    calendar = months.selectExpr(
        "month_end AS as_of",
        "today",
        "lag(month_end) OVER (ORDER BY month_end) AS previous_as_of",
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY month_end)"
    running_totals = monthly_totals.selectExpr(
        "customer_id",
        "month_end",
        f"lead(month_end) {customer_window} AS next_change",
        *(
            f"{expr} {customer_window} AS {name}"
            for name, expr in features.COMBINED_TOTALS.items()
        ),
    )
    metrics = features.exclude_heavy_returners(
        features.compute_buyer_metrics(
            running_totals, keep=["month_end", "next_change"]
        )
    )
    is_effective = "month.as_of >= month_end AND (next_change IS NULL OR month.as_of < next_change)"
    snapshots = metrics.withColumn(
        "months", calendar.selectExpr("collect_list(struct(*))").scalar()
    ).selectExpr(
        "* EXCEPT (months, month_end, next_change)",
        f"inline(filter(months, month -> {is_effective}))",
    )
    return features.with_recency(snapshots, today="today")


def assign_month_end_clusters(lines: DataFrame, model: SegmentModel) -> DataFrame:
    """Assign each customer's `cluster` at each month end, with `previous_cluster` if they had one the month before."""
    customer_window = "OVER (PARTITION BY customer_id ORDER BY as_of)"
    previous_cluster = f"if(lag(as_of) {customer_window} = previous_as_of, lag(cluster) {customer_window}, NULL)"
    return model.transform(compute_month_end_features(lines)).selectExpr(
        "*", f"{previous_cluster} AS previous_cluster"
    )
