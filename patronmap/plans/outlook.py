"""Cohort retention, purchase propensity and revenue projection backtesting."""

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators import outlook
from patronmap.operators.cleaning import deduplicate_feed_sales, clean_lines_strict
from patronmap.operators.features import CUSTOMER_FEATURES
from patronmap.operators.history import compute_features_before_and_after
from patronmap.operators.programme import PROJECTION_DAYS
from patronmap.plans.loyalty import segmented_customers
from patronmap.sources.tables import invoice_feed, invoice_lines
from patronmap.workspace import materialise


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare projected and actual revenue per segment for the 30 days after the last historical purchase.

    Actuals come from the feed and exclude returns. Buyers with no prior segment are grouped under 'Unscored'.
    """
    cutoff = _get_last_purchase_date(clean_lines_strict(invoice_lines(spark, data_dir)))
    actual_revenue = outlook.compute_actual_revenue(
        clean_lines_strict(deduplicate_feed_sales(invoice_feed(spark, data_dir))),
        cutoff,
    )
    return outlook.backtest(segmented_customers(spark, data_dir), actual_revenue)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer by cohort month and champion status."""
    return outlook.compute_cohort_retention(
        segmented_customers(spark, data_dir),
        clean_lines_strict(invoice_lines(spark, data_dir)),
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 30-day purchase probability and `bought` label. Low probabilities indicate churn risk.

    The model is fitted on the 'train' batch, a feature snapshot from 30 days before the last historical purchase.
    The 'current' batch is the snapshot as of that purchase, with labels taken from the feed.
    """
    historical_lines = clean_lines_strict(invoice_lines(spark, data_dir))
    feed_lines = clean_lines_strict(
        deduplicate_feed_sales(invoice_feed(spark, data_dir))
    )
    current_cutoff = _get_last_purchase_date(historical_lines)
    train_cutoff = f"date_sub({current_cutoff}, {PROJECTION_DAYS})"
    train_features, current_features = compute_features_before_and_after(
        historical_lines.filter(f"invoice_date <= {current_cutoff}"),
        f"invoice_date > {train_cutoff}",
    )

    def build_labelled_batch(
        name: str, customers: DataFrame, lines: DataFrame, cutoff: str
    ) -> DataFrame:
        joined = customers.join(
            outlook.compute_actual_revenue(lines, cutoff), "customer_id", "left"
        )
        return joined.selectExpr(
            f"'{name}' AS batch",
            *customers.columns,
            "actual_revenue IS NOT NULL AS bought",
        )

    train_batch = materialise(
        build_labelled_batch("train", train_features, historical_lines, train_cutoff)
    )
    model = outlook.fit_propensity(train_batch, CUSTOMER_FEATURES, "bought")
    scored = model.transform(
        train_batch.unionByName(
            build_labelled_batch(
                "current", current_features, feed_lines, current_cutoff
            )
        )
    )
    return scored.select("batch", "customer_id", "probability", "bought")


def _get_last_purchase_date(lines: DataFrame) -> str:
    """Return the latest purchase date as a SQL expression, which evaluates to null if there are no purchases."""
    (epoch_day,) = (
        lines.filter("NOT is_return").selectExpr("unix_date(max(invoice_date))").first()
    )
    return "date(NULL)" if epoch_day is None else f"date_from_unix_date({epoch_day})"
