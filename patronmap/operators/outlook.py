"""Cohort retention, repeat purchase propensity and revenue projection backtesting."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.numbers import double
from patronmap.functions.rows import aggregate
from patronmap.operators.blocks import cached, pack
from patronmap.operators.programme import PROJECTION_DAYS, with_expected_revenue

UNSCORED_SEGMENT = "Unscored"

MAX_NEWTON_STEPS = 50
LOSS_TOLERANCE = 1e-10


def compute_actual_revenue(lines: DataFrame, cutoff: str) -> DataFrame:
    """Compute each customer's `actual_revenue` from purchases dated 1 to 30 days after the SQL date `cutoff`."""
    purchases = lines.filter(
        f"NOT is_return AND datediff(invoice_date, {cutoff}) BETWEEN 1 AND {PROJECTION_DAYS}"
    )
    return aggregate(purchases.groupBy("customer_id"), actual_revenue="sum(amount)")


def backtest(segmented: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare both projections with `compute_actual_revenue` per segment. Unsegmented buyers are projected at 0."""
    projections = {
        "expected_revenue_30d": "mean_abs_error",
        "expected_revenue_30d_adj": "mean_abs_error_adj",
    }
    joined = with_expected_revenue(segmented).join(
        actual.selectExpr("*", "true AS bought"), "customer_id", "full"
    )
    filled = joined.fillna(
        {
            "segment": UNSCORED_SEGMENT,
            "actual_revenue": 0.0,
            **dict.fromkeys(projections, 0.0),
        }
    )
    return aggregate(
        filled.groupBy("segment"),
        customers="count(*)",
        buyers="count(bought)",
        **{name: f"sum({name})" for name in ("actual_revenue", *projections)},
        **{
            error_column: f"avg(abs(actual_revenue - {name}))"
            for name, error_column in projections.items()
        },
    )


def compute_cohort_retention(segmented: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative lifetime value by champion status and month of first purchase.

    Lines are aggregated per customer and month before any join, so high-volume resellers do not cause skew.
    Two-digit years allow at most 1,200 months, which bounds every window here.
    """
    purchases = lines.filter("NOT is_return").selectExpr(
        "*", "trunc(invoice_date, 'month') AS month"
    )
    monthly_revenue = aggregate(
        purchases.groupBy("customer_id", "month"), revenue="sum(amount)"
    )
    joined = monthly_revenue.join(
        segmented.select("customer_id", "is_champion"), "customer_id"
    )
    with_cohort = joined.selectExpr(
        "*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
    )
    cohort_keys = ["is_champion", "cohort_month"]
    cohort_activity = aggregate(
        with_cohort.groupBy(*cohort_keys, "month"),
        customers="count(*)",
        revenue="sum(revenue)",
    )
    cohorts = aggregate(
        cohort_activity.groupBy(*cohort_keys),
        months="map_from_entries(collect_list(struct(month, struct(customers, revenue))))",
        last_month="max(month)",
    )
    return (
        cohorts.selectExpr(
            "*", "int(months_between(max(last_month) OVER (), cohort_month)) AS age"
        )
        .selectExpr("*", "explode(sequence(0, age)) AS month_offset")
        .selectExpr(
            "*",
            "try_element_at(months, add_months(cohort_month, month_offset)) AS month",
        )
        .selectExpr(
            *cohort_keys,
            "month_offset",
            "months[cohort_month].customers AS cohort_size",
            "nvl(month.customers, 0) AS active_customers",
            "nvl(month.customers, 0) / months[cohort_month].customers AS retention",
            "nvl(month.revenue, 0D) AS revenue",
        )
        .withColumn(
            "lifetime_value",
            F.expr(
                "sum(revenue) OVER (PARTITION BY is_champion, cohort_month ORDER BY month_offset) / cohort_size"
            ),
        )
    )


@dataclass(frozen=True)
class PropensityModel:
    """Logistic regression on asinh-transformed features. The transform compresses heavy tails of either sign."""

    features: Sequence[str]
    intercept: float
    weights: Sequence[float]

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add each customer's predicted `probability`."""
        terms = (
            f"{double(weight)} * asinh({name})"
            for name, weight in zip(self.features, self.weights)
        )
        margin = " + ".join([double(self.intercept), *terms])
        return customers.selectExpr(
            "*", f"(1 + tanh(({margin}) / 2)) / 2 AS probability"
        )


def fit_propensity(
    customers: DataFrame,
    features: Sequence[str],
    label_column: str,
    penalty: float = 1.0,
) -> PropensityModel:
    """Fit a logistic regression to the boolean `label_column`, with an L2 `penalty` on the standardised weights.

    Newton's method needs under ten passes over all customers. Summing blocks in a fixed order makes it deterministic.
    """
    with cached(pack(customers, [*features, label_column])) as blocks:
        sums = blocks.total(
            lambda rows: np.append(
                _build_design_matrix(rows).sum(axis=0), rows[:, -1].sum()
            )
        )
        if np.isscalar(sums) or sums[-1] in (0, sums[0]):
            raise ValueError("Training needs customers with both outcomes")
        centre = np.append(0, sums[1:-1] / sums[0])
        scale = np.sqrt(
            blocks.total(
                lambda rows: ((_build_design_matrix(rows) - centre) ** 2).sum(axis=0)
            )
            / sums[0]
        )
        scale[scale < 1e-9] = 1
        ridge = np.diag([0, *[penalty] * len(features)])
        best_weights, step, best_loss = (
            np.zeros(len(ridge)),
            np.zeros(len(ridge)),
            np.inf,
        )
        for _ in range(MAX_NEWTON_STEPS):
            weights = best_weights + step
            terms = blocks.total(
                lambda rows: _compute_loss_terms(
                    (_build_design_matrix(rows) - centre) / scale, rows[:, -1], weights
                )
            )
            loss = terms[0, 0] + weights @ ridge @ weights / 2
            if loss > best_loss:
                step = step / 2
                continue
            gradient = terms[1] + ridge @ weights
            best_weights, best_loss, step = (
                weights,
                loss,
                -np.linalg.solve(terms[2:] + ridge, gradient),
            )
            if -gradient @ step <= LOSS_TOLERANCE * loss:
                break
    unscaled_weights = best_weights / scale
    return PropensityModel(
        features,
        float(unscaled_weights[0] - unscaled_weights @ centre),
        unscaled_weights[1:].tolist(),
    )


def _build_design_matrix(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), np.arcsinh(rows[:, :-1])])


def _compute_loss_terms(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic loss, its gradient and its Hessian, stacked vertically."""
    margins = inputs @ weights
    probs = (1 + np.tanh(margins / 2)) / 2
    loss = np.full(len(weights), (np.logaddexp(0, margins) - labels * margins).sum())
    return np.vstack(
        [loss, (probs - labels) @ inputs, (inputs.T * (probs * (1 - probs))) @ inputs]
    )
