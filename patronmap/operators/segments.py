"""Cluster profiling, scoring and segment naming.

The input is any customer table with a `cluster` column. The unpartitioned windows here are safe
because they run after aggregation, on one row per cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from patronmap.functions.numbers import round_score, double, round_for_report
from patronmap.functions.rows import aggregate, explode_records, alias_expressions
from patronmap.operators.quantiles import compute_exact_quantiles
from patronmap.operators.relational import join_lookup
from patronmap.operators.scaling import fit_min_max_scaler
from patronmap.workspace import materialise


@dataclass(frozen=True)
class ScoreTerm:
    """One weighted metric of a cluster score."""

    weight: float
    lower_is_better: bool = False


# The weights of the two fixed scores. The negative weight on size favours small, exclusive clusters.
RFM_SCORE = {
    "avg_gross_revenue": ScoreTerm(0.5),
    "avg_frequency": ScoreTerm(0.25),
    "avg_recency_days": ScoreTerm(0.25, lower_is_better=True),
    "customer_count": ScoreTerm(-0.2),
}
RETURNS_SCORE = {
    "avg_gross_revenue": ScoreTerm(0.45),
    "avg_frequency": ScoreTerm(0.25),
    "avg_recency_days": ScoreTerm(0.2, lower_is_better=True),
    "avg_return_rate": ScoreTerm(0.1, lower_is_better=True),
    "customer_count": ScoreTerm(-0.2),
}

# Metrics for the score with data-derived weights. Higher is better for all except recency.
VALUE_METRICS = (
    "avg_ticket",
    "avg_frequency",
    "avg_recency_days",
    "avg_unique_products",
)

# Names in rank order, best first. Clusters ranked beyond the end of SEGMENT_NAMES use its last name.
CANDIDATE_NAMES = ("top", "strong", "possible")
SEGMENT_NAMES = (
    "Champions",
    "High Value Customers",
    "Potential Loyalists",
    "At Risk",
    "Lost",
)

# Minimum scores for the high and middle tiers.
HIGH_TIER_SCORE = 0.8
MIDDLE_TIER_SCORE = 0.5


def build_rounded_profile(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each cluster's size, revenue, feature means (`avg_*`) and revenue share, rounded to two decimals."""
    means = {
        f"avg_{name.removeprefix('avg_')}": round_for_report(f"avg({name})")
        for name in features
    }
    profile = aggregate(
        customers.groupBy("cluster"),
        customer_count="count(*)",
        revenue="sum(gross_revenue)",
        **means,
    )
    return profile.selectExpr(
        "cluster",
        "customer_count",
        f"{round_for_report('revenue')} AS total_gross_revenue",
        *means,
        f"{round_for_report(_percentage_expr('revenue'))} AS perc_revenue",
    )


def rank_by_revenue(profile: DataFrame) -> DataFrame:
    """Add each cluster's `position` by descending total revenue."""
    return _with_position(profile, "total_gross_revenue")


def score_clusters(profile: DataFrame, terms: Mapping[str, ScoreTerm]) -> DataFrame:
    """Add a weighted `score` of min-max normalised metrics, its `position` and the `candidate` label.

    A metric that is constant across clusters carries no information and contributes 0.
    """

    def weighted_term_expr(metric: str, term: ScoreTerm) -> str:
        normalised = f"try_divide({metric} - min({metric}) OVER (), max({metric}) OVER () - min({metric}) OVER ())"
        metric_score = f"(1 - {normalised})" if term.lower_is_better else normalised
        return f"nvl({double(term.weight)} * {metric_score}, 0D)"

    scored = profile.selectExpr(
        "*",
        f"{' + '.join(weighted_term_expr(*item) for item in terms.items())} AS score",
    )
    candidate = _name_at_index_expr(CANDIDATE_NAMES, "position")
    return _with_position(scored, round_score("score")).selectExpr(
        "*", f"{candidate} AS candidate"
    )


def build_value_profile(customers: DataFrame) -> DataFrame:
    """Compute each cluster's size, revenue, median ticket, feature means and customer and revenue shares, unrounded."""
    medians = compute_exact_quantiles(
        customers.selectExpr("cluster", "avg_ticket AS value"), ["cluster"], [0.5]
    )
    means = {
        "avg_recency_days": "avg(recency_days)",
        "avg_frequency": "avg(frequency)",
        "avg_unique_products": "avg(unique_products)",
        "return_rate": "avg(return_rate)",
        "revenue_velocity": "avg(revenue_velocity)",
    }
    totals = aggregate(
        customers.groupBy("cluster"),
        customer_count="count(*)",
        revenue="sum(gross_revenue)",
        **means,
    )
    return totals.join(medians, "cluster").selectExpr(
        "cluster",
        "customer_count",
        "revenue AS total_gross_revenue",
        "value AS avg_ticket",
        *means,
        f"{_percentage_expr('customer_count')} AS perc_customers",
        "revenue / customer_count AS revenue_per_customer",
        f"{_percentage_expr('revenue')} AS perc_revenue",
    )


def compute_metric_weights(profile: DataFrame) -> DataFrame:
    """Compute each value metric's coefficient of variation (CV) across clusters, and its weight as CV / sum of CVs."""
    rows = [
        {"metric": f"'{metric}'", "cv": f"cv_{metric}", "weight": _weight_expr(metric)}
        for metric in VALUE_METRICS
    ]
    return profile.selectExpr(*_variation_coefficient_exprs()).selectExpr(
        explode_records(rows)
    )


def rank_segments(profile: DataFrame) -> DataFrame:
    """Add each value metric's percentile rank (`rank_*`), the weighted `score`, its `position` and the `segment`.

    Metrics that vary more between clusters get higher weights; see `compute_metric_weights`.
    """
    ranks = {f"rank_{metric}": percentile_rank(metric) for metric in VALUE_METRICS}
    ranks["rank_avg_recency_days"] = f"1 - {percentile_rank('avg_recency_days')}"
    score = " + ".join(
        f"rank_{metric} * nvl({_weight_expr(metric)}, 0D)" for metric in VALUE_METRICS
    )
    ranked = profile.selectExpr(
        "*", *_variation_coefficient_exprs("OVER ()"), *alias_expressions(ranks)
    )
    scored = ranked.selectExpr(*profile.columns, *ranks, f"{score} AS score")
    segment = _name_at_index_expr(
        SEGMENT_NAMES, f"least(position, {len(SEGMENT_NAMES) - 1})"
    )
    return _with_position(scored, round_score("score")).selectExpr(
        "*", f"{segment} AS segment"
    )


def percentile_rank(metric: str) -> str:
    """Return a SQL expression for the 1-based ascending rank, averaged over ties, divided by the row count."""
    min_rank = f"rank() OVER (ORDER BY {metric})"
    max_rank = f"count(*) OVER (ORDER BY {metric})"
    return f"(({min_rank} + {max_rank}) / 2 / count(*) OVER ())"


def with_segments(customers: DataFrame, ranking: DataFrame) -> DataFrame:
    """Add the `score` and `segment` of each customer's cluster, and flag the top-ranked cluster with `is_champion`."""
    segment_lookup = materialise(
        ranking.selectExpr("cluster", "score", "segment", "position = 0 AS is_champion")
    )
    return join_lookup(customers, segment_lookup, ["cluster"]).selectExpr(
        *customers.columns, *segment_lookup.columns[1:]
    )


def build_segment_overview(ranking: DataFrame) -> DataFrame:
    """Return the ranked segments with a display name, a tier and the grand totals."""
    score = round_score("score")
    return ranking.selectExpr(
        "cluster",
        "if(cluster = -1, 'Outliers', string(cluster)) AS cluster_name",
        "segment",
        f"""CASE WHEN {score} >= {HIGH_TIER_SCORE} THEN 'high' WHEN {score} >= {MIDDLE_TIER_SCORE} THEN 'middle'
            ELSE 'low' END AS tier""",
        "score",
        "customer_count",
        "perc_customers",
        "total_gross_revenue",
        "perc_revenue",
        "avg_ticket",
        "avg_recency_days",
        "avg_frequency",
        "avg_unique_products",
        "sum(customer_count) OVER () AS all_customers",
        "sum(total_gross_revenue) OVER () AS all_revenue",
    )


def pair_density(
    customers: DataFrame, features: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram of customers per cluster and feature pair, so pair plots scale to any data size."""
    scaler = fit_min_max_scaler(customers, features)
    bin_exprs = {
        name: f"int(least(floor({bins} * ({name} - {double(min_value)}) / {double(value_range)}), {bins - 1}))"
        for name, min_value, value_range in zip(features, scaler.shifts, scaler.scales)
    }
    pairs = [
        {
            "feature_x": f"'{x}'",
            "feature_y": f"'{y}'",
            "cluster": "cluster",
            "bin_x": x,
            "bin_y": y,
        }
        for x, y in combinations(features, 2)
    ]
    cells = customers.selectExpr("cluster", *alias_expressions(bin_exprs)).selectExpr(
        explode_records(pairs)
    )
    return aggregate(cells.groupBy(*cells.columns), customer_count="count(*)")


def _percentage_expr(column: str) -> str:
    return f"try_divide(100 * {column}, sum({column}) OVER ())"


def _with_position(profile: DataFrame, sort_expr: str) -> DataFrame:
    return profile.selectExpr(
        "*", f"row_number() OVER (ORDER BY {sort_expr} DESC, cluster) - 1 AS position"
    )


def _name_at_index_expr(names: Sequence[str], index: str) -> str:
    return f"get(array({', '.join(map(repr, names))}), {index})"


def _variation_coefficient_exprs(window: str = "") -> list[str]:
    return [
        f"try_divide(stddev_samp({name}) {window}, avg({name}) {window}) AS cv_{name}"
        for name in VALUE_METRICS
    ]


def _weight_expr(metric: str) -> str:
    return f"try_divide(cv_{metric}, {' + '.join(f'nvl(cv_{name}, 0D)' for name in VALUE_METRICS)})"
