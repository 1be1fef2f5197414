"""Loyalty programme reporting: membership, revenue KPIs and comparisons with non-members.

The input is a table of customer features with `segment` and `is_champion`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.numbers import double, round_half_even
from patronmap.functions.rows import explode_records
from patronmap.operators.quantiles import compute_exact_quantiles
from patronmap.operators.relational import create_literal_table, unpivot_features
from patronmap.workspace import run_concurrently, materialise

# Yes/no labels (Portuguese) for the member list's `is_member` column.
MEMBER_LABELS = ("Sim", "Não")

# Revenue projection horizon, and the days of inactivity over which the projection decays by a factor of e.
PROJECTION_DAYS = 30
RECENCY_DECAY_DAYS = 30

# (rule, feature, comparison operator, champion quantile used as the threshold)
MEMBERSHIP_RULES = (
    ("entry", "gross_revenue", ">", 0.25),
    ("entry", "recency_days", "<", 0.75),
    ("entry", "frequency", ">", 0.5),
    ("removal", "return_rate", ">", 0.75),
    ("removal", "recency_days", ">", 0.85),
    ("removal", "frequency", "<", 0.25),
)
THRESHOLD_DECIMALS = 6

_RULE_QUANTILES = [(feature, quantile) for _, feature, _, quantile in MEMBERSHIP_RULES]
_MEDIAN_BASKET = ("basket_size", 0.5)

COMPARED_FEATURES = (
    "gross_revenue",
    "frequency",
    "avg_ticket",
    "recency_days",
    "unique_products",
    "revenue_velocity",
    "return_rate",
)

# Revenue is concentrated if the customer share is below its threshold and the revenue share is above its threshold.
CONCENTRATED_CUSTOMER_SHARE = 0.2
CONCENTRATED_REVENUE_SHARE = 0.6


def build_member_list(
    customers: DataFrame, labels: tuple[str, str] = MEMBER_LABELS
) -> DataFrame:
    """Return every customer with their segment and programme membership status."""
    is_member = F.when(F.col("is_champion"), labels[0]).otherwise(labels[1])
    return customers.select(
        "customer_id", "segment", "is_champion", is_member.alias("is_member")
    )


def with_expected_revenue(customers: DataFrame) -> DataFrame:
    """Add 30-day revenue projections based on revenue velocity, with and without recency decay.

    For customers with a single purchase day, the daily velocity equals their total revenue and is not capped.
    """
    return customers.selectExpr(
        "*",
        f"revenue_velocity * {PROJECTION_DAYS} AS expected_revenue_30d",
        f"exp(-recency_days / {RECENCY_DECAY_DAYS}) AS recency_weight",
    ).selectExpr(
        "*", "expected_revenue_30d * recency_weight AS expected_revenue_30d_adj"
    )


def key_figures(customers: DataFrame) -> DataFrame:
    """Return one row of champion KPIs, including count, revenue contribution and projected revenue."""
    return _build_kpi_table(
        _aggregate_group_metrics(customers),
        _compute_champion_quantiles(customers, [_MEDIAN_BASKET]),
    )


def membership_thresholds(customers: DataFrame) -> DataFrame:
    """Return the six membership rules, each with its exact quantile among champions as `threshold`."""
    return _thresholds(_compute_champion_quantiles(customers, _RULE_QUANTILES))


def review_membership(current_features: DataFrame, customers: DataFrame) -> DataFrame:
    """Evaluate `current_features` against each membership threshold derived from the champions in `customers`."""
    thresholds = {
        (row.rule, row.feature): row.threshold
        for row in membership_thresholds(customers).collect()
    }

    def build_rule_predicate(rule: str, feature: str, comparison: str) -> str:
        threshold = (
            "double(NULL)"
            if thresholds[rule, feature] is None
            else double(thresholds[rule, feature])
        )
        return f"{round_half_even(feature, THRESHOLD_DECIMALS)} {comparison} {round_half_even(threshold, THRESHOLD_DECIMALS)}"

    champions = customers.filter("is_champion").select("customer_id", "is_champion")
    return current_features.join(champions, "customer_id", "left").selectExpr(
        "customer_id",
        "is_champion IS NOT NULL AS is_champion",
        *(
            f"{build_rule_predicate(rule, feature, op)} AS {rule}_{feature}"
            for rule, feature, op, _ in MEMBERSHIP_RULES
        ),
    )


def champions_vs_others(customers: DataFrame) -> DataFrame:
    """Return each compared feature's mean for champions and non-champions, and the ratio of the two.

    The ratio is inverted for recency, so that a value above 1 still favours the champions.
    """
    return _build_comparison_table(_aggregate_group_metrics(customers))


def evaluate_hypotheses(customers: DataFrame) -> DataFrame:
    """Return two values and a verdict for each of seven hypotheses about champions; all null if a group is empty.

    H1: revenue is concentrated in few customers. H2: champions lead more in frequency than in average ticket.
    They bought more recently (H3), buy more distinct products (H4), do both and buy more often (H5),
    have a higher revenue velocity (H6) and have a lower return rate (H7).
    """
    return _build_verdict_table(_aggregate_group_metrics(customers))


def build_report_tables(customers: DataFrame) -> dict[str, DataFrame]:
    """Build the programme report tables, keyed by name. They share one aggregation and one quantile computation."""
    group_metrics, champion_quantiles = run_concurrently(
        customers.sparkSession,
        lambda: materialise(_aggregate_group_metrics(customers)),
        lambda: materialise(
            _compute_champion_quantiles(customers, [*_RULE_QUANTILES, _MEDIAN_BASKET])
        ),
    )
    return {
        "key_figures": _build_kpi_table(group_metrics, champion_quantiles),
        "members": build_member_list(customers),
        "champions_vs_others": _build_comparison_table(group_metrics),
        "membership_thresholds": _thresholds(champion_quantiles),
        "hypotheses": _build_verdict_table(group_metrics),
    }


def _compute_champion_quantiles(
    customers: DataFrame, pairs: Sequence[tuple[str, float]]
) -> DataFrame:
    """Compute the exact `value` among champions for each requested (`feature`, `quantile`) pair."""
    features, quantiles = (sorted(set(column)) for column in zip(*pairs))
    predicate = " OR ".join(
        f"feature = '{feature}' AND quantile = {double(quantile)}"
        for feature, quantile in pairs
    )
    return compute_exact_quantiles(
        unpivot_features(customers.filter("is_champion"), features),
        ["feature"],
        quantiles,
        only=predicate,
    )


def _aggregate_group_metrics(customers: DataFrame) -> DataFrame:
    """Aggregate champion totals and shares, and both groups' feature means, into one row."""
    return with_expected_revenue(customers).selectExpr(
        "count(*) AS customers",
        "count_if(is_champion) AS champions",
        "sum(gross_revenue) AS total_revenue",
        "sum(gross_revenue) FILTER (WHERE is_champion) AS champion_revenue",
        "sum(expected_revenue_30d) FILTER (WHERE is_champion) AS expected_revenue_30d",
        "sum(expected_revenue_30d_adj) FILTER (WHERE is_champion) AS expected_revenue_30d_adj",
        "count_if(is_champion) > 0 AND count_if(NOT is_champion) > 0 AS has_both_groups",
        "try_divide(count_if(is_champion), count(*)) AS customer_share",
        "try_divide(sum(gross_revenue) FILTER (WHERE is_champion), sum(gross_revenue)) AS revenue_share",
        *(
            f"avg({name}) FILTER (WHERE is_champion) AS champion_{name}"
            for name in COMPARED_FEATURES
        ),
        *(
            f"avg({name}) FILTER (WHERE NOT is_champion) AS others_{name}"
            for name in COMPARED_FEATURES
        ),
    )


def _build_kpi_table(
    group_metrics: DataFrame, champion_quantiles: DataFrame
) -> DataFrame:
    return group_metrics.select(
        "customers",
        "champions",
        F.expr("try_divide(100 * champions, customers) AS perc_customers"),
        "total_revenue",
        "champion_revenue",
        F.expr("try_divide(100 * champion_revenue, total_revenue) AS perc_revenue"),
        F.col("champion_return_rate").alias("avg_return_rate"),
        champion_quantiles.filter("feature = 'basket_size'")
        .select("value")
        .scalar()
        .alias("median_basket_size"),
        "expected_revenue_30d",
        "expected_revenue_30d_adj",
    )


def _thresholds(champion_quantiles: DataFrame) -> DataFrame:
    schema = "rule string, feature string, comparison string, quantile double"
    rules = create_literal_table(
        champion_quantiles.sparkSession, MEMBERSHIP_RULES, schema
    )
    return rules.join(champion_quantiles, ["feature", "quantile"], "left").selectExpr(
        *rules.columns, "value AS threshold"
    )


def _build_comparison_table(group_metrics: DataFrame) -> DataFrame:
    def build_comparison(feature: str) -> dict[str, str]:
        champions = f"champion_{feature}"
        others = f"others_{feature}"
        ratio = f"try_divide({champions}, {others})"
        if feature == "recency_days":
            ratio = f"{others} / if({champions} < 1, 1D, {champions})"
        return {
            "feature": f"'{feature}'",
            "champion_mean": champions,
            "others_mean": others,
            "ratio": ratio,
        }

    return group_metrics.selectExpr(
        explode_records([build_comparison(feature) for feature in COMPARED_FEATURES])
    )


def _build_verdict_table(group_metrics: DataFrame) -> DataFrame:
    def build_hypothesis(
        name: str, a: str, b: str, condition: str, otherwise: str = "Not Confirmed"
    ) -> dict[str, str]:
        verdict = f"if({condition.format(a=a, b=b)}, 'Confirmed', '{otherwise}')"
        exprs = {
            "value_a": f"double({a})",
            "value_b": f"double({b})",
            "verdict": verdict,
        }
        guarded_exprs = {
            column: f"if(has_both_groups, {expr}, NULL)"
            for column, expr in exprs.items()
        }
        return {"hypothesis": f"'{name}'", **guarded_exprs}

    def mean_columns(feature: str) -> tuple[str, str]:
        return f"champion_{feature}", f"others_{feature}"

    def ratio_expr(feature: str) -> str:
        return f"try_divide(champion_{feature}, others_{feature})"

    concentration_condition = f"{{a}} < {CONCENTRATED_CUSTOMER_SHARE} AND {{b}} > {CONCENTRATED_REVENUE_SHARE}"
    num_criteria_met = """int(champion_recency_days < others_recency_days)
             + int(champion_unique_products > others_unique_products)
             + int(champion_frequency > others_frequency)"""
    hypotheses = [
        build_hypothesis(
            "H1",
            "customer_share",
            "revenue_share",
            concentration_condition,
            otherwise="Partially Confirmed",
        ),
        build_hypothesis(
            "H2", ratio_expr("frequency"), ratio_expr("avg_ticket"), "{a} > {b}"
        ),
        build_hypothesis("H3", *mean_columns("recency_days"), "{a} < {b}"),
        build_hypothesis("H4", *mean_columns("unique_products"), "{a} > {b}"),
        build_hypothesis(
            "H5", num_criteria_met, "3", "{a} = {b}", otherwise="Partially"
        ),
        build_hypothesis("H6", *mean_columns("revenue_velocity"), "{a} > {b}"),
        build_hypothesis("H7", *mean_columns("return_rate"), "{a} < {b}"),
    ]
    return group_metrics.selectExpr(explode_records(hypotheses))
