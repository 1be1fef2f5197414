"""Tests for customer features against hand-calculated values, and for their query plans."""

from datetime import date

import pytest

from patronmap import commands
from patronmap.operators import activity, features
from patronmap.operators.cleaning import clean_lines, clean_lines_strict
from patronmap.plans.customers import sample_customers
from patronmap.sources.tables import invoice_lines
from tests.builders import SHOP_EXPORT, to_pandas_by_customer, line, make_lines_df

EXPECTED_FEATURES = {
    "customer_id": [1, 2, 6],
    "gross_revenue": [50, 12, 7.5],
    "recency_days": [20, 10, 22],
    "frequency": [2, 1, 2],
    "avg_ticket": [25, 12, 3.75],
    "customer_lifetime_days": [10, 0, 2],
    "revenue_velocity": [5, 12, 3.75],
    "total_items": [12, 3, 3],
    "items_velocity": [0.3, 0.1, 0.09375],
    "basket_size": [6, 3, 1.5],
    "unique_products": [2, 1, 1],
    "product_loyalty": [6, 3, 3],
    "avg_recency_days": [5, 0, 1],
    "return_value": [5, 0, 0],
    "return_orders": [1, 0, 0],
    "return_rate": [1 / 3, 0, 0],
    "return_value_ratio": [0.1, 0, 0],
    "net_revenue": [45, 12, 7.5],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("shop")
    (export_dir / "shop.csv").write_text(SHOP_EXPORT, encoding="latin1")
    return commands.load_invoice_lines(spark, str(export_dir / "shop.csv"))


def test_features_match_hand_calculated_values(shop):
    assert (
        to_pandas_by_customer(features.customer_features(clean_lines(shop))).to_dict(
            "list"
        )
        == EXPECTED_FEATURES
    )


def test_strict_features_ignore_negative_purchase(shop):
    customer = (
        features.customer_features(clean_lines_strict(shop), today=date(2016, 12, 10))
        .where("customer_id = 6")
        .first()
    )
    assert (customer.gross_revenue, customer.frequency, customer.recency_days) == (
        10,
        1,
        3,
    )


def test_purchase_gaps_when_day_exceeds_lines_per_run(spark):
    first_day_count = 2 * activity.LINES_PER_RUN + 1
    lines = [line()] * first_day_count + [line(invoice_date="9-Mar-23")] * 2
    gaps = (
        activity.purchase_gaps(clean_lines(make_lines_df(spark, lines)))
        .orderBy("line_no")
        .collect()
    )
    assert [row.line_no for row in gaps] == list(range(1, first_day_count + 3))
    assert [row.days_between for row in gaps] == [None] + [0] * (
        first_day_count - 1
    ) + [2, 0]


def test_totals_plan_uses_single_pruned_scan_without_joins_sorts_or_python_udfs(
    spark, data_dir, capsys
):
    features.aggregate_customer_totals(
        features.build_full_ledger(clean_lines(invoice_lines(spark, data_dir)))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1 and "IsNotNull(customer_id)" in plan
    assert not [
        token
        for token in ("description", "Join", "Sort", "Window", "Python", "collect_set")
        if token in plan
    ]


def test_sampling_is_unbiased_and_independent_of_row_order(spark):
    customers_df = spark.range(1000).toDF("customer_id")
    sampled = activity.draw_customers(customers_df, 200).collect()
    assert (
        sampled == activity.draw_customers(customers_df.repartition(7), 200).collect()
    )
    assert sum(row.customer_id for row in sampled) / 200 == pytest.approx(500, abs=60)


def test_sample_customers_returns_complete_feature_rows(result, stated):
    sampled = result(sample_customers)
    population = stated("rfm_return_features")
    expected = population[population.customer_id.isin(sampled.customer_id)]
    assert sorted(sampled.draw_no) == list(range(20))
    assert sampled[population.columns].to_numpy() == pytest.approx(expected.to_numpy())
    assert expected.index.to_numpy().mean() / len(population) == pytest.approx(
        0.5, abs=0.25
    )
