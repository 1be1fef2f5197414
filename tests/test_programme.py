"""Tests for the loyalty programme's ranking, thresholds, hypotheses and report, using synthetic data with hand-calculated results."""

import math

import pytest

from patronmap.operators import programme, segments
from patronmap.operators.relational import create_literal_table
from patronmap.plans import loyalty
from tests import compare

FEATURES = "gross_revenue recency_days frequency avg_ticket unique_products revenue_velocity return_rate basket_size"
CUSTOMER_ROWS = [
    (7, 600, 0, 6, 100, 30, 2, 0.0, 10),
    (7, 1400, 30, 10, 140, 10, 4, 0.2, 20),
    *[(1, 100, 45, 2, 50, 25, 1, 0.0, 5)] * 4,
    *[(2, 10, 120, 1, 10, 25, 10, 0.0, 1)] * 6,
]


@pytest.fixture(scope="module")
def segmented(spark):
    schema = ", ".join(
        [
            "customer_id bigint, cluster int",
            *(f"{name} double" for name in FEATURES.split()),
        ]
    )
    customers_df = create_literal_table(
        spark,
        [(customer_id, *row) for customer_id, row in enumerate(CUSTOMER_ROWS)],
        schema,
    )
    return segments.with_segments(
        customers_df, segments.rank_segments(segments.build_value_profile(customers_df))
    )


@pytest.fixture(scope="module")
def report(segmented):
    return {
        name: df.collect()
        for name, df in programme.build_report_tables(segmented).items()
    }


def test_segment_ranking(segmented):
    # Across clusters, the coefficients of variation of ticket, frequency, recency and unique products are 0.928, 1.033, 0.901 and 0.124.
    ranked = (
        segmented.select("score", "cluster", "segment", "is_champion")
        .distinct()
        .orderBy("cluster")
        .collect()
    )
    assert [row.score for row in ranked] == pytest.approx(
        [0.57294, 0.25342, 0.87174], abs=2e-5
    )
    assert [row[1:] for row in ranked] == [
        (1, "High Value Customers", False),
        (2, "Potential Loyalists", False),
        (7, "Champions", True),
    ]


def test_membership_thresholds(report):
    assert {
        (row.rule, row.feature): row.threshold
        for row in report["membership_thresholds"]
    } == pytest.approx(
        {
            ("entry", "gross_revenue"): 800,
            ("entry", "recency_days"): 22.5,
            ("entry", "frequency"): 8,
            ("removal", "return_rate"): 0.15,
            ("removal", "recency_days"): 25.5,
            ("removal", "frequency"): 7,
        }
    )


def test_hypothesis_results(report):
    expected = [
        ("H1", 2 / 12, 2000 / 2460, "Confirmed"),
        ("H2", 8 / 1.4, 120 / 26, "Confirmed"),
        ("H3", 15, 90, "Confirmed"),
        ("H4", 20, 25, "Not Confirmed"),
        ("H5", 2, 3, "Partially"),
        ("H6", 3, 6.4, "Not Confirmed"),
        ("H7", 0.1, 0, "Not Confirmed"),
    ]
    assert sorted(map(tuple, report["hypotheses"])) == [
        pytest.approx(row) for row in expected
    ]


def test_key_figures_and_members(segmented, report):
    expected = pytest.approx(
        (12, 2, 100 / 6, 2460, 2000, 100 * 2000 / 2460, 0.1, 15, 180, 60 + 120 / math.e)
    )
    assert (
        tuple(report["key_figures"][0]) == expected
        and tuple(programme.key_figures(segmented).first()) == expected
    )
    assert sorted(
        row.customer_id for row in report["members"] if row.is_member == "Sim"
    ) == [0, 1]


def test_report_writes_all_tables_on_sample_data(spark, data_dir, tmp_path):
    loyalty.programme_report(spark, data_dir, str(tmp_path))
    statement_by_table = dict(
        members="programme_members",
        hypotheses="business_hypotheses",
        key_figures="programme_report",
    )
    for table in (*statement_by_table, "champions_vs_others", "membership_thresholds"):
        actual = spark.read.parquet(f"{tmp_path}/programme_report/{table}").toArrow()
        compare.assert_same_rows(
            actual,
            compare.run_sql_statement(statement_by_table.get(table, table), data_dir),
        )
