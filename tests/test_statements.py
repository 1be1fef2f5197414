"""Tests that queries match their reference SQL statements on sample, edge-case and empty input."""

import importlib
import pkgutil
import shutil
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pytest

from patronmap import plans
from patronmap.plans import sql
from tests import compare
from tests.builders import FEED_SCHEMA, LINE_SCHEMA, make_feed_line, line, write_rows

MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(plans.__path__, "patronmap.plans.")
]
QUERIES = {
    name: query
    for module in MODULES
    for name, query in vars(module).items()
    if name in sql.names() and query.__module__ == module.__name__
}

# One query for each distinct piece of logic; the others only select from these.
EDGE_CASE_QUERIES = """
    clean_invoice_lines dropped_row_audit sign_anomalies customer_features rfm_ticket_features minmax_scale order_totals
    purchase_gaps customer_activity return_only_customer_lines top_returners column_profile numeric_profile
    describe_features multi_date_invoices customers_per_invoice invoice_prefix_audit stock_prefix_audit
    country_distribution zero_price_products top_cheap_bulk_lines cluster_score_returns cluster_pair_density
    segment_ranking business_hypotheses membership_review monthly_rescoring incremental_feature_merge
    feature_neighbours leaf_neighbours silhouette_samples silhouette_by_model cluster_wss
""".split()
EMPTY_INPUT_QUERIES = """
    clean_invoice_lines dropped_row_audit minmax_scale removed_customer_audit column_profile numeric_profile
    country_distribution cv_weights business_hypotheses membership_thresholds programme_report publish_segment_table
    monthly_rescoring one_hot_leaves feature_neighbours silhouette_by_model stream_clean_lines stream_rfm_features
""".split()

# Synthetic invoice lines with deliberate data quality issues.
EDGE_CASE_LINES = [
    dict.fromkeys(LINE_SCHEMA.names),
    *(line(**{name: None}) for name in LINE_SCHEMA.names),
    *[line(1, "1")] * 3,
    *(
        line(2, "2", unit_price=price)
        for price in (nan, inf, -inf, 0.0, -0.0, -1.0, 0.004)
    ),
    *(
        line(3, "3", stock_code=code)
        for code in ("", " 100", "100\n", "0100", "１００", "²", "10A", "a1", "é")
    ),
    *(
        line(4, "4", invoice_date=day)
        for day in ("29-Feb-24", "29-feb-23", "07-MAR-23", "1-Jan-70", "7-Mar-23\n", "")
    ),
    *(line(5, invoice_no, quantity=-1) for invoice_no in ("c5", "CX5", "#5", "", "５")),
    line(5, "5", quantity=40_000),
    line(6, "C6", quantity=-2),
    line(6, "C6", quantity=1, description=""),
    *(line(7, "7", unit_price=price) for price in (0.1, 0.2)),
    line(7, "C7", quantity=-1, unit_price=0.3),
    line(8, "8", quantity=20),
    line(8, "C8", quantity=-19, invoice_date="2-May-23"),
    line(8, "9", quantity=900, invoice_date="1-Jul-23"),
    line(9, "1", quantity=0, invoice_date="30-Jun-23"),
    line(9, "C9", quantity=-1),
    *(
        line(-(2**62), "10", country=country)
        for country in ("", "northland", "Ａ", "😀", "é", "é")
    ),
]
EDGE_CASE_FEED = [
    *[make_feed_line(1, "2024-03-31 23:59:59", 1, "1", stock_code="200")] * 2,
    make_feed_line(2, "2024-04-01 00:00:00", 1, "1", stock_code="200"),
    make_feed_line(3, "2024-03-05", 2, "C2", quantity=-50),
    make_feed_line(4, "2024-04-05", 7, "11", invoice_date="5-Apr-24"),
    make_feed_line(5, "2024-04-06", 12, "12"),
]
EDGE_CASE_POINTS = [
    (1, 0, 0),
    (2, 0, 0),
    (3, None, 1),
    (4, nan, 1),
    (5, 2, inf),
    (6, -90, 80),
    (7, 1, 0),
]


def create_data_dir(target_dir: Path, data_dir: str, lines, feed, points) -> str:
    point_schema = pa.schema(
        {
            "customer_id": pa.int64(),
            "embedding_x": pa.float64(),
            "embedding_y": pa.float64(),
        }
    )
    write_rows(target_dir / "invoice_lines.parquet", lines, LINE_SCHEMA)
    write_rows(target_dir / "invoice_feed.parquet", feed, FEED_SCHEMA)
    write_rows(
        target_dir / "customer_points.parquet",
        [dict(zip(point_schema.names, row)) for row in points],
        point_schema,
    )
    for table in ("saved_models.parquet", "saved_trees.parquet"):
        shutil.copyfile(Path(data_dir, table), target_dir / table)
    return str(target_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, data_dir):
    return create_data_dir(
        tmp_path_factory.mktemp("odd"),
        data_dir,
        EDGE_CASE_LINES,
        EDGE_CASE_FEED,
        EDGE_CASE_POINTS,
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, data_dir):
    return create_data_dir(tmp_path_factory.mktemp("empty"), data_dir, [], [], [])


def assert_query_matches_sql(spark, name, input_dir):
    compare.assert_same_rows(
        compare.run_query(QUERIES[name], spark, input_dir),
        compare.run_sql_statement(name, input_dir),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_data(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
