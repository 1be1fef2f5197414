"""Tests for date, numeric and text expressions on edge cases where Spark's default behaviour differs."""

from datetime import datetime
from itertools import product

import pytest

from patronmap.functions import dates, numbers, text
from patronmap.operators.relational import create_literal_table
from patronmap.operators.segments import percentile_rank


def evaluate(spark, expr, values, data_type="string"):
    df = create_literal_table(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [result for _, result in sorted(df.selectExpr("place", expr).collect())]


def test_date_parsing_matches_strptime(spark):
    def parse_with_strptime(date_string):
        try:
            return datetime.strptime(date_string, "%d-%b-%y").date()
        except ValueError:
            return None

    days = ("0", "00", "1", "01", "9", "10", "19", "28", "29", "30", "31", "32")
    months = [name.title() for name in dates.MONTH_NAMES]
    date_strings = [
        f"{day}-{month}-{year:02}"
        for day, month, year in product(days, months, range(100))
    ]
    date_strings += [
        "1-jan-23",
        "2-fEb-23",
        "3-maR-23",
        "4-aPR-23",
        "5-MaY-23",
        "6-JUn-23",
        "7-DEC-23",
    ]
    expr = f"if({dates.is_valid_date('value')}, {dates.parse_readable_date('value')}, NULL)"
    assert evaluate(spark, expr, date_strings) == list(
        map(parse_with_strptime, date_strings)
    )


def test_unsupported_date_formats_are_invalid_and_do_not_raise(spark):
    date_strings = [
        None,
        "",
        "7-Mar-2023",
        " 7-Mar-23",
        "7-Mar-23\n",
        "7-March-23",
        "７-Mar-23",
        "7-ſep-23",
        "2023-03-07",
    ]
    assert evaluate(spark, dates.is_valid_date("value"), date_strings) == [False] * len(
        date_strings
    )
    assert len(
        evaluate(spark, dates.parse_readable_date("value"), date_strings)
    ) == len(date_strings)


@pytest.mark.parametrize(
    "formula, cases",
    [
        (
            text.snake_case,
            {
                "CustomerID": "customer_id",
                "URLPath": "url_path",
                "unit-price": "unit_price",
            },
        ),
        (text.letter_prefix, {"CX12": "CX", "12K": "", "é1": ""}),
        (
            text.is_all_digits,
            {
                "007": True,
                "１２": True,
                "1\n": False,
                "²": False,
                "": False,
                None: False,
            },
        ),
        (
            text.parse_decimal_number,
            {
                "2.5": 2.5,
                "-.5": -0.5,
                "4e-3": 0.004,
                "1,5": None,
                "NaN": None,
                "1d": None,
            },
        ),
        (
            text.parse_whole_number,
            {
                "12.0": 12,
                "-3": -3,
                "9007199254740993.0": 2**53 + 1,
                "1.5": None,
                " 1": None,
                str(2**63): None,
            },
        ),
    ],
)
def test_text_expressions(spark, formula, cases):
    assert evaluate(spark, formula("value"), list(cases)) == list(cases.values())


def test_report_values_round_half_to_even_after_scaling(spark):
    assert evaluate(
        spark, numbers.round_for_report("value"), [0.125, 1.015, 2.675], "double"
    ) == [0.12, 1.01, 2.68]


def test_percentile_rank_averages_ties(spark):
    assert evaluate(spark, percentile_rank("value"), [1, 2, 2, 5, 20], "int") == [
        0.2,
        0.5,
        0.5,
        0.8,
        1.0,
    ]


@pytest.mark.parametrize(
    "values, shape",
    [
        ([1, 2, 2, 5, 20], (2.050348, 4.261765)),
        ([0.1] * 4, (0, 0)),
        ([1, 2], (None, None)),
    ],
)
def test_skew_and_kurtosis_are_corrected_for_bias(spark, values, shape):
    df = create_literal_table(spark, [[value] for value in values], "value double")
    actual = df.selectExpr(
        numbers.sample_skew("value"), numbers.sample_kurtosis("value")
    ).first()
    assert tuple(actual) == pytest.approx(shape)
