"""Tests for URL allow/block rules. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from patronmap.llm import queries, sql
from patronmap.llm.url_filter import apply_url_rules
from tests.llm.corpus import assert_matches_duckdb, counted, documents

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "verdict string, host string, path string"
RULES = [
    ("allow", "org", "/"),
    ("block", "Example.ORG", "/en/1"),
    ("allow", "docs.example.org", "/en/12"),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("allow", "any.test", None),
    ("allow", None, "/"),
    (None, "example.net", "/"),
    *(("allow", f"filler{number}.test", "/") for number in range(600)),
]
CASES = [
    (
        1,
        "https://WWW.Example.org/en/15?next=/x#top",
        "www.example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    (
        2,
        "https://docs.example.org/en/123",
        "docs.example.org",
        "/en/123",
        "docs.example.org/en/12",
        "allow",
    ),
    (3, "https://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
    (3, "https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    (4, "https://example.org?u=http://tie.test/", "example.org", "", None, "block"),
    (5, "ftp://tie.test/a\nb", "tie.test", "/a\nb", "tie.test/", "block"),
    (6, "x://É.any.test#/", "É.any.test", "", "any.test", "allow"),
    (6, "x://É.any.test#/", "É.any.test", "", "any.test", "allow"),
    (7, "https://example.net/", "example.net", "/", None, "block"),
    (
        8,
        "http://" + "a." * 9000 + "org/" + "b" * 99_000,
        "a." * 9000 + "org",
        "/" + "b" * 99_000,
        "org/",
        "allow",
    ),
    (9, "example.org/en/1", "", "", None, "block"),
    (10, "", "", "", None, "block"),
    (None, None, "", "", None, "block"),
]


@pytest.mark.parametrize("hash_bytes, broadcast_bytes", [(4, 2**20), (1, -1)])
def test_verdicts_match_expected_even_with_hash_collisions_and_no_broadcast(
    spark, monkeypatch, hash_bytes, broadcast_bytes
):
    monkeypatch.setattr(
        "patronmap.operators.relational.BROADCAST_BYTES", broadcast_bytes
    )
    pages_df = documents(spark, [case[:2] for case in CASES], PAGE_SCHEMA)
    verdicts_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(RULES, RULE_SCHEMA),
        default="block",
        hash_bytes=hash_bytes,
    )
    assert counted(verdicts_df, "*") == Counter((case[0], *case[2:]) for case in CASES)


def test_empty_tables(spark):
    assert apply_url_rules(
        documents(spark, [], PAGE_SCHEMA), spark.createDataFrame(RULES, RULE_SCHEMA)
    ).isEmpty()
    verdicts_df = apply_url_rules(
        documents(spark, [(1, "http://a.test/b")], PAGE_SCHEMA),
        spark.createDataFrame([], RULE_SCHEMA),
    )
    assert verdicts_df.collect() == [(1, "a.test", "/b", None, "allow")]


def test_unknown_verdict_raises(spark):
    with pytest.raises(PySparkException, match="verdict must be"):
        apply_url_rules(
            documents(spark, [], PAGE_SCHEMA),
            spark.createDataFrame([("deny", "org", "/")], RULE_SCHEMA),
        )


def test_sample_verdicts_match_reference_sql(spark, data_dir):
    assert_matches_duckdb(
        queries.url_verdicts(spark, data_dir), sql.URL_VERDICTS, data_dir
    )
