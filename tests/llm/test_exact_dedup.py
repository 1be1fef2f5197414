"""Tests for exact deduplication."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronmap.llm import queries, sql
from patronmap.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import (
    assert_matches_duckdb,
    counted,
    documents,
    make_edge_case_rows,
)

ROWS = [
    *make_edge_case_rows(),
    *((100 + i, "a third of all rows") for i in range(500)),
    (99, "A third of all rows"),
]


def expected_dedup_results(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id


def colliding(text):
    return F.length(text) % 2


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_by_full_text_despite_hash_collisions(spark, digest):
    groups_df = find_exact_duplicates(documents(spark, ROWS), digest=digest)
    assert counted(groups_df, "doc_id", "keep_id", "group_size", "kept") == Counter(
        expected_dedup_results(ROWS)
    )


def test_keeps_one_row_per_text_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("patronmap.operators.relational.BROADCAST_BYTES", -1)
    df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = {
        (*row, "extra")
        for row, dedup_result in zip(ROWS, expected_dedup_results(ROWS))
        if dedup_result[3]
    }
    assert counted(deduplicated_df, "doc_id", "text", "digest") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_groups_match_reference_sql(spark, data_dir):
    assert_matches_duckdb(
        queries.exact_duplicate_groups(spark, data_dir),
        sql.EXACT_DUPLICATE_GROUPS,
        data_dir,
    )
