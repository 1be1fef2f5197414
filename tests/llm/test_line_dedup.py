"""Tests for fuzzy line deduplication and the underlying union-find."""

import random
import re
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import pytest

from patronmap.llm import queries, shingle_arrays, shingles
from patronmap.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines
from patronmap.llm.shingles import LineMatchSettings
from patronmap.llm.staging import store
from patronmap.llm.union_find import union_edges
from patronmap.operators.relational import create_literal_table
from tests.llm import plain
from tests.llm.corpus import (
    counted,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_table,
)

parametrize_sql_only = pytest.mark.parametrize(
    "sql_only", [False, True], ids=["arrays", "sql"]
)


def test_union_find_merges_long_paths_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 130), 30)
    edges = [
        *pairwise(range(20)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (50, 50),
    ]
    expected = [
        (node, nodes[0])
        for nodes in (range(20), range(100, 130), range(500, 900))
        for node in nodes[1:]
    ]
    assert sorted(
        union_edges(create_literal_table(spark, edges, "a bigint, b bigint")).collect()
    ) == [*expected, (999, 500)]


@parametrize_sql_only
def test_edge_cases_transitive_chains_and_skewed_buckets_match_brute_force(
    spark, monkeypatch, sql_only
):
    monkeypatch.setattr("patronmap.llm.line_dedup.LINES_PER_BLOCK", 8)
    monkeypatch.setattr("patronmap.llm.line_dedup.LINES_PER_FIRST_BLOCK", 2)
    monkeypatch.setattr(
        "patronmap.llm.line_dedup.is_broadcastable", lambda pairs: False
    )
    chain_text = prose(1, 150, "äöüßéñ\U0001f642xyz")
    base_line = prose(2, 16)
    rng = random.Random(0)
    # Each line in the chain matches only its neighbours. The variants share LSH buckets, but only some of them match.
    chain = [chain_text[start : start + 200] for start in range(0, 300, 14)]
    variants = [
        base_line[:pos] + prose(pos, 1) + base_line[pos:]
        for pos in rng.choices(range(len(base_line)), k=120)
    ]
    lines = rng.sample(
        [*chain, *variants, *["Menu"] * 60, *[""] * 9, "menu"],
        len(chain) + len(variants) + 70,
    )
    rows = [
        *make_edge_case_rows(),
        *(
            (20 + offset, "\n".join(lines[offset : offset + 4]))
            for offset in range(0, len(lines), 4)
        ),
    ]
    settings = LineMatchSettings(bands=14, band_size=2, sql_only=sql_only)
    actual = remove_duplicate_lines(documents(spark, rows), settings).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        plain.remove_repeated_lines(rows)
    )
    assert all(row.n_removed == len(row.removed_lines) <= row.n_lines for row in actual)


@parametrize_sql_only
def test_default_bands_find_pairs_just_above_threshold_and_none_below(spark, sql_only):
    lines = [prose(seed, 60)[:240] for seed in range(600)]
    pairs = [
        (line[:200], line[shift : shift + 200])
        for line, shift in zip(lines, [20, 23] * 300)
    ]
    expected_ids = {
        doc_id for doc_id, pair in enumerate(pairs) if plain.similarity(*pair) >= 0.8
    }
    df = documents(
        spark, [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    )
    duplicates = find_duplicate_lines(
        df, LineMatchSettings(sql_only=sql_only)
    ).collect()
    assert all(
        row.doc_id in expected_ids and row[:4] == (row.doc_id, 1, row.doc_id, 0)
        for row in duplicates
    )
    assert len(expected_ids) == 300 and len(duplicates) >= 0.98 * len(expected_ids)


@pytest.mark.parametrize("form", [shingle_arrays, shingles], ids=["arrays", "sql"])
def test_similarities_and_shingle_counts_match_brute_force(spark, form):
    long_text = prose(3, 4000)
    lines = [
        "x",
        "x",
        "short",
        "exactly 10",
        "exactly 10!",
        "ab" * 40,
        "ab" * 6,
        "\U0001f642é" * 9,
        long_text,
        long_text[9:],
    ]
    pairs = list(pairwise(range(len(lines))))
    pair_rows = [(*pair, line_id, lines[line_id]) for pair in pairs for line_id in pair]
    similarities_df = form.similarities(
        create_literal_table(
            spark, pair_rows, "a bigint, b bigint, line bigint, text string"
        ),
        LineMatchSettings(),
    )
    assert sorted(similarities_df.collect()) == [
        (a, b, plain.similarity(lines[a], lines[b])) for a, b in pairs
    ]
    bitmaps_df = form.bitmaps(
        create_literal_table(spark, list(enumerate(lines)), "line bigint, text string"),
        LineMatchSettings(),
    )
    assert [row.shingles for row in sorted(bitmaps_df.collect())] == [
        len(plain.shingles(line, 10)) for line in lines
    ]


def test_query_runs_no_python_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "patronmap.llm.line_dedup.store", store_spy := Mock(wraps=store)
    )
    line = prose(4, 60)
    documents(spark, [(1, line), (2, f"{line}!\nown")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    deduplicated_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, line),
        (2, "own"),
    ]
    for df in (deduplicated_df, *(call.args[0] for call in store_spy.call_args_list)):
        assert not re.search(
            "InArrow|InPandas|EvalPython",
            df._jdf.queryExecution().optimizedPlan().toString(),
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LineMatchSettings(threshold=0)


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(data_dir, "documents")
    ]
    actual = counted(queries.deduplicated_lines(spark, data_dir), "doc_id", "text")
    assert actual == Counter(plain.remove_repeated_lines(rows)) != Counter(rows)
