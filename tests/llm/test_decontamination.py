"""Tests for detecting and removing benchmark contamination. The benchmark items are synthetic."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronmap.llm import queries, sql
from patronmap.llm.automaton import SuffixAutomaton, WindowMatcher
from patronmap.llm.decontamination import (
    ContaminationSettings,
    find_contamination,
    remove_contamination,
)
from tests.llm import plain
from tests.llm.corpus import (
    assert_matches_duckdb,
    counted,
    documents,
    make_edge_case_rows,
    prose,
)

WORD_LISTS = st.lists(st.integers(0, 2), max_size=12)
ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the four rivers runs past the old mill at Überlingen today?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"So: {QUESTION}"),
    (3, "Blue whale"),
    (None, "12"),
    (4, None),
    (5, "?!"),
]


@settings(max_examples=300, deadline=None)
@given(st.lists(WORD_LISTS, max_size=5), st.lists(st.integers(0, 3), max_size=30))
def test_suffix_automaton_finds_longest_matches(items, words):
    ngrams = {
        tuple(item[start:stop])
        for item in items
        for stop in range(len(item) + 1)
        for start in range(stop)
    }
    expected = [
        max(
            (
                stop - start
                for start in range(stop)
                if tuple(words[start:stop]) in ngrams
            ),
            default=0,
        )
        for stop in range(1, len(words) + 1)
    ]
    assert [
        length for _, length in SuffixAutomaton(items).longest_matches(words)
    ] == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(WORD_LISTS, max_size=5),
    WORD_LISTS,
    WORD_LISTS,
    st.integers(1, 6),
    st.sampled_from([0.5, 1.0]),
)
def test_window_matcher_matches_brute_force(items, prefix, suffix, window, coverage):
    widths = [min(window, math.ceil(coverage * len(item))) for item in items]
    assert WindowMatcher(items, window, coverage).find(prefix + suffix)[
        :2
    ] == plain.find_ngram_matches(prefix + suffix, items, widths)


@pytest.mark.parametrize("automaton_bytes", [2**20, 150])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rows = [
        *make_edge_case_rows(),
        (20, f"{prose(1, 40_000)} {QUESTION} BLUE--whale"),
        (21, "a blue"),
        (22, "whale b"),
    ]
    rows.append((23, " ".join(QUESTION.split()[:9])))
    items = [plain.tokenize_for_decontamination(text) for _, text in BENCHMARK_ITEMS]
    expected = Counter()
    for doc_id, text in rows:
        positions, item_indices = plain.find_ngram_matches(
            plain.tokenize_for_decontamination(text),
            items,
            [min(len(item), 10) for item in items],
        )
        item_ids = sorted(
            {str(BENCHMARK_ITEMS[index][0] or "") for index in item_indices}
        )
        expected[
            doc_id,
            len(plain.tokenize_for_decontamination(text)),
            tuple(positions),
            tuple(item_ids),
        ] += 1
    match_settings = ContaminationSettings(automaton_bytes=automaton_bytes)
    actual = find_contamination(
        documents(spark, rows),
        documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        match_settings,
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
            for row in actual
        )
        == expected
    )
    assert {row.doc_id: row.longest_match for row in actual if row.longest_match} == {
        20: 13,
        -8: 1,
    }


def test_removes_contaminated_spans_and_drops_unrecoverable_documents(spark):
    prefix = f"É {prose(1, 20)} "
    suffix = prose(2, 20)
    clean_rows = [row for row in make_edge_case_rows() if row[0] != -8]
    contaminated_rows = [
        (5, f"{prefix}{QUESTION} {suffix} blue whale"),
        (31, QUESTION),
        (32, f"{prefix}blue blue whale whale"),
    ]
    df = documents(
        spark,
        [(*row, -1) for row in clean_rows + contaminated_rows],
        "doc_id bigint, text string, n_chars bigint",
    )
    cleaned_df = remove_contamination(
        df, documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA), length_column="n_chars"
    )
    cleaned_text = f"{prefix}\n? {suffix} \n"
    expected = [
        *((*row, -1, "extra") for row in clean_rows),
        (5, cleaned_text, len(cleaned_text), "extra"),
    ]
    assert cleaned_df.dtypes == df.dtypes and counted(
        cleaned_df, "doc_id", "text", "n_chars", "hit_words"
    ) == Counter(expected)


def test_empty_tables(spark):
    assert remove_contamination(
        documents(spark, []), documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).isEmpty()
    row = find_contamination(
        documents(spark, [(1, "two words")]), documents(spark, [], ITEM_SCHEMA)
    ).first()
    assert (row.n_words, row.hit_words, row.item_ids) == (2, [], [])


def test_sample_overlap_matches_reference_sql(spark, data_dir):
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_duckdb(overlap_df, sql.BENCHMARK_OVERLAP, data_dir)
    assert not overlap_df.filter("contaminated").isEmpty()
