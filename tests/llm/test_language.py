"""Tests for language identification, using synthetic languages with disjoint alphabets."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from patronmap.llm import queries
from patronmap.llm.language import (
    LanguageSettings,
    count_ngrams,
    drop_rejected,
    fit_language_model,
    with_language,
)
from tests.llm.corpus import (
    counted,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_table,
)

SCHEMA = "text string, lang string"
SETTINGS = LanguageSettings(centroids_per_language=2, sample_per_language=90)

# The language "two" is written in two alphabets, so it needs more than one centroid.
ALPHABETS = [("one", "abcde"), ("two", "klmno"), ("two", "абвгд")]
EXAMPLES = [
    (prose(seed, 10 + seed, alphabet), lang)
    for lang, alphabet in ALPHABETS
    for seed in range(80)
]
EXAMPLES += [EXAMPLES[0]] * 200 + [(None, "one"), ("123", "digits"), ("no label", None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, EXAMPLES, SCHEMA), SETTINGS)


def test_counts_ngrams_of_padded_words():
    expected_counts = Counter()
    for word in (" été ", " été ", " a ", " ta "):
        for i in range(1, len(word) - 1):
            expected_counts.update([word[i], word[i - 1 : i + 1], word[i - 1 : i + 2]])
    vectors = count_ngrams(pa.array(["", "Été, ÉTÉ a1ta", "42"]))
    assert sorted(vectors.values) == sorted(
        expected_counts.values()
    ) and vectors.letters.tolist() == [0, 9, 0]


def test_classifies_each_alphabet_and_rejects_unknown_languages(model):
    texts = [
        prose(999, n_words, alphabet)
        for _, alphabet in ALPHABETS
        for n_words in (80, 2)
    ]
    predictions = model.predict(pa.array([*texts, prose(999, 80, "auvwxyz")]))
    assert [language.name for language in model.languages] == ["one", "two"]
    assert predictions["lang_pred"].tolist() == [
        "one",
        "one",
        "two",
        "two",
        "two",
        "two",
        "one",
    ]
    assert predictions["rejected"].tolist() == [False] * 6 + [True]
    assert predictions["score"][[0, 2, 4]].min() > 0.85


def test_model_is_independent_of_partitioning(spark, model):
    refitted = fit_language_model(
        documents(spark, EXAMPLES[::-1], SCHEMA).repartition(7), SETTINGS
    )
    assert np.array_equal(model.idf, refitted.idf)
    assert all(
        np.allclose(left.centroids, right.centroids)
        for left, right in zip(model.languages, refitted.languages)
    )


def test_handles_edge_case_rows(spark, model):
    valid_rows = [
        (30, prose(1, 300_000, "abcde")),
        (None, prose(2, 9, "klmno")),
        (None, prose(2, 9, "klmno")),
    ]
    df = documents(spark, [*make_edge_case_rows(), *valid_rows])
    predictions = with_language(df, model).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 3 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        for row in predictions
    )
    accepted_df = drop_rejected(df, model)
    assert accepted_df.dtypes == df.dtypes and counted(
        accepted_df, "doc_id", "text"
    ) == Counter(valid_rows)


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, [], SCHEMA))
    assert with_language(documents(spark, []), model).isEmpty()
    assert with_language(documents(spark, [(1, "text")]), model).first()[-3:] == (
        "und",
        0,
        True,
    )


def test_predicts_held_out_sample_languages_and_keeps_high_quality_documents(
    spark, data_dir
):
    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_table(data_dir, "documents")
    }
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_table(data_dir, "labels")
        if row["quality"] == 1
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )
    assert (
        np.mean([row.rejected for row in predictions if row.doc_id in high_quality_ids])
        < 0.02
    )
