"""Tests for text statistics, gradient-boosted trees and document quality scoring."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronmap.llm import queries
from patronmap.llm.boosting import BoostingSettings, fit_trees
from patronmap.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    with_quality_score,
    with_text_statistics,
)
from tests.llm.corpus import (
    counted,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_table,
)


def predict_row_probability(model, row):
    """Predict a single row's probability by traversing each tree node by node."""
    margin = model.bias
    num_internal_nodes = model.features.shape[1]
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < num_internal_nodes:
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - num_internal_nodes]
    return 1 / (1 + np.exp(-margin))


def test_trees_learn_interaction_and_vectorised_prediction_matches_reference():
    rows = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.4)).astype(float)
    model = fit_trees(rows[:3000], labels[:3000])
    held_out_probs = model.probabilities(rows[3000:])
    assert np.mean((held_out_probs > 0.5) == labels[3000:]) > 0.98
    assert held_out_probs[:50] == pytest.approx(
        [predict_row_probability(model, row) for row in rows[3000:3050]]
    )


def test_single_class_predicts_smoothed_prior():
    model = fit_trees(np.ones((9, 2)), np.ones(9), BoostingSettings(trees=0))
    assert model.probabilities(np.zeros((1, 2))) == pytest.approx([0.95])


def test_statistics_match_hand_computed_values(spark):
    rows = [(1, "Go go go go 42!\n\nÉ, #\nÉ, #"), (2, None), (3, "")]
    actual = dict(
        with_text_statistics(documents(spark, rows).coalesce(1))
        .select("doc_id", "statistics")
        .collect()
    )
    assert actual[2] == actual[3] == [0] * len(FEATURE_NAMES)
    assert dict(zip(FEATURE_NAMES, actual[1])) == pytest.approx(
        {
            "characters": 26,
            "letter_share": 10 / 26,
            "capital_share": 3 / 10,
            "digit_share": 2 / 26,
            "space_share": 9 / 26,
            "punctuation_share": 2 / 26,
            "symbol_share": 2 / 26,
            "sentence_ends_per_word": 1 / 9,
            "mean_word_length": 17 / 9,
            "short_word_share": 1,
            "long_word_share": 0,
            "distinct_word_share": 5 / 9,
            "top_word_share": 3 / 9,
            "doubled_word_share": 2 / 9,
            "distinct_triple_share": 1,
            "mean_line_length": 23 / 3,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 1 / 3,
        }
    )


def test_statistics_are_independent_of_batching(spark):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *((20 + seed, prose(seed, 70_000)) for seed in range(4)),
        ],
    )
    multi_partition_df, single_partition_df = (
        with_text_statistics(docs_df.repartition(num_partitions))
        for num_partitions in (8, 1)
    )
    assert counted(multi_partition_df, F.to_json("statistics")) == counted(
        single_partition_df, F.to_json("statistics")
    )


def test_model_fit_on_bounded_sample_scores_edge_case_rows(spark):
    # The uppercase examples are synthetic, deliberately corrupted text.
    examples = [(prose(seed, 50), 1) for seed in range(40)] + [
        (prose(seed, 50).upper(), 0) for seed in range(40)
    ]
    examples += [("no label", None), ("bad label", 7), (None, 0)]
    training_df = with_text_statistics(
        documents(spark, examples, "text string, quality int")
    )
    model, refitted_model = (
        fit_quality_model(training_df.repartition(num_partitions), sample_rows=50)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model.leaves, refitted_model.leaves)
    rows = [*make_edge_case_rows(), (20, prose(99, 50)), (21, prose(99, 50).upper())]
    scored = (
        with_quality_score(with_text_statistics(documents(spark, rows)), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert dict(scored)[20] > 0.9 > 0.1 > dict(scored)[21]


def test_empty_tables(spark):
    empty_df = with_text_statistics(documents(spark, [], "text string, quality int"))
    model = fit_quality_model(empty_df)
    assert with_quality_score(empty_df, model).isEmpty()
    assert (
        with_quality_score(with_text_statistics(documents(spark, [(1, "text")])), model)
        .first()
        .score
        == 0.5
    )


def test_predicts_held_out_sample_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(data_dir, "labels")
    }
    scored = queries.quality_scores(spark, data_dir).collect()
    assert len(scored) == len(read_sample_table(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored)
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.9
