"""Tests that purchase propensity is trained on historical data only and ranks customers as well as a baseline logistic regression."""

import numpy as np
import pandas as pd
import pytest

from patronmap.operators.cleaning import clean_lines_strict
from patronmap.operators.features import CUSTOMER_FEATURES, customer_features
from patronmap.operators.outlook import fit_propensity
from patronmap.plans.outlook import purchase_propensity
from patronmap.sources.tables import invoice_lines
from tests import compare
from tests.builders import to_pandas_by_customer, points_frame


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def plain_regression(features, labels):
    """Fit a logistic regression on standardised features and return its scoring function."""

    def build_design_matrix(rows):
        return np.column_stack(
            [np.ones(len(rows)), (rows - features.mean(axis=0)) / features.std(axis=0)]
        )

    weights, design_matrix = np.zeros(features.shape[1] + 1), build_design_matrix(
        features
    )
    for _ in range(30):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, (probabilities - labels) @ design_matrix + weights
        )
    return lambda rows: build_design_matrix(rows) @ weights


def test_recovers_known_weights_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    features = np.sinh(rng.normal(size=(6000, 3)) * [2, 2, 0])
    labels = rng.random(6000) < 1 / (
        1 + np.exp(1 - np.arcsinh(features) @ [1.5, -0.5, 0])
    )
    customers_df = points_frame(
        spark, np.column_stack([features, labels]), ["up", "down", "flat", "bought"]
    )
    model, repartitioned_model = (
        fit_propensity(
            customers_df.repartition(num_partitions), ["up", "down", "flat"], "bought"
        )
        for num_partitions in (1, 3)
    )
    assert model == repartitioned_model and [
        model.intercept,
        *model.weights,
    ] == pytest.approx([-1, 1.5, -0.5, 0], abs=0.12)


@pytest.mark.parametrize("rows", [np.zeros((0, 2)), [[1, 1], [2, 1]], [[1, 0]]])
def test_training_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both outcomes"):
        fit_propensity(points_frame(spark, rows, ["x", "bought"]), ["x"], "bought")


def test_purchase_propensity_on_sample_data(spark, data_dir, result):
    lines = compare.run_sql_statement("judged_lines", data_dir).to_pandas(
        date_as_object=False
    )
    purchases = lines[lines.is_clean & lines.is_return.eq(False) & (lines.quantity > 0)]
    as_of_date = purchases[purchases.source == "year"].day.max()
    horizon = pd.Timedelta(days=30)
    batches = result(purchase_propensity).groupby("batch")
    baseline = None
    for batch_name, source, cutoff in (
        ("train", "year", as_of_date - horizon),
        ("current", "feed", as_of_date),
    ):
        actual = batches.get_group(batch_name)
        history_df = clean_lines_strict(invoice_lines(spark, data_dir)).where(
            f"invoice_date <= DATE '{cutoff.date()}'"
        )
        customers = to_pandas_by_customer(customer_features(history_df))
        future_purchases = purchases[
            (purchases.source == source)
            & purchases.day.between(cutoff, cutoff + horizon, "right")
        ]
        features = customers[list(CUSTOMER_FEATURES)].to_numpy()
        labels = actual.bought.to_numpy()
        assert actual.customer_id.tolist() == customers.customer_id.tolist()
        assert (
            labels.tolist()
            == customers.customer_id.isin(future_purchases.customer_id).tolist()
        )
        baseline = baseline or plain_regression(features, labels)
        assert (
            area_under_curve(actual.probability, labels)
            >= area_under_curve(baseline(features), labels) - 0.03
        )
    train_batch = batches.get_group("train")
    assert train_batch.probability.mean() == pytest.approx(
        train_batch.bought.mean(), abs=1e-4
    )
