"""Boruta-style feature selection: find features that predict a target better than chance (Kursa and Rudnicki, 2010)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronmap.operators.embedding.regression import ForestSettings, fit_forest
from patronmap.operators.relational import create_literal_table

_RELEVANCE_SCHEMA = (
    "feature string, importance double, shadow_importance double, hits int, trials int, p_value double, "
    "decision string"
)


def compute_feature_relevance(
    customers: DataFrame,
    features: Sequence[str],
    target: str,
    trials: int = 20,
    trees_per_trial: int = 25,
    max_depth: int = 20,
    min_leaf_rows: int = 5,
    min_leaf_fraction: float = 1 / 4096,
    significance: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Return one row per feature with a `decision` of 'confirmed', 'tentative' or 'rejected'.

    Each trial fits a forest to the features and their shadows (permuted copies with no predictive power).
    Each split considers the square root of the total feature count, so a feature can gain importance even when
    a stronger one is correlated with it. A feature scores a hit if it is more important than the best shadow.
    A binomial test (p = 0.5) confirms features with significantly many hits and rejects those with significantly
    few, using a Bonferroni correction. All trials are trained in the same passes over all customers.
    A leaf holds at least `min_leaf_rows` rows and `min_leaf_fraction` of the customers, which bounds the tree size.
    """
    settings = ForestSettings(
        trees=trials * trees_per_trial,
        trees_per_batch=trees_per_trial,
        max_depth=max_depth,
        min_leaf_rows=max(
            min_leaf_rows, math.ceil(min_leaf_fraction * customers.count())
        ),
        features_per_split=math.ceil(math.sqrt(2 * len(features))),
        shadows=True,
        seed=seed,
    )
    tree_importances = fit_forest(customers, features, target, settings).importances()
    trial_importances = tree_importances.reshape(trials, trees_per_trial, -1).mean(
        axis=1
    )
    shadow_max = trial_importances[:, len(features) :].max(axis=1)
    corrected_alpha = significance / len(features)
    rows = []
    for feature, importance in zip(features, trial_importances.T):
        hits = int((importance > shadow_max).sum())
        p_value = _binomial_tail_probability(hits, trials)
        decision = "tentative"
        if p_value < corrected_alpha:
            decision = "confirmed"
        elif _binomial_tail_probability(trials - hits, trials) < corrected_alpha:
            decision = "rejected"
        rows.append(
            (
                feature,
                float(importance.mean()),
                float(shadow_max.mean()),
                hits,
                trials,
                p_value,
                decision,
            )
        )
    return create_literal_table(customers.sparkSession, rows, _RELEVANCE_SCHEMA)


def _binomial_tail_probability(successes: int, trials: int) -> float:
    return (
        sum(math.comb(trials, count) for count in range(successes, trials + 1))
        / 2**trials
    )
