"""Tests for regression forest accuracy, tree and resource limits, and feature relevance."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles
from pyspark.testing.utils import eventually

from patronmap.operators.blocks import Blocks
from patronmap.operators.embedding.forest import Forest, assign_leaves
from patronmap.operators.embedding.regression import ForestSettings, fit_forest
from patronmap.operators.embedding.relevance import compute_feature_relevance
from patronmap.plans import similarity
from patronmap.workspace import SHUFFLE_CLEANUP_SETTING, short_lived_shuffles
from tests.builders import to_pandas_by_customer, points_frame

LEAF = (None, None, None, None)
FEATURE_COLUMNS = ["slope", "step", "noise", "constant"]


def planted(spark, num_rows, seed):
    values = np.random.default_rng(seed).uniform(size=(num_rows, 4)) * [1, 1, 1, 0]
    target = 10 * values[:, 0] + 5 * (values[:, 1] > 0.5)
    return points_frame(
        spark, np.column_stack([values, target]), [*FEATURE_COLUMNS, "target"]
    )


def test_forest_generalises_respects_tree_limits_and_is_deterministic(spark):
    train_df = planted(spark, 2000, seed=0)
    settings = ForestSettings(trees=30, max_depth=6, features_per_split=3)
    model = fit_forest(train_df, FEATURE_COLUMNS, "target", settings)
    held_out = to_pandas_by_customer(
        model.predict(planted(spark, 500, seed=1), keep=["target"])
    )
    assert (
        (held_out.prediction - held_out.target) ** 2
    ).mean() < 0.02 * held_out.target.var()
    for leaves in np.stack(to_pandas_by_customer(model.predict(train_df)).leaves).T:
        leaf_sizes = np.unique(leaves, return_counts=True)[1]
        assert (
            leaf_sizes.min() >= settings.min_leaf_rows
            and len(leaf_sizes) <= 2**settings.max_depth
        )
    assert np.array_equal(
        model.means,
        fit_forest(train_df.repartition(3), FEATURE_COLUMNS, "target", settings).means,
    )


def test_deep_tree_shuffle_size_is_bounded_by_input_size(spark, monkeypatch):
    shuffle_bytes = []

    def with_size_tracking(method):
        def wrapper(blocks, *args):
            shuffle_bytes.append(
                blocks.frame.selectExpr("sum(length(payload))").first()[0]
            )
            return method(blocks, *args)

        return wrapper

    for name in ("gather", "meet"):
        monkeypatch.setattr(Blocks, name, with_size_tracking(getattr(Blocks, name)))
    fit_forest(
        planted(spark, 2000, seed=0),
        FEATURE_COLUMNS,
        "target",
        ForestSettings(trees=25, max_depth=5),
    )
    assert 0 < sum(shuffle_bytes) <= 2000 * 5 * 8


def test_tree_batches_share_one_input_copy_and_run_in_separate_tasks(
    spark, monkeypatch
):
    shuffle_bytes = []
    task_counts = []
    original_meet = Blocks.meet
    original_collect = Blocks.collect

    def spy_meet(blocks, *args):
        shuffle_bytes.append(blocks.frame.selectExpr("sum(length(payload))").first()[0])
        return original_meet(blocks, *args)

    def spy_collect(blocks):
        task_counts.append(
            len(set(blocks.frame.selectExpr("spark_partition_id()").collect()))
        )
        return original_collect(blocks)

    monkeypatch.setattr(Blocks, "meet", spy_meet)
    monkeypatch.setattr(Blocks, "collect", spy_collect)
    settings = ForestSettings(trees=20, trees_per_batch=2, max_depth=1)
    fit_forest(planted(spark, 2000, seed=0), FEATURE_COLUMNS, "target", settings)
    assert (
        0 < sum(shuffle_bytes) <= 2000 * 5 * 8 and task_counts[-1] == settings.batches
    )


def test_completed_tree_levels_leave_no_temp_files(spark):
    temp_dir = Path(SparkFiles.getRootDirectory()).parent
    files_before = set(temp_dir.glob("pyspark-*/*"))
    settings = ForestSettings(
        trees=300, trees_per_batch=75, max_depth=10, min_leaf_rows=1, bins=8
    )
    fit_forest(planted(spark, 2000, seed=0), FEATURE_COLUMNS[:3], "target", settings)
    assert set(temp_dir.glob("pyspark-*/*")) <= files_before


def test_short_lived_shuffles_removes_files_and_restores_config(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_block_files():
        return set(disk_manager.getAllFiles().mkString("\n").splitlines())

    files_before = list_block_files()
    with short_lived_shuffles(spark):
        assert len(spark.range(100).repartition(3).collect()) == 100
    eventually(timeout=10)(lambda: list_block_files() <= files_before)()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_merging_partial_histograms_produces_same_forest(spark, monkeypatch):
    # Round the target so that floating-point sums do not depend on aggregation order.
    train_df = planted(spark, 2000, seed=0).selectExpr(
        "* EXCEPT (target)", "round(target) AS target"
    )
    settings = ForestSettings(
        trees=3, trees_per_batch=2, max_depth=4, min_leaf_rows=200, shadows=True
    )
    expected = fit_forest(train_df, FEATURE_COLUMNS, "target", settings)
    monkeypatch.setattr("patronmap.operators.embedding.regression.BLOCKS_PER_SHARE", 3)
    for module in ("blocks", "embedding.regression"):
        monkeypatch.setattr(f"patronmap.operators.{module}.FAN_IN", 2)
    actual = fit_forest(train_df, FEATURE_COLUMNS, "target", settings)
    assert np.array_equal(actual.means, expected.means) and np.array_equal(
        actual.gains, expected.gains
    )


def test_predictions_stay_in_target_range_with_too_few_rows_to_split(spark):
    train_df = planted(spark, 2, seed=0)
    actual = to_pandas_by_customer(
        fit_forest(
            train_df, FEATURE_COLUMNS, "target", ForestSettings(trees=30)
        ).predict(train_df, keep=["target"])
    )
    assert actual.prediction.between(actual.target.min(), actual.target.max()).all()


def test_forest_learns_step_above_99th_percentile(spark):
    size = np.random.default_rng(0).lognormal(0, 2, 20_000)
    is_top = size > np.quantile(size, 0.995)
    customers_df = points_frame(
        spark, np.column_stack([size, is_top]), ["size", "target"]
    )
    model = fit_forest(
        customers_df,
        ["size"],
        "target",
        ForestSettings(trees=10, max_depth=3, features_per_split=1),
    )
    predictions = to_pandas_by_customer(model.predict(customers_df)).prediction
    assert (
        predictions[is_top].mean() > 0.8
        and predictions[~is_top & (size > np.quantile(size, 0.99))].mean() < 0.2
    )


def test_relevance_confirms_weak_and_correlated_features_but_not_noise(spark):
    strong, weak, perturbation, *noise = np.random.default_rng(0).normal(size=(6, 3000))
    columns = {
        "strong": strong,
        "weak": weak,
        "echo": strong + perturbation,
        **dict(zip("abc", noise)),
    }
    customers_df = points_frame(
        spark,
        np.column_stack([*columns.values(), strong + 0.25 * weak]),
        [*columns, "target"],
    )
    decisions = dict(
        compute_feature_relevance(customers_df, list(columns), "target")
        .select("feature", "decision")
        .collect()
    )
    assert [name for name in columns if decisions[name] == "confirmed"] == [
        "strong",
        "weak",
        "echo",
    ]
    assert "rejected" in decisions.values()


def test_relevance_confirms_only_informative_features(spark):
    rows = compute_feature_relevance(
        planted(spark, 1500, seed=2), FEATURE_COLUMNS, "target", trials=12, max_depth=4
    ).collect()
    decisions = {row.feature: row.decision for row in rows}
    assert [name for name in FEATURE_COLUMNS if decisions[name] == "confirmed"] == [
        "slope",
        "step",
    ]
    assert decisions["constant"] == "rejected"


@pytest.mark.parametrize(
    "nodes",
    [
        [],
        [("x", 1.0, 0, 1), LEAF],
        [("x", 1.0, 1, 5), LEAF],
        [("x", 1.0, 1, None), LEAF],
        [("x", None, 1, 2), LEAF, LEAF],
    ],
)
def test_malformed_tree_raises(nodes):
    with pytest.raises(ValueError, match="Tree 3 is malformed"):
        Forest.from_trees({3: nodes})


def test_value_at_threshold_goes_to_left_child(spark):
    forest = Forest.from_trees({8: [("x", 1.0, 2, 1), LEAF, LEAF], 3: [LEAF]})
    actual = assign_leaves(points_frame(spark, [[1.0, 0], [1.1, 0]]), forest).collect()
    assert sorted(actual) == [(0, 3, 0), (0, 8, 2), (1, 3, 0), (1, 8, 1)]


def test_unknown_feature_raises(spark):
    with pytest.raises(ValueError, match="unknown features: height"):
        assign_leaves(
            points_frame(spark, [[0, 0]]),
            Forest.from_trees({0: [("height", 1.0, 1, 2), LEAF, LEAF]}),
        )


def test_revenue_forest_on_sample_data(result, stated):
    actual = result(similarity.revenue_forest_fit)
    customers = stated("customer_features_strict")
    revenue = customers.gross_revenue
    assert actual.customer_id.tolist() == customers.customer_id.tolist()
    assert actual.prediction.between(revenue.min(), revenue.max()).all()
    assert (
        actual.prediction.rank().corr(revenue.rank())
        >= customers.total_items.rank().corr(revenue.rank()) - 0.1
    )


def test_feature_relevance_on_sample_data(result, stated):
    decisions = (
        result(similarity.feature_relevance_selection).set_index("feature").decision
    )
    abs_correlation = (
        stated("customer_features_strict")
        .rank()
        .corr()
        .gross_revenue.abs()[decisions.index]
    )
    assert len(decisions) == 15 and decisions["total_items"] == "confirmed"
    assert set(decisions[abs_correlation > 0.6]) == {
        "confirmed"
    } and "rejected" not in set(decisions[abs_correlation > 0.4])
