"""Tests for the distributed operators, with thresholds lowered to exercise the large-input code paths."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronmap import workspace
from patronmap.operators import blocks, relational
from patronmap.operators.clustering.components import connected_components
from patronmap.operators.quantiles import compute_exact_quantiles
from tests.builders import XY, make_blobs, points_frame


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_is_salted_when_lookup_exceeds_broadcast_threshold(
    spark, monkeypatch, capsys, how
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 500)
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 200)
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 200, 7)) AS key"
    )
    lookup_df = spark.range(150).selectExpr("id % 100 AS key", "id AS payload")
    joined_df = relational.join_lookup(df, lookup_df, ["key"], how)
    joined_df.explain()
    assert "salt" in capsys.readouterr().out
    assert sorted(joined_df.collect(), key=str) == sorted(
        df.join(lookup_df, "key", how).collect(), key=str
    )


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 500)
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 6400, 1, 32).selectExpr("id DIV 6400 AS key")
    joined_df = relational.join_lookup(
        skewed_df, session.range(150).selectExpr("id AS key"), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 3200


def test_is_broadcastable_accounts_for_row_width(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 5000)
    cases = {
        "id": True,
        "repeat('x', 2000)": False,
        "struct(sequence(0L, 300L) AS ids)": False,
    }
    for expr, expected in cases.items():
        assert (
            relational.is_broadcastable(spark.range(3).selectExpr(f"{expr} AS value"))
            == expected
        )


def test_positions_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(2000).selectExpr("id", "int(id < 100) AS side")
    rows = relational.with_position(df, [F.desc("id")], within=["side"]).collect()
    assert {row.id: row.position for row in rows} == {
        i: (99 if i < 100 else 1999) - i for i in range(2000)
    }


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(
    spark, monkeypatch, accuracy
):
    monkeypatch.setattr("patronmap.operators.quantiles.VALUES_PER_TASK", 1000)
    rng = np.random.default_rng(1)
    quantiles = [0, 0.25, 0.5, 0.85, 1]
    groups = [rng.lognormal(size=size) for size in (1, 2, 3, 4, 10, 101, 20_000)]
    groups += [
        np.zeros(50),
        rng.integers(3, size=999) * 1.0,
        np.repeat([1.0, 2.0], 500),
    ]
    group_ids = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    values_df = spark.createDataFrame(
        pa.table({"number": group_ids, "value": np.concatenate(groups)})
    ).repartition(5)
    actual = sorted(
        compute_exact_quantiles(values_df, ["number"], quantiles, accuracy).collect()
    )
    assert [row.value for row in actual] == pytest.approx(
        np.ravel([np.quantile(group, quantiles) for group in groups])
    )


def test_fold_uses_tree_aggregation_for_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    points = make_blobs(300)
    packed = blocks.pack(points_frame(spark, points), XY, rows_per_block=30)
    totals = (
        packed.fold(lambda _, block: block.sum(axis=0), sum, results=2)
        .gather(sum)
        .collect()
    )
    assert packed.count > 3**2
    assert [float(total) for _, total in totals] == pytest.approx(points.sum(axis=0))


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    chain = [(0, node, node + 1) for node in range(60)]
    star = [(0, 100 + node, 130) for node in range(30)]
    edges_df = relational.create_literal_table(
        spark,
        [*chain, *star, (0, 200, 200), (1, 5, 100)],
        "graph int, a bigint, b bigint",
    )
    actual = {
        (graph, node): component
        for graph, node, component in connected_components(
            edges_df, ["graph"], 20
        ).collect()
    }
    expected = {(0, node): 0 for node in range(61)} | {
        (0, node): 100 for node in range(100, 131)
    }
    assert actual == expected | {(0, 200): 200, (1, 5): 5, (1, 100): 5}


def test_materialise_checkpoints_to_configured_shared_folder(spark):
    workspace.materialise(spark.range(3))
    assert (
        workspace.get_shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_materialise_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        workspace, "SHARED_FOLDER_SETTING", "spark.patronmap.test.unset"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.materialise(spark.range(3))
