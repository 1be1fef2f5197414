"""End-to-end tests for the train and predict commands, from raw input to the published table."""

import numpy as np
import pytest

from patronmap.cli import run_command
from patronmap.operators.cleaning import clean_lines
from patronmap.operators.features import BEHAVIOUR_FEATURES, customer_features
from patronmap.plans import ingest, production
from patronmap.sources.database import get_sql_table
from tests import brute_force, compare
from tests.builders import SHOP_EXPORT, to_pandas_by_customer
from tests.laws import assert_kmeans_quality


@pytest.mark.parametrize("command", [[], ["deploy"]])
def test_missing_or_unknown_command_prints_usage_without_side_effects(
    tmp_path, capsys, command
):
    with pytest.raises(SystemExit):
        run_command(
            [*command, "--input", str(tmp_path), "--model", str(tmp_path / "model")]
        )
    assert "usage:" in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_predict_publishes_same_clusters_as_train(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "shop.csv").write_text(
        SHOP_EXPORT + "1,100,MUG,1,someday,5.0,1\n1,100,MUG,many\n", encoding="utf-8"
    )
    (exports_dir / "empty.csv").touch()
    options = [
        "--input",
        str(exports_dir),
        "--output",
        str(tmp_path),
        "--table",
        "test_scored",
    ]
    trained_df = run_command(
        ["TRAIN", *options, "--model", str(tmp_path / "model")], spark
    )
    published_df = run_command(
        ["Predict", *options, "--model", str(tmp_path / "model")], spark
    )
    assert (
        to_pandas_by_customer(published_df).cluster.tolist()
        == to_pandas_by_customer(trained_df).cluster.tolist()
    )
    assert sorted(spark.read.parquet(str(tmp_path / "quarantine")).collect()) == [
        ("empty.csv", 0, "empty", None),
        ("shop.csv", 18, "unreadable_date", "someday"),
        ("shop.csv", 19, "bad_quantity", "many"),
    ]
    with pytest.raises(LookupError):
        run_command(["predict", *options, "--model", str(tmp_path / "missing")], spark)
    assert (
        spark.read.jdbc(get_sql_table(spark, "test_scored").url, "test_scored").count()
        == 3
    )


def test_cli_accepts_single_file_and_requires_persistent_target(spark, tmp_path):
    (tmp_path / "year.csv").write_text(SHOP_EXPORT, encoding="latin1")
    options = [
        "--input",
        str(tmp_path / "year.csv"),
        "--model",
        str(tmp_path / "model"),
        "--table",
        "test_year",
    ]
    run_command(["train", *options], spark, needs_target=True)
    with pytest.raises(SystemExit, match="somewhere to publish"):
        run_command(["predict", *options], spark, needs_target=True)
    run_command(["predict", *options, "--catalog"], spark, needs_target=True)
    assert spark.table("test_year").count() == 3


@pytest.fixture(scope="module")
def exported_customers(spark, data_dir):
    lines_df = spark.createDataFrame(
        compare.run_query(ingest.csv_ingest, spark, data_dir)
    )
    return to_pandas_by_customer(customer_features(clean_lines(lines_df)))


def assert_valid_clustering(actual, customers):
    features = customers[list(BEHAVIOUR_FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / np.where(
        features.std(axis=0) > 0, features.std(axis=0), 1
    )
    assert actual.filter(like="z_").to_numpy() == pytest.approx(scaled)
    assert_kmeans_quality(scaled, actual.cluster.to_numpy(), 3, rival=min)


def test_sample_training(result, exported_customers):
    assert_valid_clustering(result(production.train_segment_model), exported_customers)


def test_sample_prediction(result, exported_customers, data_dir):
    model = (
        compare.read_table("saved_models", data_dir)
        .to_pandas()
        .set_index("model_name")
        .loc["production"]
    )
    scaled = (
        exported_customers[model.features].to_numpy() - model.shifts
    ) / model.scales
    expected = exported_customers.assign(
        cluster=brute_force.assign_nearest_centroid(scaled, np.stack(model.centroids))
    )
    assert result(production.predict_and_publish).to_numpy() == pytest.approx(
        expected.to_numpy(), rel=1e-12
    )


def test_sample_later_batch_is_scored_with_saved_model(result, stated):
    batches = result(production.train_then_score_later).groupby("batch")
    train_batch = batches.get_group("train")
    later_batch = batches.get_group("later")
    assert_valid_clustering(train_batch, stated("customer_features"))
    centroids = brute_force.cluster_means(
        train_batch.filter(like="z_").to_numpy(), train_batch.cluster.to_numpy()
    )
    assert (
        brute_force.assign_nearest_centroid(
            later_batch.filter(like="z_").to_numpy(), centroids
        )
        == later_batch.cluster
    ).mean() >= 0.99
    total_items = stated("customer_features").total_items
    unscaled = later_batch.z_total_items * total_items.std(ddof=0) + total_items.mean()
    assert unscaled.to_numpy() == pytest.approx(unscaled.round().to_numpy(), abs=1e-6)
