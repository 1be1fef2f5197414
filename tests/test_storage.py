"""Round-trip and failure recovery tests for models, SQL tables, keyed tables and CSV exports."""

import shutil
from datetime import date
from math import nan

import pytest
from pyspark.sql import DataFrameWriter

from patronmap.operators.relational import create_literal_table
from patronmap.operators.scaling import Scaler
from patronmap.operators.scoring import SegmentModel
from patronmap.plans.similarity import embedding_csv_export
from patronmap.plans.upkeep import monthly_rescoring
from patronmap.sources import database, files, keyed, models
from tests import compare
from tests.builders import LINE_SCHEMA, line, write_rows

EDGE_CASE_ROWS = [
    (1, 0.1 + 0.2, 0),
    (2**53 + 1, 1.7976931348623e308, 1),
    (-5, 1e-300, 2),
]
SCHEMA = "customer_id bigint, worth double, cluster int"


def test_load_model_returns_latest_complete_version(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    with pytest.raises(LookupError, match="No model"):
        models.load_model(spark, model_dir)
    old_model, new_model = (
        SegmentModel(Scaler(["x"], [shift], [0.1 + 0.2]), [[0.0], [1 / 3]])
        for shift in (1.0, 2.0)
    )
    models.save_model(spark, old_model, model_dir)
    # Simulate an interrupted save by writing a partial file with dummy bytes.
    (tmp_path / "model/000002").mkdir(parents=True)
    (tmp_path / "model/000002/part.parquet").write_bytes(b"half")
    assert models.load_model(spark, model_dir) == old_model
    models.save_model(spark, new_model, model_dir)
    assert models.load_model(spark, model_dir) == new_model


@pytest.mark.parametrize(
    "shifts, scales, centroids",
    [
        ([0, 0], [1], [[0]]),
        ([0], [0], [[0]]),
        ([None], [1], [[0]]),
        ([0], [1], []),
        ([0], [1], [[0, 0]]),
        ([0], [1], [[nan]]),
    ],
)
def test_malformed_model_raises_value_error(shifts, scales, centroids):
    with pytest.raises(ValueError, match="Malformed model"):
        SegmentModel(Scaler(["x"], shifts, scales), centroids)


def test_transform_breaks_ties_by_lowest_cluster_id(spark):
    model = SegmentModel(Scaler(["x"], [10.0], [2.0]), [[5.0], [1.0], [-1.0]])
    assert [
        row.cluster
        for row in model.transform(
            create_literal_table(spark, [[10], [9]], "x int")
        ).collect()
    ] == [1, 2]


@pytest.mark.parametrize("on_cluster", [False, True])
def test_publish_overwrites_existing_table_and_preserves_precision(
    spark, monkeypatch, on_cluster
):
    monkeypatch.setattr(database, "is_single_process", lambda _: not on_cluster)
    table = database.get_sql_table(spark, "test_replaced")
    table.publish(create_literal_table(spark, [(7,)], "customer_id bigint"))
    for _ in range(2):
        published_df = table.publish(
            create_literal_table(spark, EDGE_CASE_ROWS, SCHEMA)
        )
        assert published_df.dtypes == [
            ("customer_id", "bigint"),
            ("worth", "double"),
            ("cluster", "int"),
        ]
        assert sorted(published_df.collect()) == sorted(EDGE_CASE_ROWS)


def test_failed_publish_leaves_existing_table_unchanged(spark):
    table = database.get_sql_table(spark, "test_kept")
    table.publish(create_literal_table(spark, EDGE_CASE_ROWS, SCHEMA))
    with pytest.raises(Exception, match="DOUBLE"):
        table.publish(create_literal_table(spark, [(1, 1.0, 0), (2, nan, 0)], SCHEMA))
    assert sorted(spark.read.jdbc(table.url, table.name).collect()) == sorted(
        EDGE_CASE_ROWS
    )


def test_catalog_table_is_stored_in_warehouse_and_survives_interrupted_publish(
    spark, monkeypatch
):
    table = database.CatalogTable("test_lasting")
    original_sql = spark.sql
    published_df = table.publish(create_literal_table(spark, EDGE_CASE_ROWS, SCHEMA))
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    assert published_df.inputFiles() and all(
        warehouse_dir in path for path in published_df.inputFiles()
    )

    def fail_on_view_swap(statement, *args):
        if " VIEW " in statement:
            raise InterruptedError("stopped for the test")
        return original_sql(statement, *args)

    monkeypatch.setattr(spark, "sql", fail_on_view_swap)
    with pytest.raises(InterruptedError):
        table.publish(create_literal_table(spark, [], SCHEMA))
    assert sorted(spark.table("test_lasting").collect()) == sorted(EDGE_CASE_ROWS)


def test_jdbc_options_are_merged_from_session_and_caller(spark):
    # The URL and credentials are dummy values; no connection is opened.
    session = spark.newSession()
    session.conf.set(f"{database.JDBC_OPTION_PREFIX}user", "shop")
    table = database.get_sql_table(
        session,
        "scored",
        "jdbc:postgresql://db.example.com/shop",
        {"password": "made-up"},
    )
    assert table.properties == {
        "user": "shop",
        "password": "made-up",
    } and "made-up" not in repr(table)


def test_publish_reloads_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    retry_modes = ["append"]

    def write_with_simulated_retry(writer, url, name, mode, properties):
        original_jdbc(writer, url, name, mode, properties)
        if retry_modes:
            original_jdbc(writer, url, name, retry_modes.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    published_df = database.get_sql_table(spark, "test_retried").publish(
        create_literal_table(spark, EDGE_CASE_ROWS, SCHEMA)
    )
    assert not retry_modes and sorted(published_df.collect()) == sorted(EDGE_CASE_ROWS)


def test_keyed_table_supports_upsert_delete_replay_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLDERS_PER_MERGE", 2)
    table = keyed.KeyedTable(spark, str(tmp_path), ["key"])
    assert table.read() is None
    batches = [
        (0, [(1, 1), (2, 1), (3, 1)]),
        (1, [(1, 2), (2, -1)]),
        (2, [(9, 9)]),
        (2, [(3, -1)]),
        (3, [(2, 5)]),
    ]
    for version, rows in batches:
        table.upsert(
            create_literal_table(spark, rows, "key int, value int"),
            version,
            delete_if="value < 0",
        )
    assert sorted(table.read().collect()) == [(1, 2), (2, 5)]
    assert sorted(table.read(before=2).collect()) == [(1, 2), (3, 1)]
    assert sorted(table.read(before=3).collect()) == [(1, 2)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "000000000003-from-0"
    }
    incoming_df = create_literal_table(
        spark, [(1, 7), (3, 7), (3, 7)], "key int, value int"
    )
    assert table.insert_new(incoming_df, 4).collect() == [(3, 7)]
    assert (
        table.insert_new(incoming_df.limit(0), 5).isEmpty()
        and table.read().count() == 3
    )


def test_keyed_read_scans_only_matching_files_for_sparse_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1000")
    table = keyed.KeyedTable(session, str(tmp_path), ["key"])
    table.upsert(session.range(50_000).selectExpr("id * 7919 % 50000 AS key"), 0)
    matched_df = table.read(
        keys_of=create_literal_table(
            session, [(-4,), (3,), (20_000,), (49_990,), (70_000,)], "key bigint"
        )
    )
    assert sorted(matched_df.collect()) == [(3,), (20_000,), (49_990,)]
    scan_metrics = (
        matched_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    assert (
        scan_metrics.apply("numFiles").value() >= 50
        and scan_metrics.apply("numOutputRows").value() <= 3 * 1000
    )


def test_keyed_read_limits_shuffle_when_batch_exceeds_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("patronmap.operators.relational.BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = keyed.KeyedTable(session, str(tmp_path), ["key", "code"])
    table.upsert(
        session.range(20_000).selectExpr("id AS key", "string(id % 7) AS code"), 0
    )
    expected = [(key, str(key % 7)) for key in range(0, 20_000, 40)]
    batch_df = create_literal_table(
        session, [*expected, *expected[:9], (1, None), (2, "x")], "key int, code string"
    )
    matched_df = table.read(keys_of=batch_df)
    assert sorted(matched_df.collect()) == expected
    plan = matched_df._jdf.queryExecution().executedPlan()
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    assert (
        len(expected)
        <= plan.metrics().apply("shuffleRecordsWritten").value()
        < 20_000 / 5
    )


def test_write_csv_overwrites_previous_export(spark, tmp_path):
    files.write_csv(
        create_literal_table(spark, [(7, 7.0, 7)], SCHEMA), str(tmp_path / "export")
    )
    rows = [*EDGE_CASE_ROWS, (3, None, None)]
    assert sorted(
        files.write_csv(
            create_literal_table(spark, rows, SCHEMA), str(tmp_path / "export")
        ).collect()
    ) == sorted(rows)


def test_embedding_csv_export_round_trips_sample_data(result, data_dir):
    assert result(embedding_csv_export).equals(
        compare.to_pandas_by_key(compare.read_table("customer_points", data_dir))
    )


def test_rescoring_overwrites_only_requested_month_partition(spark, data_dir, tmp_path):
    all_rows = sorted(monthly_rescoring(spark, data_dir, str(tmp_path)).collect())
    files_before = set(tmp_path.rglob("*.parquet"))
    month_end = all_rows[-1].as_of
    assert (
        sorted(monthly_rescoring(spark, data_dir, str(tmp_path), [month_end]).collect())
        == all_rows
    )
    assert {
        path.parent.name for path in files_before ^ set(tmp_path.rglob("*.parquet"))
    } == {f"as_of={month_end}"}


@pytest.mark.parametrize("month_ends", [None, [date(2023, 3, 31)]])
def test_rescoring_deletes_snapshot_when_month_has_no_customers(
    spark, data_dir, tmp_path, month_ends
):
    shutil.copyfile(
        f"{data_dir}/saved_models.parquet", tmp_path / "saved_models.parquet"
    )
    lines = [line(1, "1"), line(2, "2", invoice_date="7-Apr-23")]
    write_rows(tmp_path / "invoice_lines.parquet/first.parquet", lines, LINE_SCHEMA)
    assert (
        monthly_rescoring(spark, str(tmp_path), f"{tmp_path}/output")
        .select("as_of")
        .distinct()
        .count()
        == 2
    )
    write_rows(
        tmp_path / "invoice_lines.parquet/late.parquet",
        [line(1, "C1", quantity=-1)],
        LINE_SCHEMA,
    )
    rescored_df = monthly_rescoring(
        spark, str(tmp_path), f"{tmp_path}/output", month_ends
    )
    assert rescored_df.select("as_of").distinct().collect() == [(date(2023, 4, 30),)]
