"""Streaming jobs that append clean invoice lines to a table and quarantine unparseable records."""

from pyspark.sql import DataFrame

from patronmap.operators.cleaning import (
    IS_CLEAN,
    IS_UNDATED_SALE,
    clean_lines,
    parse_lines,
)
from patronmap.operators.relational import create_literal_table
from patronmap.sources import exports
from patronmap.sources.files import exists, write_table
from patronmap.sources.keyed import KeyedTable
from patronmap.sources.landing import LandingFolder
from patronmap.streaming.runner import create_empty_batch, run


def ingest_exports(
    landing: LandingFolder, folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Parse and clean incoming CSV exports of any size exactly once, and return all valid lines ingested so far.

    Each micro-batch overwrites `lines/batch=N`, partitioned into `outcome=kept` and `outcome=quarantined`, so each
    file is parsed once and replays are idempotent. Hidden files are reported by the next micro-batch.
    """
    spark, path = landing.spark, f"{folder}/lines"
    skipped_files = KeyedTable(spark, f"{folder}/passed_over", ["file_name"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        newly_skipped = skipped_files.insert_new(landing.passed_over(), batch_id)
        parsed = landing.parse_arrivals(batch_df).unionByName(
            newly_skipped, allowMissingColumns=True
        )
        write_table(
            _with_outcome(parsed), f"{path}/batch={batch_id}", partition_by=["outcome"]
        )

    run(
        landing.arrivals().writeStream.foreachBatch(process_batch),
        folder,
        trigger_interval,
    )
    empty_df = create_literal_table(
        spark, [], "file_name string, length bigint, content binary"
    )
    lines = _with_outcome(exports.parse_exports(empty_df))
    if exists(spark, path):
        lines = spark.read.schema(lines.schema).parquet(path).select(lines.columns)
    return lines.filter("outcome = 'kept'").drop("outcome", "reason", "bad_value")


def clean_feed(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append clean feed lines to `lines` and undated sales to `quarantine`, deduplicated by `line_id`.

    Return all clean lines ingested so far.
    """
    clean_table = KeyedTable(feed.sparkSession, f"{folder}/lines", ["line_id"])
    quarantine_table = KeyedTable(
        feed.sparkSession, f"{folder}/quarantine", ["line_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean_table.insert_new(clean_lines(batch_df), batch_id)
        quarantine_table.insert_new(batch_df.filter(IS_UNDATED_SALE), batch_id)

    run(feed.writeStream.foreachBatch(process_batch), folder, trigger_interval)
    return clean_table.read() or clean_lines(create_empty_batch(feed))


def _with_outcome(parsed: DataFrame) -> DataFrame:
    outcome_expr = f"""CASE WHEN {exports.IS_ACCEPTED} AND {IS_CLEAN} THEN array('kept')
                        WHEN reason IS NOT NULL THEN array('quarantined') END"""
    # Use explode to drop rows with no outcome. Spark would push a filter down and evaluate the validation twice.
    classified = exports.reject_undated(parsed).selectExpr(
        "*", f"explode({outcome_expr}) AS outcome"
    )
    return parse_lines(classified.drop(*exports.FILE_METADATA_COLUMNS))
