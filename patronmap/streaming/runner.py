"""Read the invoice feed as a stream and run checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patronmap.operators.relational import create_literal_table
from patronmap.sources.files import UNLIMITED_FILE_AGE
from patronmap.sources.keyed import KeyedTable
from patronmap.sources.tables import FEED_COLUMNS, read_declared_columns, to_ddl_schema

BYTES_PER_BATCH = 64 * 2**30


def read_feed(
    spark: SparkSession, path: str, max_bytes_per_trigger: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the feed, including redeliveries, from a Parquet file or a folder that receives new files."""
    read_declared_columns(spark, path, FEED_COLUMNS)
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge=UNLIMITED_FILE_AGE
    )
    # Spark treats a plain path as a folder. A glob matching only that path also works for a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.schema(to_ddl_schema(FEED_COLUMNS)).parquet(
        f"{parent}{separator}{{{name}}}"
    )


def run(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None = None
) -> None:
    """Run a streaming query, resuming from its checkpoint under `folder`.

    The query stops after processing all available data unless a `trigger_interval` such as '1 minute' is set.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{folder}/progress").trigger(
        **trigger
    ).start().awaitTermination()


def run_on_new_lines(
    lines: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    folder: str,
    trigger_interval: str | None = None,
) -> None:
    """Run a stream deduplicated by `line_id`, passing each micro-batch's new lines and ID to `batch_handler`.

    Duplicates can arrive arbitrarily late, so no watermark could evict entries from Spark's state store. Seen
    lines are tracked in a table instead, which also lets tasks drop duplicates before the shuffle.
    """
    seen_lines = KeyedTable(lines.sparkSession, f"{folder}/seen_lines", ["line_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(seen_lines.insert_new(batch_df, batch_id), batch_id)

    run(lines.writeStream.foreachBatch(process_batch), folder, trigger_interval)


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty DataFrame with the stream's schema, used to build the result of a job with no input yet."""
    return create_literal_table(stream.sparkSession, [], stream.schema.toDDL())
