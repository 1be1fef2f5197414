"""Token id storage in ORC files sorted by document id.

ORC applies integer run-length encoding to the ids. Stripes are read in parallel, and a filter on `doc_id`
prunes files and stripes using min/max statistics, and row groups using the row index and its Bloom filters.

A store is a directory containing `documents` (one ORC file per shard) and `shards` (a small table of start offsets).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmap.functions.rows import aggregate
from patronmap.llm.batches import Columns, to_list_array, map_batches, broadcast_model
from patronmap.llm.shards import range_partition_by_id, runs
from patronmap.llm.tokens import DocumentEncoder

DOCUMENT_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
STRIPE_BYTES = 16 * 2**20
ROW_INDEX_STRIDE = 1000


def write_tokens(
    documents: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize all documents and write them to a new store at `path`. Fails if the store already exists.

    Null or empty text is stored as just the end-of-document id. All rows are kept: null ids sort first, and
    duplicate ids are ordered by text. Other columns are ignored. The shard table is written last, so a readable
    store is always complete.
    """
    spark = documents.sparkSession
    broadcast_encoder = broadcast_model(spark, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in runs(batches):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_list_array(offsets, ids),
            }
            tokens_written += len(ids)

    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
        "orc.create.index": "true",
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded = map_batches(
        range_partition_by_id(documents, id_column, text_column, shard_bytes),
        encode_partition,
        DOCUMENT_SCHEMA,
    )
    encoded.write.options(**orc_options).orc(f"{path}/documents")

    shard_stats = aggregate(
        _read_stored_documents(spark, path).groupBy("shard"),
        first_doc_id="min(doc_id)",
        last_doc_id="max(doc_id)",
        documents="count(*)",
        tokens="sum(n_tokens)",
    )
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_stats.withColumn("start", start_offset).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids` from a store."""
    # Safe to broadcast: at most `shards.MAX_SHARDS` rows with two numeric columns.
    shard_starts = F.broadcast(
        spark.read.orc(f"{path}/shards").select("shard", "start")
    )
    joined = _read_stored_documents(spark, path).join(shard_starts, "shard")
    return joined.selectExpr(
        "doc_id", "start + shard_offset AS start", "n_tokens", "token_ids"
    )


def _read_stored_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).orc(f"{path}/documents")
