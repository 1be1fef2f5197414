"""Deterministic range partitioning of a corpus by id into shards of roughly equal byte size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.llm.batches import Columns, with_computed_columns, broadcast_model
from patronmap.llm.rows import id_col, text_col, valid_utf8_col
from patronmap.llm.staging import store
from patronmap.operators.relational import with_position

# Per-row overhead added to the text size, so that empty texts also count towards shard size.
ROW_BYTES = 32

RUN_BYTES = 4 * 2**20
TARGET_SHARD_BYTES = 512 * 2**20
MIN_SHARDS = 48

# Shard size grows to keep the shard count within this limit, which caps the list of boundary ids at 8 MB.
MAX_SHARDS = 2**20


def range_partition_by_id(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return `shard`, `doc_id` and `text`, with shard n in partition n. Texts are shuffled once.

    Null ids sort first, and rows with the same id share a shard and are sorted by text. Unlike Spark's sampled ranges,
    the boundaries come from exact cumulative sums, so shards are reproducible and long texts cannot skew them.
    """
    size = (F.octet_length(text_col(text_column)).cast("bigint") + ROW_BYTES).alias(
        "size"
    )
    sizes = store(documents.select(id_col(id_column).alias("doc_id"), size), "sizes")
    total_bytes = sizes.selectExpr("nvl(sum(size), 0)").first()[0]
    shard_bytes = shard_bytes or min(
        max(total_bytes // MIN_SHARDS + 1, RUN_BYTES), TARGET_SHARD_BYTES
    )
    shard = F.expr(f"position DIV {max(shard_bytes, total_bytes // MAX_SHARDS + 1)}")
    shard_min_ids = (
        with_position(sizes, ["doc_id", "size"], weight="size")
        .groupBy(shard)
        .agg(F.min("doc_id").alias("doc_id"))
    )
    boundaries = np.unique(
        shard_min_ids.select("doc_id").toArrow()["doc_id"].drop_null().to_numpy()
    )[1:]
    broadcast_boundaries = broadcast_model(documents.sparkSession, boundaries)

    def assign_shards(ids: pa.Array) -> Columns:
        return {
            "shard": np.searchsorted(
                broadcast_boundaries.value,
                np.asarray(ids.fill_null(-(2**63))),
                side="right",
            )
        }

    texts = documents.select(
        id_col(id_column).alias("doc_id"), valid_utf8_col(text_column).alias("text")
    )
    sharded_df = with_computed_columns(
        texts, assign_shards, [F.col("doc_id")], "shard int"
    )
    return sharded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("doc_id", "text")


def runs(
    batches: Iterable[pa.RecordBatch], run_bytes: int = RUN_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a shard's rows into runs of about `run_bytes` of `text`, independent of Spark's batch boundaries."""
    buffered, bytes_seen = [], 0
    for batch in batches:
        byte_offsets = np.cumsum(
            np.append(
                bytes_seen, np.asarray(pc.binary_length(batch["text"])) + ROW_BYTES
            )
        )
        start, bytes_seen = 0, byte_offsets[-1]
        for stop in np.flatnonzero(np.diff(byte_offsets // run_bytes)) + 1:
            yield pa.concat_batches([*buffered, batch[start:stop]])
            buffered, start = [], stop
        if start < batch.num_rows:
            buffered.append(batch[start:])
    if buffered:
        yield pa.concat_batches(buffered)
