"""Exact deduplication, using a three-stage salted aggregation to avoid skew from large duplicate groups."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.rows import aggregate
from patronmap.llm.batches import Columns, map_batches
from patronmap.llm.rows import (
    document_key,
    id_col,
    apply_dedup_decisions,
    document_key_from_columns,
    text_col,
)
from patronmap.llm.staging import store
from patronmap.operators.relational import join_lookup

# Split a digest with n rows into sqrt(n / 16) salted groups, so both later stages handle O(sqrt(n)) rows per group.
SALT_COUNT_EXPR = "ceil(sqrt(rows / 16))"


def sha256(text: Column) -> Column:
    """Return the 32-byte binary SHA-256 digest of a text column."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, the text `digest` and the `document` key for each input row.

    Texts are compared byte for byte, with null treated as empty. The largest id in each duplicate group is kept.
    Duplicates are aggregated within each batch, then by digest and salt, then across salts. Every stage also groups
    by the full text, so the digest only affects partitioning and hash collisions cannot merge different texts. Rows
    with a unique digest have no duplicates and skip the last two stages.

    Identical rows are all counted and get the same result. Null ids rank lowest; if a group has only
    null ids, `keep_id` is null and its rows are marked `kept`. Other columns are ignored.
    """
    text = text_col(text_column).cast("binary")
    texts = documents.select(
        id_col(id_column).alias("doc_id"),
        text.alias("text"),
        digest(text).alias("digest"),
    )
    aggregated = aggregate(
        texts.groupBy("digest"),
        rows="count(*)",
        doc_id="max(doc_id)",
        text_hash="max(xxhash64(text))",
    )
    digest_counts = store(aggregated, "digests")
    singletons = digest_counts.filter("rows = 1").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "digest", "text_hash"
    )
    return singletons.unionByName(
        _resolve_duplicate_groups(
            texts, digest_counts.filter("rows > 1").select("digest", "rows")
        )
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id AS kept"),
        "digest",
        document_key(F.col("doc_id"), F.col("text_hash")).alias("document"),
    )


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return exactly one row per distinct text, as selected by `find_exact_duplicates`."""
    decisions = find_exact_duplicates(documents, id_column, text_column)
    return apply_dedup_decisions(
        documents, document_key_from_columns(id_column, text_column), decisions
    )


def _resolve_duplicate_groups(
    texts: DataFrame, duplicate_digests: DataFrame
) -> DataFrame:
    """Return deduplication decisions for rows whose digest occurs more than once."""
    schema = (
        f"digest {dict(texts.dtypes)['digest']}, text binary, members array<bigint>"
    )
    merged = join_lookup(
        map_batches(texts, _merge_batches, schema), duplicate_digests, ["digest"]
    )
    salt_expr = f"pmod(xxhash64(array_max(members)), {SALT_COUNT_EXPR}) AS salt"
    batch_groups = store(
        merged.selectExpr("digest", salt_expr, "text", "members"), "local-winners"
    )

    salted_keys = ["digest", "salt", "text"]
    salted_groups = aggregate(
        batch_groups.groupBy(salted_keys),
        winner="max(array_max(members))",
        rows="sum(size(members))",
    )
    text_window = Window.partitionBy("digest", "text")
    group_decisions = salted_groups.select(
        *salted_keys,
        F.max("winner").over(text_window).alias("keep_id"),
        F.sum("rows").over(text_window).alias("group_size"),
    )
    return batch_groups.join(group_decisions, salted_keys).selectExpr(
        "keep_id",
        "group_size",
        "digest",
        "xxhash64(text) AS text_hash",
        "explode(members) AS doc_id",
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["digest", "text"], use_threads=False)
            .aggregate([("doc_id", "list")])
        )
        for chunk in groups.to_batches():
            yield {
                "digest": chunk["digest"],
                "text": chunk["text"],
                "members": chunk["doc_id_list"],
            }
