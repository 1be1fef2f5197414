"""Helpers for reading, keying and filtering the rows of a document table with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.llm.staging import store
from patronmap.operators.relational import broadcast_if_small


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def id_col(name: str) -> Column:
    """Return an id column cast to bigint."""
    return quoted_col(name).cast("bigint")


def text_col(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def valid_utf8_col(name: str) -> Column:
    """Return `text_col` with invalid UTF-8 bytes replaced by U+FFFD, for character-level processing."""
    return F.make_valid_utf8(text_col(name))


def document_key(doc_id: Column, text_hash: Column) -> Column:
    """Build the join key between a decision and its row. It includes a text hash, so ids may be null or duplicated."""
    return F.struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def document_key_from_columns(id_column: str, text_column: str) -> Column:
    """Build the `document_key` from the id and text columns. Keys sort by id, nulls last."""
    return document_key(id_col(id_column), F.xxhash64(text_col(text_column)))


def wrap_rows_in_struct(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest the existing columns in a `row` struct and add `columns` alongside it, avoiding name collisions."""
    return documents.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def exclude_documents(
    documents: DataFrame, key: Column, excluded_df: DataFrame
) -> DataFrame:
    """Anti-join the documents on `key` against the `document` column of the staged table `excluded_df`."""
    excluded_keys = broadcast_if_small(excluded_df.select("document"))
    return (
        wrap_rows_in_struct(documents, document=key)
        .join(excluded_keys, "document", "left_anti")
        .select("row.*")
    )


def apply_dedup_decisions(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Filter documents using one decision (`document`, `kept`) per row, deduplicating kept rows by id and text.

    Only dropped or duplicated keys are joined back, so texts are not shuffled as long as there are few such keys.
    """
    key_summary = decisions.groupBy("document").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = store(
        key_summary.filter("NOT kept OR rows > 1"), "exceptions"
    )
    unique_rows = exclude_documents(documents, key, dropped_or_duplicated)
    duplicate_keys = dropped_or_duplicated.filter("kept").select("document")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = wrap_rows_in_struct(documents, document=key).join(
        broadcast_if_small(duplicate_keys), "document", "left_semi"
    )
    return unique_rows.union(
        duplicate_rows.dropDuplicates(["document"]).select("row.*")
    )
