"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last preserve
their input columns. `run` persists each result to the shared directory, so no stage is recomputed.

Null and empty texts have no language and are dropped by the first stage; later stages treat them as identical texts.
Ids may be null or duplicated, rows may be duplicated, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.llm import (
    decontamination,
    exact_dedup,
    language,
    packing,
    queries,
    simhash,
)
from patronmap.llm.staging import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents, and drop documents that match no language."""
    return language.drop_rejected(docs, queries.fit_corpus_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each connected component."""
    return simhash.drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_DISTANCE
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from documents, and drop documents that are mostly contaminated."""
    return decontamination.remove_contamination(
        docs, queries.read_table(spark, sf_dir, "benchmark"), length_column="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, each with its pieces and their source `doc_ids`."""
    sequences = packing.pack_documents(
        docs, queries.load_document_encoder(queries.PACKED_END_ID)
    )
    return sequences.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, and return the packed sequences."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
