"""Queries that run the corpus operators with production settings on the tables in a data directory.

When an operator's output is large, its query reports counts and digests of that output, which are enough to
compare two runs or to audit a copy.
"""

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.llm import (
    chat,
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    packing,
    quality,
    simhash,
)
from patronmap.llm.batches import (
    SLICE_ROWS,
    Columns,
    with_computed_columns,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from patronmap.llm.staging import store
from patronmap.llm.token_store import read_tokens, write_tokens
from patronmap.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from patronmap.llm.url_filter import apply_url_rules
from patronmap.operators.relational import create_literal_table
from patronmap.sources.tables import table_path
from patronmap.workspace import output_path

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
STORED_END_ID = 1
PACKED_END_ID = 2

SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
QUALITY_THRESHOLD = 0.7

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def load_document_encoder(
    end_id: int, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    """Load the document encoder used for the token store and sequence packing."""
    return DocumentEncoder(
        resolve_tokenizer_path(DOCUMENT_TOKENIZER, tokenizer_dir), end_id, by_word=True
    )


def fit_corpus_language_model(documents: DataFrame) -> language.LanguageModel:
    """Fit the language identification model on two thirds of the documents, holding out the rest for evaluation."""
    return language.fit_language_model(documents.filter(~in_fold(3, 1)))


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, decode them from their token ids and loss mask, and return counts and digests for each.

    `turns_sha256` covers the role, a newline, the text and a newline of each turn. `loss_chars` and `loss_sha256`
    describe the text under the loss mask, and `formatted_chars` is the text length including control strings.
    """
    codec = chat.ChatCodec(resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir))
    parts = chat.decode_chats(chat.format_chats(turns, codec), codec).selectExpr(
        "conv_id",
        "section",
        "part",
        "turns",
        "loss_text",
        "length(formatted) AS formatted_chars",
    )
    return map_batches(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "section", "part"),
        _digest_conversations,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier corpus lines removed."""
    return line_dedup.remove_duplicate_lines(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    decisions = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score` and `predicted` label. Training excludes the `held_out` documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    features_df = store(
        quality.with_text_statistics(documents).drop("text"), "statistics"
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .filter(~in_fold(4, 2))
        .distinct()
    )
    scored = quality.with_quality_score(
        features_df, quality.fit_quality_model(features_df.join(labels, "doc_id"))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to the ORC store `tokens`, then read back each document's location, length and CRC-32."""
    path = output_path(spark, output_dir, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        load_document_encoder(STORED_END_ID, tokenizer_dir),
        path,
    )
    return with_computed_columns(
        read_tokens(spark, path),
        _compute_crc32s,
        [F.col("token_ids")],
        "ids_crc32 bigint",
    ).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the minimum id in its connected component."""
    groups = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SIMHASH_SHINGLE_WORDS,
        SIMHASH_DISTANCE,
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity score and low-confidence rejection flag."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.with_language(
        documents, fit_corpus_language_model(documents)
    )
    return predictions.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule from `URL_RULES` and verdict. Unmatched pages are allowed."""
    rules = create_literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with the CRC-32 of its packed token ids."""
    encoder = load_document_encoder(PACKED_END_ID, tokenizer_dir)
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), encoder
    )
    return sequences.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(token_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _compute_crc32s(token_ids: pa.ListArray) -> Columns:
    ids = np.asarray(token_ids.flatten()).astype("<u4")
    offsets = lengths_to_offsets(token_ids.value_lengths())
    return {
        "ids_crc32": [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)]
    }


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (part for batch in slice_batches(batches) for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, SLICE_ROWS):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    """Hash a conversation with one part in memory at a time. SHA-256 is sequential, so parts must be in order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        counts["n_turns"] += len(part["turns"])
        counts["loss_chars"] += len(part["loss_text"])
        counts["formatted_chars"] += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
