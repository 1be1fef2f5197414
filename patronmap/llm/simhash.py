"""Near-duplicate document detection with SimHash. The search is exact: no fingerprint match is missed."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.rows import aggregate
from patronmap.llm.batches import (
    Columns,
    with_computed_columns,
    find_words,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from patronmap.llm.gray_index import GrayIndex
from patronmap.llm.rows import (
    apply_dedup_decisions,
    document_key_from_columns,
    text_col,
)
from patronmap.llm.staging import store
from patronmap.llm.union_find import union_edges, with_root
from patronmap.operators.relational import join_lookup, with_position
from patronmap.workspace import parallelism

WHITE_SPACE = b" \t\n\v\f\r"
HASH_SEED = 42
SHINGLES_PER_STEP = 2**16

TARGET_GROUP_SIZE = 256
CELL_SIZE = 4096


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add `fingerprint`, a 64-bit SimHash with the bits that are set in the XXH64 of over half of the text's shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A shingle is `shingle_words` words joined by
    spaces; duplicates are counted. A text with fewer words is a single shingle, and one with no words gets 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {"fingerprint": _majority_bits(*_hash_shingles(texts, shingle_words))}

    return with_computed_columns(
        documents, compute_fingerprints, [text_col(text_column)], "fingerprint bigint"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `kept` and the `document` key for each input row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. `component_id` is the
    minimum id in the connected component, and the document with that id is `kept`; a text hash breaks ties. Null ids
    sort last. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows get the same
    result, and other columns are ignored.
    """
    keyed_df = documents.select(
        document_key_from_columns(id_column, text_column).alias("document"),
        text_col(text_column).alias("text"),
    )
    fingerprints_df = store(
        with_fingerprints(keyed_df, shingle_words).drop("text"), "fingerprints"
    )
    roots_df = with_root(
        fingerprints_df,
        union_edges(find_fingerprint_edges(fingerprints_df, max_distance)),
        "fingerprint",
    )
    components = aggregate(
        roots_df.groupBy("root"), first="min(document)", rows="count(*)"
    ).filter("rows > 1")
    joined_df = join_lookup(
        roots_df, store(components.drop("rows"), "groups"), ["root"], "left"
    )
    return joined_df.selectExpr(
        "document.doc_id",
        "fingerprint",
        "nvl(first, document).doc_id AS component_id",
        "nvl(first, document) = document AS kept",
        "document",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: the one with the minimum id."""
    decisions = find_near_duplicates(
        documents, shingle_words, max_distance, id_column, text_column
    )
    return apply_dedup_decisions(
        documents, document_key_from_columns(id_column, text_column), decisions
    )


def find_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return `fingerprint` edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    Spark distributes the top level of the index. Fingerprints are grouped by blocks of bits, chosen so that near
    duplicates share at least one group. A group larger than `cell_size` is split into cells in Gray code order, and
    two cells are compared only if their constant bits are within `max_distance`. Tasks index each candidate cell
    pair and return a spanning forest.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits")
    distinct_df = store(
        _with_gray_rank(fingerprints_df.select("fingerprint").distinct()),
        "distinct-fingerprints",
    )
    masks = F.array(
        [
            F.lit(mask).cast("bigint")
            for mask in build_block_masks(max_distance, distinct_df.count())
        ]
    )
    entries = distinct_df.select("*", F.explode(masks).alias("mask")).withColumn(
        "bits", F.expr("fingerprint & mask")
    )
    partition_keys = ["mask", "bits", "first_cell", "second_cell"]
    partitioned_df = _explode_cell_pairs(entries, max_distance, cell_size).repartition(
        parallelism(fingerprints_df.sparkSession), *partition_keys
    )
    candidate_groups = aggregate(
        partitioned_df.groupBy(partition_keys), ranks="sort_array(collect_list(rank))"
    ).filter("size(ranks) > 1")

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            ranks = np.asarray(batch["ranks"].flatten()).view(np.uint64)
            roots = GrayIndex(
                ranks, lengths_to_offsets(batch["ranks"].value_lengths())[:-1]
            ).components(max_distance)
            fingerprints = (ranks ^ (ranks >> 1)).view(np.int64)
            min_fingerprints = fingerprints.copy()
            np.minimum.at(min_fingerprints, roots, fingerprints)
            non_min_indices = np.flatnonzero(fingerprints != min_fingerprints[roots])
            yield {
                "a": min_fingerprints[roots[non_min_indices]],
                "b": fingerprints[non_min_indices],
            }

    return map_batches(
        candidate_groups.select("ranks"), compute_edges, "a bigint, b bigint"
    )


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` are equal under at least one mask.

    Out of `max_distance` + k blocks of bits, at least k must match. A larger k gives more masks but smaller groups.
    """
    group_sizes = {
        k: num_fingerprints / 2 ** (64 * k / (max_distance + k)) for k in (1, 2)
    }
    blocks_per_mask = next(
        (k for k, size in group_sizes.items() if size <= TARGET_GROUP_SIZE), 3
    )
    num_blocks = max_distance + blocks_per_mask
    blocks = [
        2 ** (64 * (block + 1) // num_blocks) - 2 ** (64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(blocks, blocks_per_mask)
    ]


def _with_gray_rank(fingerprints_df: DataFrame) -> DataFrame:
    """Add `rank`, each fingerprint's index in the Gray code sequence. A signed sort only rotates that cyclic order."""
    fingerprints_df = fingerprints_df.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints_df = fingerprints_df.withColumn(
            "rank", F.expr(f"rank ^ (rank >>> {shift})")
        )
    return fingerprints_df


def _explode_cell_pairs(
    entries: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Emit each entry once per candidate cell pair that it belongs to. Most groups consist of cell 0 only."""
    group_keys = ["mask", "bits"]
    single_cell_columns = {
        "first_cell": F.lit(0).cast("bigint"),
        "second_cell": F.lit(0).cast("bigint"),
    }
    oversized_groups = store(
        entries.groupBy(group_keys)
        .count()
        .filter(F.col("count") > cell_size)
        .select(group_keys),
        "crowded",
    )
    if oversized_groups.isEmpty():
        return entries.withColumns(single_cell_columns)
    ordered_entries = with_position(
        join_lookup(entries, oversized_groups, group_keys, "left_semi"),
        ["rank"],
        group_keys,
    )
    cell_entries = store(
        ordered_entries.withColumn("cell", F.expr(f"position DIV {cell_size}")), "cells"
    )
    cell_summaries = aggregate(
        cell_entries.groupBy(*group_keys, "cell"),
        shared="~(bit_and(fingerprint) ^ bit_or(fingerprint))",
        pattern="bit_and(fingerprint)",
    )
    left, right = (
        cell_summaries.selectExpr(
            *group_keys, f"struct(cell, shared, pattern) AS {side}"
        )
        for side in "xy"
    )
    candidate_pairs = left.join(right, group_keys).filter(
        f"x.cell <= y.cell AND bit_count((x.pattern ^ y.pattern) & x.shared & y.shared) <= {max_distance}"
    )
    explode_expr = "explode(array_distinct(array(x.cell, y.cell))) AS cell"
    pairs_by_cell = candidate_pairs.selectExpr(
        *group_keys, "x.cell AS first_cell", "y.cell AS second_cell", explode_expr
    )
    unsplit_entries = join_lookup(
        entries, oversized_groups, group_keys, "left_anti"
    ).withColumns(single_cell_columns)
    return unsplit_entries.unionByName(
        cell_entries.join(pairs_by_cell, [*group_keys, "cell"]).select(
            unsplit_entries.columns
        )
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the number of shingles per text."""
    words = find_words(texts, WHITE_SPACE)
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    normalized = words.data[words.inside | np.roll(words.inside, 1)]
    normalized[word_offsets[1:] - 1] = ord(" ")
    word_counts = np.diff(words.first)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.first[:-1], shingle_counts)
    bounds = zip(
        word_offsets[first_words].data,
        (word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1).data,
    )
    content = normalized.tobytes()
    digest = xxhash.xxh64_intdigest
    return (
        np.fromiter(
            (digest(content[start:end], HASH_SEED) for start, end in bounds),
            "<u8",
            len(first_words),
        ),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros((len(shingle_counts), 64), np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(
            hashes[start : start + SHINGLES_PER_STEP].view(np.uint8)
        ).reshape(-1, 64)
        chunk_offsets = np.clip(offsets - start, 0, len(bits))
        text_indices = np.flatnonzero(np.diff(chunk_offsets))
        for text_index, text_start, text_stop in zip(
            text_indices, chunk_offsets[text_indices], chunk_offsets[text_indices + 1]
        ):
            bit_counts[text_index] += bits[text_start:text_stop].sum(
                axis=0, dtype=np.int32
            )
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8")
