"""The signatures, bitmaps and similarities of `shingles`, computed on Arrow batches for a fraction of the CPU time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronmap.functions.rows import aggregate
from patronmap.llm.batches import (
    Columns,
    to_list_array,
    to_code_points,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from patronmap.llm.shingles import BITMAP_WORDS, LineMatchSettings, repartition_by_keys

# Each character expands to several longs, which must stay in the per-core CPU cache across dozens of passes.
HASH_CHUNK_BYTES = 2**17

# Odd constants from the SplitMix64 generator: its increment and its first multiplier.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def signatures(lines: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Return `copies` and LSH `buckets` (one per band) for each distinct `text`, keyed by hashes `high` and `low`."""
    band_columns = [f"band_{band}" for band in range(settings.bands)]
    columns = ["high", "low", *band_columns]

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if bucket_chunks := [
                _compute_lsh_buckets(chunk["text"], settings)
                for chunk in slice_batches([batch], HASH_CHUNK_BYTES)
            ]:
                yield dict(
                    zip(
                        columns,
                        [batch["high"], batch["low"], *np.hstack(bucket_chunks)],
                    )
                )

    signatures_df = map_batches(
        lines.select("high", "low", "text"),
        compute_signatures,
        ", ".join(f"{name} bigint" for name in columns),
    )
    buckets = f"array({', '.join(f'min({band})' for band in band_columns)})"
    return aggregate(
        signatures_df.groupBy("high", "low"), copies="count(*)", buckets=buckets
    )


def bitmaps(texts: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """For each `line`, count the distinct `shingles` of its `text` and build a `bitmap` in which each flips one bit."""
    num_bits = 64 * BITMAP_WORDS

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, HASH_CHUNK_BYTES):
            hashes, offsets = _hash_shingles(batch["text"], settings.shingle_chars)
            hash_sets = list(_distinct(hashes.view(np.int64), offsets))
            parity_bits = np.concatenate(
                [
                    np.bincount(hash_set % num_bits, minlength=num_bits) & 1
                    for hash_set in hash_sets
                ]
            )
            bitmap_words = to_list_array(
                BITMAP_WORDS * np.arange(len(hash_sets) + 1),
                np.packbits(parity_bits).view(np.int64),
            )
            yield {
                "line": batch["line"],
                "shingles": list(map(len, hash_sets)),
                "bitmap": bitmap_words,
            }

    schema = "line bigint, shingles bigint, bitmap array<bigint>"
    return map_batches(
        repartition_by_keys(texts.select("line", "text"), "line"),
        compute_bitmaps,
        schema,
    )


def similarities(pair_lines: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Compute the Jaccard `similarity` over all shingles of lines `a` and `b`, given one `text` row per `line`.

    Shingles are compared by their 64-bit hashes.
    """

    def compute_jaccard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, HASH_CHUNK_BYTES):
            hashes, offsets = _hash_shingles(
                batch["texts"].flatten(), settings.shingle_chars
            )
            set_sizes, union_sizes = (
                np.array(list(map(len, _distinct(hashes, bounds))))
                for bounds in (offsets, offsets[::2])
            )
            yield {
                "a": batch["a"],
                "b": batch["b"],
                "similarity": (set_sizes[::2] + set_sizes[1::2] - union_sizes)
                / union_sizes,
            }

    pairs = aggregate(
        repartition_by_keys(pair_lines, "a", "b").groupBy("a", "b"),
        texts="collect_list(text)",
    )
    return map_batches(pairs, compute_jaccard, "a bigint, b bigint, similarity double")


def _hash_shingles(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all lines and their per-line offsets. Short lines are padded with newlines."""
    padded = pc.utf8_rpad(lines, width, "\n")
    code_points = to_code_points(padded)[0].astype(np.uint64)
    hashes = code_points.copy()
    for shift in range(1, width):
        hashes *= HASH_BASE
        hashes[:-shift] += code_points[shift:]
    # Counting its trailing separator space, a line has `width` positions too close to its end to start a shingle.
    lengths = np.asarray(pc.utf8_length(padded)) + 1
    invalid_starts = concat_ranges(
        np.cumsum(lengths) - width, np.full(len(lengths), width)
    )
    return _mix_bits(np.delete(hashes, invalid_starts)), lengths_to_offsets(
        lengths - width
    )


def _compute_lsh_buckets(lines: pa.Array, settings: LineMatchSettings) -> np.ndarray:
    """Return a matrix of LSH buckets with one row per band and one column per line."""
    hashes, offsets = _hash_shingles(lines, settings.shingle_chars)
    buckets = np.outer(
        np.arange(settings.bands, dtype=np.uint64), np.full(len(lines), HASH_BASE)
    )
    # Rows within a band have independent ranks. Each band's XOR mask starts the ordering elsewhere in the rank range.
    masks = [
        np.uint32(band * 2**32 // settings.bands) for band in range(settings.bands)
    ]
    for _ in range(settings.band_size):
        hashes *= MIX_MULTIPLIER
        ranks = (hashes >> 32).astype(np.uint32)
        buckets = _mix_bits(
            buckets
            ^ np.array(
                [np.minimum.reduceat(ranks ^ mask, offsets[:-1]) for mask in masks]
            )
        )
    return buckets.view(np.int64)


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        sorted_hashes = np.sort(hashes[start:stop])
        yield np.append(
            sorted_hashes[0], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits in place. The mapping is bijective, so it introduces no collisions."""
    values ^= values >> 32
    values *= MIX_MULTIPLIER
    values ^= values >> 29
    return values
