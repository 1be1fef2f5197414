"""Order-preserving packing of documents into training sequences, with split points chosen by dynamic programming."""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronmap.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    lengths_to_segment_ids,
    concat_ranges,
    broadcast_model,
)
from patronmap.llm.shards import range_partition_by_id, runs
from patronmap.llm.tokens import DocumentEncoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary,"
    " pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and penalties for splitting a document, measured in padding tokens.

    Splitting between documents is free, and splitting between sentences costs `sentence_penalty`. A sentence longer
    than `long_sentence` tokens may also be split every `long_sentence` tokens, at a cost of `truncation_penalty`.
    """

    window: int = 4096
    pad_id: int = 0
    sentence_penalty: int = 32
    truncation_penalty: int = 96
    long_sentence: int = 64

    def __post_init__(self):
        if (
            min(self.window, self.long_sentence) < 1
            or min(self.sentence_penalty, self.truncation_penalty) < 0
        ):
            raise ValueError(
                "Lengths must be positive, and penalties must not be negative"
            )


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    settings: PackingSettings = PackingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens` (excluding padding), `token_ids` and `pieces`.

    `token_ids` holds little-endian uint32 values, padded to the window size unless the token count is a power of two.
    Each piece maps `length` tokens from `start` in a document of `doc_tokens` tokens to `offset` in the sequence.
    Sorted by `sequence_id`, which is not contiguous, the sequences contain every token once, in document id order.

    Each run of about 4 MB of text is packed independently to minimize padding plus penalties; its end wastes about
    half a sequence out of several hundred. A null or empty text encodes to just the end-of-document token. Every row
    is packed: null ids sort first, and rows with the same id are ordered by text. Other columns are ignored.
    """
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)
    is_sentence_end = encoder.sentence_enders()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequence_count = 0
        for run in runs(batches):
            token_ids, offsets = broadcast_encoder.value.encode(run["text"])
            positions, penalties = find_candidate_splits(
                offsets, np.flatnonzero(is_sentence_end[token_ids]) + 1, settings
            )
            splits = np.array(
                find_optimal_splits(
                    positions.tolist(), penalties.tolist(), settings.window
                )
            )
            yield {
                "sequence_id": (run["shard"][0].as_py() << 32)
                + sequence_count
                + np.arange(len(splits) - 1),
                "n_tokens": np.diff(splits),
                "token_ids": [
                    _pad_sequence(token_ids[start:stop], settings)
                    for start, stop in pairwise(splits)
                ],
                "pieces": _build_document_spans(run["doc_id"], offsets, splits),
            }
            sequence_count += len(splits) - 1

    return map_batches(
        range_partition_by_id(documents, id_column, text_column, shard_bytes),
        pack_partition,
        SEQUENCE_SCHEMA,
    )


def find_candidate_splits(
    offsets: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate split positions and their penalties for documents with the given offsets."""
    penalties = np.full(offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = settings.sentence_penalty
    # Keep the end-of-document token with the document's last sentence.
    penalties[offsets[1:] - 1] = -1
    penalties[offsets] = 0
    positions = np.flatnonzero(penalties >= 0)
    step = min(settings.long_sentence, settings.window)
    extra_counts = (np.diff(positions) - 1) // step
    penalties[
        positions[lengths_to_segment_ids(extra_counts)]
        + step * concat_ranges(np.ones_like(extra_counts), extra_counts)
    ] = settings.truncation_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Choose split positions at most `window` apart, including both endpoints, to minimize padding plus penalties.

    The token count is fixed, so charging a full `window` per sequence differs from the padding by a constant. The best
    predecessor is therefore the lowest-cost position within `window`, which a monotonic queue finds in amortized O(1).
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for index in range(1, len(positions)):
        while positions[index] - positions[queue[0]] > window:
            queue.popleft()
        cost = costs[queue[0]] + window + penalties[index]
        costs.append(cost)
        predecessors.append(queue[0])
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _pad_sequence(token_ids: np.ndarray, settings: PackingSettings) -> bytes:
    sequence = np.full(
        len(token_ids) if len(token_ids).bit_count() == 1 else settings.window,
        settings.pad_id,
        "<u4",
    )
    sequence[: len(token_ids)] = token_ids
    return sequence.tobytes()


def _build_document_spans(
    doc_ids: pa.Array, offsets: np.ndarray, splits: np.ndarray
) -> pa.ListArray:
    span_bounds = np.union1d(offsets, splits)
    starts = span_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (offsets, splits)
    )
    fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - offsets[doc_indices],
        "length": np.diff(span_bounds),
        "doc_tokens": np.diff(offsets)[doc_indices],
        "offset": starts - splits[sequence_indices],
    }
    return to_list_array(
        np.searchsorted(span_bounds, splits), pa.record_batch(fields).to_struct_array()
    )
