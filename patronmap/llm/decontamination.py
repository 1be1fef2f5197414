"""Benchmark decontamination: detect and remove test set passages in training documents using a suffix automaton.

Benchmark items are broadcast, so the search needs no shuffle and passages shared by many documents
do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.llm.automaton import WindowMatcher
from patronmap.llm.batches import (
    Columns,
    WordSpans,
    with_computed_columns,
    find_words,
    lengths_to_offsets,
    broadcast_model,
)
from patronmap.llm.rows import (
    document_key_from_columns,
    text_col,
    exclude_documents,
    wrap_rows_in_struct,
)
from patronmap.llm.staging import store
from patronmap.operators.relational import with_position

# All non-alphanumeric ASCII characters are word separators.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

CONTAMINATION_SCHEMA = (
    "n_words bigint, hit_words array<int>, item_ids array<string>, longest_match int"
)


@dataclass(frozen=True)
class ContaminationSettings:
    """Match thresholds and benchmark chunk size for contamination detection.

    A window is `window` consecutive words of an item, or the fraction `item_coverage` of its words if that is
    smaller. Items totalling up to `automaton_bytes` are collected and broadcast as one automaton, which needs on the
    order of 100 times their size in memory to build. Larger benchmarks require one pass over the corpus per chunk.
    """

    window: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 4 * 2**20

    def __post_init__(self):
        if self.window < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "A window needs at least one word, and the coverage must be in (0, 1]"
            )


class BenchmarkIndex:
    """Search index over a chunk of benchmark items."""

    def __init__(self, items: pa.Table, settings: ContaminationSettings):
        self.item_ids = items["item_id"].to_pylist()
        words = find_words(items["text"].combine_chunks(), SEPARATORS)
        encoded = pc.dictionary_encode(_words_to_arrow(words))
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_pylist()
        sequences = [symbols[start:stop] for start, stop in pairwise(words.first)]
        self.matcher = WindowMatcher(sequences, settings.window, settings.item_coverage)

    def search(self, texts: pa.Array) -> Columns:
        """Search each text for benchmark matches and return the `CONTAMINATION_SCHEMA` columns."""
        words = find_words(texts, SEPARATORS)
        symbols = np.asarray(
            pc.index_in(_words_to_arrow(words), self.vocabulary).fill_null(-1)
        )
        hits = [[] for _ in texts]
        matched_ids = [set() for _ in texts]
        longest_match = np.zeros(len(texts), np.int32)
        for text_idx, start, stop in _find_candidate_spans(
            symbols >= 0, words.first, self.matcher.least_width
        ):
            positions, item_indices, match_length = self.matcher.find(
                symbols[start:stop].tolist()
            )
            if positions:
                hits[text_idx] += (
                    np.array(positions) + (start - words.first[text_idx])
                ).tolist()
                matched_ids[text_idx].update(
                    self.item_ids[item_idx] for item_idx in item_indices
                )
                longest_match[text_idx] = max(longest_match[text_idx], match_length)
        item_ids = [sorted(ids) for ids in matched_ids]
        return {
            "n_words": np.diff(words.first),
            "hit_words": hits,
            "item_ids": item_ids,
            "longest_match": longest_match,
        }


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its matches against `items`, which must have `item_id` and `text` columns.

    Adds `n_words`; `hit_words`, the zero-based positions of words in any matched window; `item_ids`, the sorted string
    ids of the matched items; and `longest_match`, the word count of the longest match ending in such a window, or 0.

    ASCII letters are lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters. Null and empty
    texts have no words. Items without words never match, duplicate items count once, and a null item id is treated
    as an empty string. Each row is processed independently, regardless of its id.
    """
    empty_matches = {
        "hit_words": F.array().cast("array<int>"),
        "item_ids": F.array().cast("array<string>"),
    }
    matches = wrap_rows_in_struct(
        documents, text=text_col(text_column), **empty_matches, longest_match=F.lit(0)
    )
    for chunk_idx, chunk in enumerate(_chunk_items(items, settings.automaton_bytes)):
        # Materialize between passes so that a task never holds more than one automaton.
        matches = _merge_index_matches(
            store(matches, "leaks") if chunk_idx else matches,
            BenchmarkIndex(chunk, settings),
        )
    added_columns = ["n_words", "hit_words", "item_ids", "longest_match"]
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_columns
    ]
    return matches.select(*passthrough_columns, *added_columns)


def remove_contamination(
    documents: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    max_hit_ratio: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Remove the words matched by `find_contamination`. Documents without a match are returned unchanged.

    Each matched span is replaced with a newline, and `length_column`, if given, is set to the new length. A document
    is dropped if more than `max_hit_ratio` of its words match, or if removing a span creates a new match.
    """
    key = document_key_from_columns(id_column, text_column)
    matches = find_contamination(
        wrap_rows_in_struct(documents, document=key, text=text_col(text_column)),
        items,
        settings,
    )
    contaminated = store(matches.filter("size(hit_words) > 0"), "leaking")
    repairable = contaminated.filter(
        F.size("hit_words") <= max_hit_ratio * F.col("n_words")
    )
    cleaned = store(
        with_computed_columns(
            repairable,
            _remove_spans,
            [F.col("text"), F.col("hit_words")],
            "text string",
        ),
        "mended",
    )
    overrides = {text_column: F.col("text"), length_column: F.length("text")}
    verified = find_contamination(cleaned, items, settings).filter(
        "size(hit_words) = 0"
    )
    columns = [
        overrides.get(field.name, F.col("row")[field.name]).cast(field.dataType)
        for field in documents.schema
    ]
    return exclude_documents(documents, key, contaminated).union(
        verified.select(columns)
    )


def _chunk_items(items: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in one or more chunks, each at most `chunk_bytes` excluding its last item."""
    items = items.select(
        text_col("item_id").alias("item_id"), text_col("text").alias("text")
    )
    size_expr = "octet_length(item_id) + octet_length(text) + 8"
    total_bytes = items.selectExpr(f"nvl(sum({size_expr}), 0)").first()[0]
    if total_bytes <= chunk_bytes:
        yield (
            items.toArrow()
            if total_bytes
            else pa.table({"item_id": [""], "text": [""]})
        )
        return
    positioned_items = store(
        with_position(items, ["item_id", "text"], weight=size_expr), "items"
    )
    for start in range(0, total_bytes, chunk_bytes):
        chunk = positioned_items.filter(
            F.col("position").between(start, start + chunk_bytes - 1)
        ).toArrow()
        if chunk.num_rows:
            yield chunk


def _merge_index_matches(matches: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Merge the matches from one index into the accumulated matches."""
    broadcast_index = broadcast_model(matches.sparkSession, index)
    previous = matches.selectExpr(
        "row", "text", "struct(hit_words, item_ids, longest_match) AS before"
    )
    return with_computed_columns(
        previous,
        lambda texts: broadcast_index.value.search(texts),
        [F.col("text")],
        CONTAMINATION_SCHEMA,
    ).selectExpr(
        "row",
        "text",
        "n_words",
        "sort_array(array_union(before.hit_words, hit_words)) AS hit_words",
        "sort_array(array_union(before.item_ids, item_ids)) AS item_ids",
        "greatest(before.longest_match, longest_match) AS longest_match",
    )


def _words_to_arrow(words: WordSpans) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(words.ends - words.starts)),
        pa.py_buffer(words.data[words.inside]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)


def _find_candidate_spans(
    in_vocab: np.ndarray, word_offsets: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, stop) for each run of at least `min_words` in-vocabulary words.

    An out-of-vocabulary word resets the automaton, so shorter runs cannot match a window.
    """
    continues_run = np.concatenate([[False], in_vocab]) & np.concatenate(
        [in_vocab, [False]]
    )
    continues_run[word_offsets] = False
    starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
    stops = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
    is_candidate = stops - starts >= min_words
    text_indices = np.searchsorted(word_offsets, starts[is_candidate], side="right") - 1
    return zip(
        text_indices.tolist(),
        starts[is_candidate].tolist(),
        stops[is_candidate].tolist(),
    )


def _remove_spans(texts: pa.Array, hit_words: pa.Array) -> Columns:
    words = find_words(texts, SEPARATORS)
    byte_offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)) + 1)
    cleaned_texts = []
    for text, hits, word_offset, byte_offset in zip(
        texts.cast(pa.large_binary()).to_pylist(), hit_words, words.first, byte_offsets
    ):
        hit_indices = np.asarray(hits.values) + word_offset
        is_start = np.diff(hit_indices, prepend=-2) > 1
        starts, ends = (
            words.starts[hit_indices[is_start]] - byte_offset,
            words.ends[hit_indices[np.roll(is_start, -1)]] - byte_offset,
        )
        clean_segments = (
            text[start:stop] for start, stop in zip([0, *ends], [*starts, len(text)])
        )
        cleaned_texts.append(b"\n".join(clean_segments).decode(errors="replace"))
    return {"text": cleaned_texts}
