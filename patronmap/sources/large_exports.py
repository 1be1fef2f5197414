"""Split CSV files of any size into records in parallel.

Spark's text reader splits a file by byte range and only at line feeds, so multi-byte characters stay intact. However,
a line feed may fall inside a quoted field. Lines are therefore grouped into chunks, and each chunk is parsed
speculatively for both initial states: between records and inside quotes. Window aggregates over the results determine
each chunk's actual initial state, the number of preceding records, and whether the whole file is valid UTF-8.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronmap.functions.rows import aggregate, alias_expressions
from patronmap.operators.relational import broadcast_if_small, join_lookup
from patronmap.sources.exports import parse_records, with_header_layout
from patronmap.workspace import materialise

_CHUNK_KEY = ["file_name", "range_start", "piece_no"]
_FILE_WINDOW = "OVER (PARTITION BY file_name)"
_ORDERED_WINDOW_SPEC = "PARTITION BY file_name ORDER BY range_start, piece_no"
_PRECEDING_WINDOW = (
    f"OVER ({_ORDERED_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

# Prefixes that make a chunk parse as starting between records or inside quotes.
_QUOTE_STATE_PREFIXES = {"between": b"", "inside": b'"'}

# Match lines that end inside quotes: one pattern for lines starting outside quotes, one for those starting inside.
_QUOTED_TEXT_PATTERN = '(?:[^"]|"")*'
_FIELD_TAIL_PATTERN = '(?:[^,"][^,]*)?,'
_COMPLETE_FIELDS_PATTERN = f'(?:(?:"{_QUOTED_TEXT_PATTERN}")?{_FIELD_TAIL_PATTERN})*'
_UNCLOSED_QUOTE_PATTERNS = (
    rf'\A{_COMPLETE_FIELDS_PATTERN}"{_QUOTED_TEXT_PATTERN}\z',
    rf'\A(?:{_QUOTED_TEXT_PATTERN}"{_FIELD_TAIL_PATTERN}{_COMPLETE_FIELDS_PATTERN}")?{_QUOTED_TEXT_PATTERN}\z',
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse files like `exports.parse_exports`, from rows of `file_name`, `length`, `range_start` and raw `line`."""
    stats_schema = ", ".join(
        f"{state}_records bigint, {state}_open boolean"
        for state in _QUOTE_STATE_PREFIXES
    )
    schema = f"file_name string, length bigint, range_start bigint, piece_no bigint, content binary, {stats_schema}"
    chunks = materialise(lines.mapInArrow(_combine_lines_into_chunks, schema))
    chunks_with_context = chunks.drop("length").join(
        broadcast_if_small(materialise(_compute_chunk_context(chunks))), _CHUNK_KEY
    )

    # Only headers and the few records that span chunk boundaries are shuffled and reassembled.
    fragments = _split_chunks(
        chunks_with_context.filter("starts_quoted OR ends_quoted OR records_before = 0")
    ).filter("is_part")
    concat_expr = "array_join(sort_array(collect_list(struct(range_start, piece_no, record))).record, '')"
    reassembled = materialise(
        aggregate(
            fragments.groupBy("file_name", "encoding", "record_no"), record=concat_expr
        )
    )
    headers = reassembled.filter("record_no = 0").selectExpr(
        "file_name", "nullif(record, '') AS first_record"
    )
    layouts = with_header_layout(headers, "first_record").drop("first_record")

    records = (
        _split_chunks(chunks_with_context)
        .filter("NOT is_part")
        .select(reassembled.columns)
        .unionByName(reassembled)
    )
    return parse_records(join_lookup(records, layouts, ["file_name"]))


def split_text_into_records(text: bytes) -> pa.BinaryArray:
    """Split large text into records like `exports.extract_records`, regex-matching only lines that contain a quote."""
    data = np.frombuffer(text, np.uint8)
    newline_offsets = np.flatnonzero(data == ord("\n"))
    starts = np.append(0, newline_offsets + 1)
    ends = np.append(
        newline_offsets - (data[np.maximum(newline_offsets - 1, 0)] == ord("\r")),
        len(data),
    )
    quote_line_indices = np.unique(
        np.searchsorted(newline_offsets, np.flatnonzero(data == ord('"')))
    )
    lines = _extract_slices(text, starts[quote_line_indices], ends[quote_line_indices])
    transitions = zip(
        *(
            np.asarray(pc.match_substring_regex(lines, pattern)).tolist()
            for pattern in _UNCLOSED_QUOTE_PATTERNS
        )
    )
    is_quoted = np.fromiter(
        accumulate(
            transitions, lambda state, transition: transition[state], initial=False
        ),
        bool,
    )
    first_line_indices = np.flatnonzero(
        ~is_quoted[np.searchsorted(quote_line_indices, np.arange(len(starts)))]
    )
    starts = starts[first_line_indices]
    ends = ends[np.append(first_line_indices[1:], len(ends)) - 1]
    return _extract_slices(text, starts[starts < ends], ends[starts < ends])


def _extract_slices(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    offsets = pa.array(
        np.append(np.column_stack([starts, ends]), len(text)), pa.int32()
    )
    slices_with_gaps = pa.Array.from_buffers(
        pa.binary(), 2 * len(starts), [None, offsets.buffers()[1], pa.py_buffer(text)]
    )
    return slices_with_gaps.take(np.arange(0, len(slices_with_gaps), 2))


def _combine_lines_into_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one newline-terminated chunk per batch and byte range, with parse stats for both initial quote states."""
    chunk_counter = count()
    for batch in batches:
        key_changes = (
            np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
            for name in ("file_name", "range_start")
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.logical_or(*key_changes)) + 1), batch.num_rows]
        ):
            content = b"\n".join(
                [*batch["line"][start:stop].to_numpy(zero_copy_only=False), b""]
            )
            chunk = batch.select(["file_name", "length", "range_start"])[
                start : start + 1
            ]
            chunk = chunk.append_column(
                "piece_no", [next(chunk_counter)]
            ).append_column("content", [content])
            for state, prefix in _QUOTE_STATE_PREFIXES.items():
                records = split_text_into_records(prefix + content)
                # The last record includes the chunk's trailing line feed only if it has an unclosed quote.
                has_unclosed_quote = len(records) > 0 and records[-1].as_py().endswith(
                    b"\n"
                )
                chunk = chunk.append_column(
                    f"{state}_records", [len(records)]
                ).append_column(f"{state}_open", [has_unclosed_quote])
            yield chunk


def _compute_chunk_context(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's quote state, record offset, file encoding, and BOM and trailing line feed flags."""
    chunk_stats = chunks.selectExpr(
        "* EXCEPT (content)",
        "length(content) AS size",
        "is_valid_utf8(string(content)) AS is_utf8",
    )
    # Each chunk either resets the quote state to a fixed value, preserves it, or toggles it.
    with_parity = chunk_stats.selectExpr(
        "*",
        f"count_if(between_open AND NOT inside_open) {_PRECEDING_WINDOW} % 2 = 1 AS is_flipped",
    )
    last_reset_expr = f"last(if(between_open = inside_open, between_open != is_flipped, NULL), true) {_PRECEDING_WINDOW}"
    quote_states = with_parity.selectExpr(
        "*", f"nvl({last_reset_expr}, false) != is_flipped AS starts_quoted"
    )
    # The reader strips a BOM and chunking may add a trailing line feed. The size difference shows which happened.
    size_diff_expr = f"sum(size) {_FILE_WINDOW} - length"
    context_exprs = {
        "ends_quoted": "if(starts_quoted, inside_open, between_open)",
        "records_before": f"nvl(sum(if(starts_quoted, inside_records - 1, between_records)) {_PRECEDING_WINDOW}, 0)",
        "encoding": f"if(every(is_utf8) {_FILE_WINDOW}, 'utf-8', 'latin1')",
        "lost_mark": f"{size_diff_expr} IN (-3, -2) AND lag(size) OVER ({_ORDERED_WINDOW_SPEC}) IS NULL",
        "gained_line_feed": f"{size_diff_expr} IN (1, -2) AND lead(size) OVER ({_ORDERED_WINDOW_SPEC}) IS NULL",
    }
    return quote_states.selectExpr(
        *_CHUNK_KEY, "starts_quoted", *alias_expressions(context_exprs)
    )


def _split_chunks(chunks: DataFrame) -> DataFrame:
    """Split chunks into numbered records, flagging headers and partial records with `is_part`."""
    passthrough_columns = [
        *_CHUNK_KEY,
        "encoding",
        "starts_quoted",
        "ends_quoted",
        "records_before",
    ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            records = split_text_into_records(
                _transcode_to_utf8(*chunk.to_pylist())
            ).view(pa.string())
            yield chunk.select(passthrough_columns).append_column(
                "records", pa.ListArray.from_arrays([0, len(records)], records)
            )

    return (
        chunks.mapInArrow(
            split_batches,
            f"{chunks.select(passthrough_columns).schema.toDDL()}, records array<string>",
        )
        .selectExpr("*", "size(records) - 1 AS last_place")
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
        )
        # A file with only blank lines has no records but still needs an output row.
        .filter("place IS NOT NULL OR records_before = 0")
        .selectExpr(
            "*", "records_before + nvl(place, 0) - int(starts_quoted) AS record_no"
        )
        .selectExpr(
            *_CHUNK_KEY,
            "encoding",
            "record_no",
            "if(starts_quoted AND place = 0, substring(record, 2), record) AS record",
            "record_no = 0 OR (starts_quoted AND place = 0) OR (ends_quoted AND place = last_place) AS is_part",
        )
    )


def _transcode_to_utf8(chunk: dict) -> bytes:
    """Return a chunk's original content as UTF-8, prefixed with a quote if it starts inside a quoted field."""
    content = chunk["content"][:-1] if chunk["gained_line_feed"] else chunk["content"]
    if chunk["encoding"] == "latin1":
        content = (BOM_UTF8 * chunk["lost_mark"] + content).decode("latin1").encode()
    return b'"' * chunk["starts_quoted"] + content
