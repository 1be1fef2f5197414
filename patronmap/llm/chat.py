"""Tokenise conversations into token ids and a loss mask, encoding each segment separately."""

import base64
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronmap.llm.batches import (
    Columns,
    with_computed_columns,
    to_list_array,
    lengths_to_offsets,
    broadcast_model,
)
from patronmap.llm.rows import id_col, quoted_col, valid_utf8_col

# The GPT-2 pre-tokenisation pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so very long runs are encoded in chunks.
LONG_RUN_CHARS = 1024
LONG_RUN_PATTERN = re.compile(rf"(\S{{{LONG_RUN_CHARS}}}|\s{{{LONG_RUN_CHARS}}})")

TURNS_PER_SECTION = 1024
PART_BYTES = 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the control tokens that wrap each role's text, and which tokens contribute to the loss.

    An unlisted role's name is written between the first two `other_role` tokens, and its text ends with the third.
    The loss covers the text of `learned_roles`, plus their end markers if `learn_to_stop` is set.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self):
        if len(set(self.controls)) < len(self.controls) or any(
            len(text) < 2 or "\\" in text for text in self.controls
        ):
            raise ValueError(
                "Control strings must differ, have two characters or more, and hold no backslash"
            )

    @property
    def controls(self) -> list[str]:
        """All control tokens, ordered by reserved id."""
        return [
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other_role,
        ]

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        r"""Double every backslash and insert one into every control token, so that `</s>` becomes `<\/s>`."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


class ChatCodec:
    """Encodes and decodes chats using a template and a byte-level vocabulary from a tiktoken rank file.

    Ids beyond the vocabulary are reserved for control tokens. Message content never encodes to these ids.
    """

    def __init__(
        self,
        path: str,
        template: ChatTemplate = ChatTemplate(),
        pattern: str = SPLIT_PATTERN,
    ):
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.template = template
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            control: self.first_reserved + i
            for i, control in enumerate(template.controls)
        }
        self.encoding = tiktoken.Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.reserved
        )

    def assemble(self, conversations: pa.ListArray) -> Columns:
        """Encode lists of turns as `input_ids` and `loss_mask`. A turn has three segments: header, text, end marker."""
        turns, template, segments = conversations.flatten(), self.template, []
        roles = turns.field("role").to_pylist()
        for role, text in zip(roles, turns.field("text").to_pylist()):
            markers = [
                self.reserved[marker]
                for marker in template.markers.get(role, template.other_role)
            ]
            header = (
                markers[:1]
                if role in template.markers
                else [markers[0], *self._encode(role), markers[1]]
            )
            segments += [header, self._encode(text), markers[-1:]]
        bounds = lengths_to_offsets([len(segment) for segment in segments])
        loss_turn_starts = 3 * np.flatnonzero(
            [role in template.learned_roles for role in roles]
        )
        mask_deltas = np.zeros(bounds[-1] + 1, np.int8)
        mask_deltas[bounds[loss_turn_starts + 1]] += 1
        mask_deltas[bounds[loss_turn_starts + 2 + template.learn_to_stop]] -= 1
        offsets = bounds[3 * lengths_to_offsets(conversations.value_lengths())]
        ids = np.fromiter(
            (token for segment in segments for token in segment), np.int32, bounds[-1]
        )
        return {
            "input_ids": to_list_array(offsets, ids),
            "loss_mask": to_list_array(offsets, np.cumsum(mask_deltas[:-1]) > 0),
        }

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, keeping control tokens and leaving content escaped."""
        return self.encoding.decode(ids.tolist())

    def turns(self, ids: np.ndarray) -> list[dict[str, str]]:
        """Reconstruct each turn's role and text from token ids alone."""
        roles_by_id = {
            self.reserved[start_marker]: role
            for role, (start_marker, _) in self.template.markers.items()
        }
        control_positions = iter(np.flatnonzero(ids >= self.first_reserved).tolist())
        turns = []
        for start in control_positions:
            role = roles_by_id.get(ids[start])
            if role is None:
                role_start, start = start, next(control_positions)
                role = self.content(ids[role_start + 1 : start])
            turns.append(
                {
                    "role": role,
                    "text": self.content(ids[start + 1 : next(control_positions)]),
                }
            )
        return turns

    def content(self, ids: np.ndarray) -> str:
        """Decode the token ids of complete segments back to the original, unescaped text."""
        return self.template.unescape(self.decode(ids))

    def _encode(self, text: str) -> Sequence[int]:
        chunks = LONG_RUN_PATTERN.split(self.template.escape(text))
        return [
            token for chunk in chunks for token in self.encoding.encode_ordinary(chunk)
        ]


def format_chats(
    turns_df: DataFrame,
    codec: ChatCodec,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenise turns into one row per conversation: `conv_id`, `section`, `part`, `input_ids` and `loss_mask`.

    Very large conversations are split at turn boundaries into several rows, sequenced by `section` and `part`. Each
    range of 1,024 turn numbers is a section that is partitioned separately, and a new part starts every `part_bytes`.

    Turns are ordered by turn number (nulls last), then role and text; duplicates are kept. A null role or text is
    treated as empty. Rows with a null id form one conversation. Other columns are ignored.
    """
    normalised_df = turns_df.select(
        quoted_col(id_column).alias("conv_id"),
        id_col(turn_column).alias("turn"),
        valid_utf8_col(role_column).alias("role"),
        valid_utf8_col(text_column).alias("text"),
    ).withColumn("section", F.expr(f"nvl(turn DIV {TURNS_PER_SECTION}, {2**63 - 1})"))
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    size = F.expr("16L + octet_length(role) + octet_length(text)")
    byte_offset = (
        F.sum(size).over(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )
    parts = normalised_df.withColumn("part", F.floor(byte_offset / part_bytes)).groupBy(
        "conv_id", "section", "part"
    )
    chats_df = parts.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    codec_bc = broadcast_model(turns_df.sparkSession, codec)
    schema = "input_ids array<int>, loss_mask array<boolean>"
    return with_computed_columns(
        chats_df, lambda chats: codec_bc.value.assemble(chats), [F.col("turns")], schema
    ).drop("turns")


def decode_chats(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode `input_ids` and `loss_mask`, adding the `formatted`, `turns` and `loss_text` columns."""
    codec_bc = broadcast_model(formatted_df.sparkSession, codec)

    def decode_batch(input_ids: pa.ListArray, loss_masks: pa.ListArray) -> Columns:
        rows = [np.asarray(ids.values) for ids in input_ids]
        codec = codec_bc.value
        return {
            "formatted": [codec.decode(ids) for ids in rows],
            "turns": [codec.turns(ids) for ids in rows],
            "loss_text": [
                codec.content(ids[np.asarray(mask.values)])
                for ids, mask in zip(rows, loss_masks)
            ],
        }

    schema = "formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    return with_computed_columns(
        formatted_df, decode_batch, [F.col("input_ids"), F.col("loss_mask")], schema
    )
