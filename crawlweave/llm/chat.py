"""Apply a chat template to conversations at the token level, producing token ids and a loss mask.

Roles and texts are tokenized separately, and the template's control strings are inserted as reserved ids
beyond the vocabulary. No token spans a segment boundary, and no text can produce a control id. Prefix sums
over the segment lengths give the token positions, and a prefix sum over the trained span boundaries gives the mask.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from crawlweave.functions import sql
from crawlweave.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from crawlweave.llm.encoding import (
    BYTE_BPE,
    ID_TYPE,
    SLICE_BYTES,
    Encoder,
    broadcast_encoder,
)
from crawlweave.llm.rows import TEXT, broadcast_if_small, sanitize_text
from crawlweave.llm.tasks import Batches, Columns, iter_rows, map_batches, chunk_by_size
from crawlweave.session import materialize

PART_CHARS = 4 << 20

# Fixed overhead added to each turn's role and text length when estimating the size of a part.
_TURN_OVERHEAD_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start role role_end text turn_end``.

    The three control strings are assigned the first ids after the vocabulary.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        suffixes = [control[1:] for control in self.controls]
        if (
            len(set(self.controls)) < 3
            or not all(suffixes)
            or "\\" in first_chars
            or {"\\", *first_chars} & set("".join(suffixes))
        ):
            raise ValueError(
                "control strings must differ, have no backslash, and start with marks used nowhere else"
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    @cached_property
    def _lookalike(self) -> re.Pattern:
        """Regex matching the first character of a control string, whether unescaped or escaped any number of times."""
        return re.compile(
            "|".join(
                rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
                for control in self.controls
            )
        )

    def escape(self, text: str) -> str:
        """Insert a backslash into each control string. Already escaped ones get another, so escaping is reversible."""
        return self._lookalike.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"({self._lookalike.pattern})\\", r"\1", text)


def _encode_parts(
    parts: list[list[dict]], template: ChatTemplate, encoder: Encoder
) -> Columns:
    turns = [turn for part in parts for turn in part]
    segments = [
        template.escape(turn[field]) for turn in turns for field in ("role", "text")
    ]
    content_ids, content_offsets = encoder.encode(pa.array(segments, pa.large_string()))

    # The five segments of a turn alternate between a control id and content.
    lengths = np.ones((len(turns), 5), np.int64)
    lengths[:, 1::2] = np.diff(content_offsets).reshape(-1, 2)
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(-1, 5)
    ids = np.empty(offsets[-1], ID_TYPE)
    ids[starts[:, ::2]] = encoder.vocabulary_size + np.arange(3)
    ids[concat_ranges(starts[:, 1::2].ravel(), lengths[:, 1::2].ravel())] = content_ids

    trained_starts = starts[[turn["role"] in template.trained_roles for turn in turns]]
    mask_deltas = np.zeros(len(ids), np.int8)
    mask_deltas[trained_starts[:, 3]] += 1
    mask_deltas[trained_starts[:, 4]] -= 1

    turn_start, role_end, turn_end = template.controls
    rendered_turns = [
        f"{turn_start}{role}{role_end}{text}{turn_end}"
        for role, text in batched(segments, 2)
    ]
    part_offsets = lengths_to_offsets([len(part) for part in parts])
    return {
        "conv_id": [part[0]["conv_id"] for part in parts],
        "text": [
            "".join(rendered_turns[start:end])
            for start, end in zip(part_offsets, part_offsets[1:])
        ],
        "ids": to_binary_array(ids, offsets[5 * part_offsets]),
        "loss_mask": to_binary_array(
            np.cumsum(mask_deltas, dtype=np.int8), offsets[5 * part_offsets]
        ),
    }


def _estimate_turn_size(turn: dict) -> int:
    return len(turn["role"]) + len(turn["text"]) + _TURN_OVERHEAD_CHARS


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str = BYTE_BPE,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) into conv_id, part, whole, text, ids and loss_mask.

    ``ids`` holds little-endian 32-bit token ids. ``loss_mask`` holds one byte per token, set to 1 for the texts
    of the trained roles. A conversation of up to ``part_chars`` characters produces one row with ``whole`` set.
    A longer one is distributed across tasks and split at turn boundaries into rows to be read in ``part`` order.

    Duplicate rows are kept as separate turns. Turns are sorted by ``turn`` (nulls last), with ties broken by
    role and text. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    encoder = broadcast_encoder(turns.sparkSession, tokenizer_file)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        parts = (
            part
            for _, conv_turns in conversations
            for part in chunk_by_size(conv_turns, _estimate_turn_size, part_chars)
        )
        for chunk in chunk_by_size(
            parts, lambda part: sum(map(_estimate_turn_size, part)), SLICE_BYTES
        ):
            yield _encode_parts(chunk, template, encoder.value)

    def format_partitions(partitioned_df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
            "conv_id", "role", "text"
        )
        parts_df = map_batches(
            sorted_df,
            encode_batches,
            "conv_id bigint, text string, ids binary, loss_mask binary",
        )
        part_expr = "0L" if is_whole else "monotonically_increasing_id()"
        return parts_df.selectExpr(
            "conv_id",
            f"{part_expr} AS part",
            f"{is_whole} AS whole",
            "text",
            "ids",
            "loss_mask",
        )

    cleaned_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", f"{sanitize_text('role')} AS role", TEXT
    )
    sort_keys = "conv_id", asc_nulls_last("turn"), "role", "text"
    sizes_df = cleaned_df.groupBy("conv_id").agg(
        *sql.to_aliased_columns(
            size=f"sum(length(role) + length(text) + {_TURN_OVERHEAD_CHARS})"
        )
    )
    long_ids_df = materialize(
        sizes_df.filter(f"size > {part_chars}").selectExpr("conv_id AS long_id"),
        "long-conversations",
    )
    if long_ids_df.isEmpty():
        return format_partitions(cleaned_df.repartition("conv_id"), True)
    long_ids_df = broadcast_if_small(long_ids_df)
    join_condition = expr("conv_id <=> long_id")
    whole_df = format_partitions(
        cleaned_df.join(long_ids_df, join_condition, "left_anti").repartition(
            "conv_id"
        ),
        True,
    )
    return whole_df.union(
        format_partitions(
            cleaned_df.join(
                long_ids_df, join_condition, "left_semi"
            ).repartitionByRange(*sort_keys),
            False,
        )
    )


def _decode_part(
    part: dict, template: ChatTemplate, encoder: Encoder
) -> tuple[list[str], list[str], int]:
    """Decode a part's ids and loss mask into its alternating roles and texts, trained texts and formatted length."""
    ids = np.frombuffer(part["ids"], ID_TYPE)
    mask = np.frombuffer(part["loss_mask"], np.int8)
    control_positions = np.flatnonzero(ids >= encoder.vocabulary_size).reshape(-1, 3)
    content_spans = list(
        zip(
            (control_positions[:, :2] + 1).ravel().tolist(),
            control_positions[:, 1:].ravel().tolist(),
        )
    )
    loss_spans = list(
        batched(np.flatnonzero(np.diff(mask, prepend=0, append=0)).tolist(), 2)
    )
    decoded = {
        span: encoder.tokenizer.decode(ids[slice(*span)].tolist(), False)
        for span in {*content_spans, *loss_spans}
    }
    formatted_chars = sum(len(decoded[span]) for span in content_spans) + len(
        control_positions
    ) * len("".join(template.controls))
    unescaped = {span: template.unescape(text) for span, text in decoded.items()}
    return (
        [unescaped[span] for span in content_spans],
        [unescaped[span] for span in loss_spans],
        formatted_chars,
    )


def audit_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str = BYTE_BPE,
) -> DataFrame:
    """Decode the output of ``format_conversations`` to verify the model input and the training targets.

    Returns one row per conversation: conv_id, n_turns, turns_sha256 (over role, newline, text and newline for
    each turn), loss_chars and loss_sha256 (over the unescaped text selected by the loss mask), and formatted_chars.
    With a lossless tokenizer, such as a byte-level one, these match the same metrics computed on the input.
    """
    encoder = broadcast_encoder(formatted_df.sparkSession, tokenizer_file)

    def decode_batches(batches: Batches) -> Iterator[list[dict]]:
        for parts in batched(iter_rows(batches), 128):
            rows = []
            for part in parts:
                segments, trained_texts, formatted_chars = _decode_part(
                    part, template, encoder.value
                )
                texts = {
                    "turns": "".join(f"{segment}\n" for segment in segments),
                    "loss": "".join(trained_texts),
                }
                rows.append(
                    part
                    | texts
                    | {
                        "n_turns": len(segments) // 2,
                        "formatted_chars": formatted_chars,
                    }
                )
            yield rows

    def decode_where(condition: str) -> DataFrame:
        schema = "conv_id bigint, part bigint, n_turns bigint, turns string, loss string, formatted_chars bigint"
        return map_batches(
            formatted_df.filter(condition).select(
                "conv_id", "part", "ids", "loss_mask"
            ),
            decode_batches,
            schema,
        )

    whole_df = decode_where("whole").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
    # SHA-256 cannot be parallelized, so stream the decoded parts of a long conversation through one task in order.
    sorted_parts_df = (
        decode_where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in whole_df.dtypes)
    return whole_df.union(map_batches(sorted_parts_df, _digest_parts, schema))


def _digest_parts(batches: Batches) -> Iterator[list[dict]]:
    for conv_id, parts in groupby(iter_rows(batches), itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
            row["n_turns"] += part["n_turns"]
            row["loss_chars"] += len(part["loss"])
            row["formatted_chars"] += part["formatted_chars"]
        yield [
            row
            | {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
        ]
