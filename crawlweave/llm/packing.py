"""Pack documents into training sequences using sum-of-squares online bin packing.

A histogram counts the open windows at each fill level. Each document is assigned to the level that
minimizes the sum of squared counts, which keeps gaps of many sizes available for later documents
to fill exactly. Each partition is packed independently, so there is no shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlweave.llm.encoding import BYTE_BPE, ID_TYPE, SLICE_BYTES, broadcast_encoder
from crawlweave.llm.rows import DOC_ID, TEXT
from crawlweave.llm.tasks import Batches, map_batches, slice_batches

# Maximum total capacity of a task's open windows, in tokens. This bounds memory usage.
_OPEN_TOKENS = 1 << 24

_SEQUENCES_SCHEMA = """n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def _fill(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


class OpenWindows:
    """The partially filled windows of one stream, indexed by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.total = 0
        self._at_level: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the level where ``length`` tokens minimize the sum of squares; 0 is a new window. Ties go to the fullest."""
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        cost_delta = 2 * (target_counts - source_counts + 1)
        # Empty and full windows do not contribute to the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        if level + len(piece.ids) == self.capacity:
            return window
        self._put(window, level + len(piece.ids))
        return None

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.total -= 1
        return self._at_level[level].pop()

    def _put(self, window: Window, level: int) -> None:
        self.counts[level] += 1
        self.total += 1
        self._at_level[level].append(window)

    def close_fullest(self, top_up: bool) -> Window:
        """Remove and return the fullest window. With ``top_up``, fill its gap by splitting up the emptiest windows."""
        window = self._take(np.flatnonzero(self.counts)[-1])
        gap = self.capacity - _fill(window)
        while top_up and self.total and gap:
            source_window = self._take(level := np.flatnonzero(self.counts)[0])
            head, tail = source_window.pop().cut(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(tail.ids):
                source_window.append(tail)
            if source_window:
                self._put(source_window, level - len(head.ids))
        return window


def pack_stream(
    documents: Iterable[Piece], capacity: int, top_up: bool
) -> Iterator[Window]:
    """Pack whole documents into windows. An oversized document is split into full windows and its remainder is packed."""
    windows = OpenWindows(capacity)
    for remainder in documents:
        while len(remainder.ids) > capacity:
            head, remainder = remainder.cut(capacity)
            yield [head]
        # Copy the ids, since a view would keep the whole batch's array in memory while the window is open.
        if full_window := windows.place(remainder._replace(ids=remainder.ids.copy())):
            yield full_window
        if windows.total * capacity > _OPEN_TOKENS:
            yield windows.close_fullest(top_up)
    while windows.total:
        yield windows.close_fullest(top_up)


def _window_to_row(window: Window) -> dict:
    pieces, offset = [], 0
    for doc_id, doc_tokens, start, ids in window:
        pieces.append(
            {
                "doc_id": doc_id,
                "start": start,
                "length": len(ids),
                "doc_tokens": doc_tokens,
                "offset": offset,
            }
        )
        offset += len(ids)
    return {
        "n_tokens": offset,
        "ids": b"".join(piece.ids.tobytes() for piece in window),
        "pieces": pieces,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str = BYTE_BPE,
    capacity: int = 2048,
    end_id: int = 1,
    top_up: bool = True,
) -> DataFrame:
    """Pack (doc_id, text) rows into sequences with columns sequence_id, n_tokens, ids and pieces.

    ``ids`` holds little-endian 32-bit token ids, zero-padded to the capacity unless ``n_tokens`` is a
    power of two. Each piece has doc_id, start, length, doc_tokens and its offset in the sequence.
    Sequence ids are unique but not consecutive. With ``top_up``, windows still open at the end are filled by
    splitting documents; without it, only documents longer than the capacity are split. At a capacity of 2048,
    a task keeps at most 8,192 windows open; exceeding that closes only the fullest window, in the same way.

    Every row is packed once with ``end_id`` appended, including duplicates and rows with a null doc_id. Null or
    empty text encodes to just ``end_id``. Other columns are ignored, and empty input yields no sequences.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Batches) -> Iterator[Piece]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack_partition(batches: Batches) -> Iterator[list[dict]]:
        return map(
            list,
            batched(
                map(
                    _window_to_row,
                    pack_stream(tokenize_batches(batches), capacity, top_up),
                ),
                256,
            ),
        )

    padded_ids_expr = f"if(bit_count(n_tokens) = 1, ids, rpad(ids, {capacity * ID_TYPE.itemsize}, X'00'))"
    return map_batches(
        docs.selectExpr(DOC_ID, TEXT), pack_partition, _SEQUENCES_SCHEMA
    ).selectExpr(
        "monotonically_increasing_id() AS sequence_id",
        "n_tokens",
        f"{padded_ids_expr} AS ids",
        "pieces",
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and its ids."""
    piece_ids_expr = f"substring(ids, int(offset * {ID_TYPE.itemsize} + 1), int(length * {ID_TYPE.itemsize}))"
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids", expr(piece_ids_expr)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
