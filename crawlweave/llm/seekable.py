"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard reader can decompress such a file sequentially; the seek table lists the frame sizes for random access.
"""

import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from crawlweave.llm.arrays import lengths_to_offsets

# Magic numbers and binary layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_UINT32_PAIR = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


class Frame(NamedTuple):
    compressed: bytes
    size: int

    @classmethod
    def of(cls, content: bytes) -> "Frame":
        return cls(
            zstandard.ZstdCompressor(write_checksum=True).compress(content),
            len(content),
        )


def serialize_with_seek_table(frames: Sequence[Frame]) -> bytes:
    entries = b"".join(
        _UINT32_PAIR.pack(len(frame.compressed), frame.size) for frame in frames
    )
    seek_table = entries + _FOOTER.pack(len(frames), 0, _SEEKABLE_MAGIC)
    return b"".join(
        [
            *(frame.compressed for frame in frames),
            _UINT32_PAIR.pack(_SKIPPABLE_MAGIC, len(seek_table)),
            seek_table,
        ]
    )


class SeekableReader:
    """Random-access reader for an open file that reads only the seek table and the requested frames."""

    def __init__(self, stream: pa.NativeFile):
        footer_start = stream.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            stream.read_at(_FOOTER.size, footer_start)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        fields_per_entry = 3 if flags & _CHECKSUM_FLAG else 2
        entries = stream.read_at(
            4 * fields_per_entry * n_frames,
            footer_start - 4 * fields_per_entry * n_frames,
        )
        self._stream = stream
        self._offsets = lengths_to_offsets(
            np.frombuffer(entries, "<u4")[::fields_per_entry]
        ).tolist()

    def frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return zstandard.decompress(self._stream.read_at(end - start, start))
