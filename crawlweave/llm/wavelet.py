"""Wavelet matrix: an integer sequence stored as bit planes, supporting access, rank and select queries."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from crawlweave.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A packed bit vector with a rank directory holding the number of ones before each 512-bit block."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        return cls(np.packbits(bits, bitorder="little").tobytes(), len(bits))

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = self.packed.ljust(
            (self.length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"
        )
        return np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = ~(~np.uint64(0) << mask_widths)
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        match_offsets = lengths_to_offsets(np.diff(block_ranks)[unique_blocks])
        return (
            block * _BLOCK_BITS
            + matches[match_offsets[inverse] + ranks - block_ranks[block]] % _BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions to the next plane, following the zero or one branch given by ``bits``."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


def _stable_partition_by_bit(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a stable partition by bit as (source chunk, indices in it, destination) moves that fit the CPU cache."""
    offset = 0
    for bit in (False, True):
        for start in range(0, len(bits), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            indices = np.flatnonzero(bits[chunk] == bit)
            yield chunk, indices, slice(offset, offset + len(indices))
            offset += len(indices)


class WaveletMatrix:
    """One plane per bit, most significant first. Each plane's values are stably sorted by the previous plane's bit."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for level in reversed(range(max_value.bit_length())):
            bits = (values & (1 << level)) != 0
            planes.append(BitPlane.of(bits))
            parent_values = values
            values = np.empty_like(values)
            for chunk, indices, dest in _stable_partition_by_bit(bits):
                parent_values[chunk].take(indices, out=values[dest], mode="clip")
        return cls(planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level, plane in enumerate(reversed(self.planes)):
            values[plane.zeros :] |= 1 << level
            parent_values = np.empty_like(values)
            for chunk, indices, dest in _stable_partition_by_bit(plane.bits()):
                parent_values[chunk][indices] = values[dest]
            values = parent_values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = values << 1 | bits
            positions = plane.descend(positions, bits)
        return values

    def _run(self, value: int) -> range:
        """Return the contiguous range that a value's occurrences occupy after the last plane's sort."""
        if value >> len(self.planes):
            return range(0)
        bounds = np.array([0, self.length])
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bounds, value >> level & 1)
        return range(*bounds)

    def count(self, value: int) -> int:
        return len(self._run(value))

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of a value in ascending order."""
        run = self._run(value)
        positions = np.arange(run.start, run.stop)
        for level, plane in enumerate(reversed(self.planes)):
            bit = value >> level & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
