"""Split word sequences into tiles, and find fragments of periodic runs within a tile.

A run of period p consists of a *match interval*, where word i equals word i + p, followed by p more words.
Periods are grouped into octaves, the ranges between consecutive powers of two. Each octave spaces its boundaries
closely enough that the match interval of every run contains one. A *tile* is the window of words around a
boundary, and its *fragments* are the parts of those match intervals that fall within the tile.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crawlweave.llm.arrays import owners, concat_ranges


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")

    def shortest_run(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def stride(self, octave: int) -> int:
        """Return the boundary spacing for periods in ``[octave, 2 * octave)``. No run has a shorter match interval."""
        return max((self.min_repeats - 1) * octave, self.min_words - (2 * octave - 1))


class Tiles(NamedTuple):
    """The tiles of one octave. Positions are relative to the start of the first text."""

    octave: int
    texts: np.ndarray
    starts: np.ndarray
    boundaries: np.ndarray
    ends: np.ndarray


def _may_contain_fragment(
    word_ids: np.ndarray, boundaries: np.ndarray, octave: int, stride: int
) -> np.ndarray:
    """Return the indices of candidate tiles, pruning most others with a few comparisons.

    A match interval must cover the tile's boundary and half a stride on one side of it.
    """
    windows = sliding_window_view(
        np.pad(word_ids, (0, octave), constant_values=-1), octave
    )
    tile_indices, period_offsets = np.nonzero(
        windows[boundaries + octave] == word_ids[boundaries, None]
    )
    probe_offsets = np.linspace(0, (stride - 1) // 2, 4).astype(np.int64)
    positions = boundaries[tile_indices, None, None] + np.stack(
        [probe_offsets, -1 - probe_offsets]
    )
    is_match = word_ids.take(positions, mode="clip") == word_ids.take(
        positions + (octave + period_offsets)[:, None, None], mode="clip"
    )
    return np.unique(tile_indices[is_match.all(axis=2).any(axis=1)])


def build_tiles(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunThresholds
) -> Iterator[Tiles]:
    """Yield each octave's tiles that may contain a fragment. ``offsets`` delimits the texts in the flat ``word_ids`` array."""
    lengths, octave = np.diff(offsets), 1
    while (long_enough := lengths >= rule.shortest_run(octave)).any():
        stride = rule.stride(octave)
        tile_counts = np.where(long_enough, (lengths - octave - 1) // stride + 1, 0)
        text_indices = owners(tile_counts)
        boundaries = offsets[text_indices] + stride * concat_ranges(0, tile_counts)
        candidates = _may_contain_fragment(word_ids, boundaries, octave, stride)
        text_indices = text_indices[candidates]
        boundaries = boundaries[candidates]
        starts = np.maximum(boundaries - stride, offsets[text_indices])
        yield Tiles(
            octave,
            text_indices,
            starts,
            boundaries,
            np.minimum(boundaries + stride + 2 * octave, offsets[text_indices + 1]),
        )
        octave *= 2


def z_function(word_ids: Sequence[int], n_positions: int) -> list[int]:
    """Return the first ``n_positions`` Z-values: the length of each suffix's longest common prefix with the sequence."""
    size = len(word_ids)
    z_values, left, right = [size], 0, 0
    for i in range(1, n_positions):
        length = min(right - i, z_values[i - left]) if i < right else 0
        while i + length < size and word_ids[length] == word_ids[i + length]:
            length += 1
        if i + length > right:
            left, right = i, i + length
        z_values.append(length)
    return z_values


def find_fragments(
    word_ids: list[int], boundary: int, octave: int, rule: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, backward length, forward length) for each match interval that crosses the tile's boundary.

    Multiples of a shorter period are skipped, since they describe the same run.
    """
    stride = rule.stride(octave)
    before = word_ids[:boundary]
    after = word_ids[boundary:]
    max_period = min(2 * octave, len(after)) - 1
    forward_z = z_function(after, max_period + 1)
    # Reverse the words to match those before the boundary against those before each position one period later.
    reversed_ids = before[::-1] + [-1] + word_ids[: boundary + max_period][::-1]
    backward_z = z_function(reversed_ids, boundary + 2 + max_period - octave)
    smallest_period = 1
    for period in range(octave, max_period + 1):
        while smallest_period + forward_z[smallest_period] < period:
            smallest_period += 1
        backward_len = backward_z[boundary + 1 + max_period - period]
        forward_len = forward_z[period]
        if (
            forward_len
            and backward_len + forward_len >= stride
            and (smallest_period == period or period % smallest_period)
        ):
            yield period, backward_len, forward_len
