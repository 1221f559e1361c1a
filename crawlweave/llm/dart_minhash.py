"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020), for a batch of texts.

Each element has its own strip of the (weight, rank) plane. Hashing defines a Poisson process of darts
in that strip, identical for every text, and a dart hits a text if it lies below the text's weight for
that element. Each dart maps to one signature coordinate, which keeps the dart with the lowest
rank. Two texts agree in a coordinate with a probability equal to their weighted Jaccard similarity.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlweave.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    random_uint64,
    hash_spans,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    get_utf8_buffers,
    find_token_spans,
)

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Inverse CDF lookup table that maps 16 random bits to the Poisson(1) dart count of a unit-area cell.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DART_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

# Darts are generated for this many elements at a time, regardless of set size.
_ELEMENT_BATCH_SIZE = 1 << 16


class WeightedSets(NamedTuple):
    """The distinct elements and weights of several non-empty sets, sorted by set index (``owners``)."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def only(self, selector: slice | np.ndarray) -> "WeightedSets":
        return WeightedSets(*(column[selector] for column in self))

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand integer weights into unit-weight elements and return the set index and hash of each.

        This reduces weighted overlap to plain set intersection.
        """
        hashes = random_uint64(
            np.repeat(self.elements, self.weights), concat_ranges(0, self.weights)
        )
        return np.repeat(self.owners, self.weights), hashes


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build the hashed, lowercased word shingles of each text, weighted by frequency.

    A text with fewer than ``shingle_words`` words produces a single shingle.
    """
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    starts, ends, word_counts = find_token_spans(_IS_WORD_BYTE.take(data), offsets)
    padded_counts = np.maximum(word_counts, shingle_words)
    word_offsets = lengths_to_offsets(padded_counts)
    word_hashes = np.zeros(word_offsets[-1], np.uint64)
    word_hashes[concat_ranges(word_offsets[:-1], word_counts)] = hash_spans(
        data, starts, ends
    )

    rolling_hashes = np.zeros(len(word_hashes) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + word_hashes[position : position + len(rolling_hashes)]
        )
    shingle_counts = padded_counts - shingle_words + 1
    shingles = mix64(rolling_hashes[concat_ranges(word_offsets[:-1], shingle_counts)])
    set_idx = owners(shingle_counts)
    for text_shingles in np.split(shingles, lengths_to_offsets(shingle_counts)[1:-1]):
        text_shingles.sort()
    distinct_idx = np.flatnonzero(run_start_mask(shingles) | run_start_mask(set_idx))
    return WeightedSets(
        set_idx[distinct_idx],
        shingles[distinct_idx],
        np.diff(distinct_idx, append=len(shingles)),
    )


def _find_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set index, hash and rank of every dart that hits a set below that set's rank limit.

    Region r of an element spans the weights from 2**r - 1 to 2**(r + 1) - 1, and is divided along the rank
    axis into unit-area cells. Only cells that start below both the weight and the rank limit are visited.
    """
    region_counts = np.ceil(np.log2(sets.weights + 1)).astype(np.int64)
    element_idx = owners(region_counts)
    region = concat_ranges(0, region_counts)
    set_idx = sets.owners[element_idx]
    region_width = (1 << region).astype(np.float64)
    scaled_weight_limit = (sets.weights[element_idx] + 1) / region_width - 1
    scaled_rank_limit = rank_limits[set_idx] * region_width

    cell_counts = np.ceil(scaled_rank_limit).astype(np.int64)
    cell_region = owners(cell_counts)
    cell_number = concat_ranges(0, cell_counts)
    cell_seeds = random_uint64(
        random_uint64(sets.elements[element_idx], region)[cell_region], cell_number
    )

    dart_counts = _DART_COUNT_TABLE.take(cell_seeds.astype(np.uint16))
    dart_cell = owners(dart_counts)
    darts = random_uint64(
        cell_seeds[dart_cell],
        np.arange(len(dart_cell)) - lengths_to_offsets(dart_counts)[dart_cell],
    )
    dart_region = cell_region[dart_cell]
    bits = darts.view(np.int64)
    scaled_rank = cell_number[dart_cell] + (bits >> 40 & 0xFFFFFF) / (1 << 24)
    scaled_weight = (bits >> 16 & 0xFFFFFF) / (1 << 24)
    hit_idx = np.flatnonzero(
        (scaled_rank < scaled_rank_limit[dart_region])
        & (scaled_weight < scaled_weight_limit[dart_region])
    )
    dart_region = dart_region[hit_idx]
    return (
        set_idx[dart_region],
        darts[hit_idx],
        scaled_rank[hit_idx] / region_width[dart_region],
    )


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Compute each set's signature: the hash of the lowest-ranked dart in each of ``length`` coordinates.

    The initial rank limit yields about length * (ln length + 3) hits, regardless of set size. About one
    set in twenty is left with an empty coordinate and is retried with double the limit.
    """
    rank_limits = length * (math.log(length) + 3) / sets.totals()
    min_ranks = np.full(len(rank_limits) * length, np.inf)
    signatures = np.zeros(len(min_ranks), np.uint64)
    while len(sets.owners):
        for start in range(0, len(sets.owners), _ELEMENT_BATCH_SIZE):
            set_idx, darts, ranks = _find_dart_hits(
                sets.only(slice(start, start + _ELEMENT_BATCH_SIZE)), rank_limits
            )
            slots = set_idx * length + ((darts.view(np.int64) & 0xFFFF) * length >> 16)
            np.minimum.at(min_ranks, slots, ranks)
            min_rank_idx = np.flatnonzero(ranks == min_ranks[slots])
            signatures[slots[min_rank_idx]] = darts[min_rank_idx]
        needs_retry = np.isinf(min_ranks).reshape(-1, length).any(axis=1)[sets.owners]
        sets = sets.only(needs_retry)
        rank_limits = 2 * rank_limits
    return signatures.reshape(-1, length)


def compute_band_keys(sets: WeightedSets, bands: int, band_length: int) -> np.ndarray:
    """Compute one LSH key per signature band for each set. Keys of different bands are independent."""
    coordinates = random_uint64(
        compute_signatures(sets, bands * band_length), np.arange(bands * band_length)
    )
    return coordinates.reshape(-1, bands, band_length).sum(axis=2).view(np.int64)


def pairwise_weighted_jaccard(
    sets: WeightedSets, column_batch_size: int = 2048
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity matrix of a small number of sets.

    Intersections come from an incidence matrix product over the unit-weight elements shared by at least two sets.
    """
    totals = sets.totals()
    set_idx, unit_hashes = sets.units()
    order = np.argsort(unit_hashes)
    is_run_start = run_start_mask(unit_hashes[order])
    is_shared = ~(is_run_start & np.r_[is_run_start[1:], True])
    set_idx = set_idx[order[is_shared]]
    column_idx = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(totals), len(totals)))
    num_columns = int(column_idx.max(initial=-1)) + 1
    for start in range(0, num_columns, column_batch_size):
        batch_slice = slice(
            *np.searchsorted(column_idx, [start, start + column_batch_size])
        )
        incidence = np.zeros(
            (len(totals), min(num_columns - start, column_batch_size)), np.float32
        )
        incidence[set_idx[batch_slice], column_idx[batch_slice] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, totals)
    return intersections / (totals[:, None] + totals - intersections)
