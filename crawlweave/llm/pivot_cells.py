"""Pivot-based partitioning for a similarity join on unit vectors: cell assignment and linking within a block.

Unit vectors with cosine similarity of at least c lie within the *radius* sqrt(2 - 2c) of each other. A vector's
*home cell* is the Voronoi cell of its nearest pivot. The segment between two vectors with different home cells
crosses the hyperplane that bisects their pivots, so by the triangle inequality one vector of a linked pair is
within half the radius of that hyperplane. It is therefore sufficient to replicate a vector to each cell whose
boundary is within that distance.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Exceeds any rounding error in a cosine. Used to widen cell boundaries and to select borderline pairs for rechecking.
_TOLERANCE = 1e-9
_CHUNK_ROWS = 256


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_to_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a (vector, cell) mask of all cells it is assigned to."""
    similarities = unit_vectors @ pivots.T
    home_cells = similarities.argmax(axis=1)
    margins = similarities.max(axis=1, keepdims=True) - similarities
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0) + _TOLERANCE
    )
    # The distance to a cell's boundary is the home pivot's similarity margin divided by the distance between the two pivots.
    return (
        home_cells,
        margins
        <= pivot_distances * math.sqrt(2 - 2 * threshold + _TOLERANCE) / 2 + _TOLERANCE,
    )


class Block(NamedTuple):
    """Vectors from one cell, ordered consistently across all blocks.

    Every ``left`` vector, whose home is this cell, is compared with every ``right`` vector.
    ``earlier`` is a (vector, home cell) mask of the combinations already compared in a lower-numbered cell.
    """

    matrix: np.ndarray
    cell: int
    homes: np.ndarray
    earlier: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Compute cosine similarity with exactly rounded sums, so borderline results do not depend on batching."""
    return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each (src, dst) pair in place, so each vector's root is the lowest index in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def link_block(
    block: Block, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's total neighbor weight in this block and the lowest index in its connected component.

    Each link is counted exactly once across all blocks. Pairs are materialized one chunk of rows at a time.
    """
    unit_vectors = l2_normalize(block.matrix)
    right = block.right
    neighbor_weights = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    right_matrix = unit_vectors[right].T
    right_homes = block.homes[right]
    for start in range(0, len(block.left), _CHUNK_ROWS):
        left = block.left[start : start + _CHUNK_ROWS]
        cosines = unit_vectors[left] @ right_matrix
        rows, cols = np.nonzero(cosines >= threshold - _TOLERANCE)
        src = left[rows]
        dst = right[cols]
        dst_homes = right_homes[cols]
        keep_mask = np.where(
            dst_homes == block.cell, src < dst, ~block.earlier[src, dst_homes]
        )
        for pair in np.flatnonzero(
            keep_mask & (cosines[rows, cols] < threshold + _TOLERANCE)
        ):
            keep_mask[pair] = (
                _cosine_similarity(block.matrix[src[pair]], block.matrix[dst[pair]])
                >= threshold
            )
        src, dst = src[keep_mask], dst[keep_mask]
        np.add.at(neighbor_weights, src, weights[dst])
        np.add.at(neighbor_weights, dst, weights[src])
        _union_components(roots, src, dst)
    return neighbor_weights, roots
