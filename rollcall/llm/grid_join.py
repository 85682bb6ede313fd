"""Epsilon grid order join of two vector blocks within a single task (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, as do their
projections onto any orthonormal axes. Sorting by cell in a grid of that width gives adjacent vectors tight bounding
boxes. Interval pairs whose bounding boxes are more than ``epsilon`` apart cannot contain a match and are pruned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.batches import chunk_slices, lengths_to_offsets
from rollcall.llm.components import contract_to_stars

LEAF_VECTORS = 256

# Added to the pruning distance so that rounding errors never drop a match.
_DISTANCE_TOLERANCE = 1e-6


def epsilon(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE


def normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize non-zero, finite vectors without overflow, then truncate or pad them to ``width`` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        np.arange(len(values)) - np.repeat(starts, lengths) < width
    ]
    return matrix


def project(vectors: pa.Array, axes: np.ndarray) -> np.ndarray:
    """Normalize vectors and project them onto the orthonormal columns of ``axes``.

    The projection never increases the distance between two unit vectors.
    """
    return normalize_vectors(vectors, len(axes)) @ axes


class VectorBlock:
    """A block of vectors of equal dimensionality, sorted in grid order.

    A vector's *sketch* is its projection onto ``axes`` followed by the residual norm, in single precision. Two sketches
    are never further apart than their unit vectors, so their dot product is an upper bound on the cosine similarity.
    """

    def __init__(self, vectors: pa.Array, axes: np.ndarray) -> None:
        self._vectors = vectors
        self._length = len(vectors[0])
        self._boxes: dict[range, np.ndarray] = {}
        self.sketches = np.empty((len(vectors), axes.shape[1] + 1), np.float32)
        for chunk in chunk_slices(np.full(len(vectors), max(self._length, len(axes)))):
            coordinates = project(vectors[chunk], axes)
            residual_norms = np.sqrt(
                np.maximum(0, 1 - np.square(coordinates).sum(axis=1))
            )
            self.sketches[chunk] = np.column_stack([coordinates, residual_norms])

    def units(self, indices: np.ndarray) -> np.ndarray:
        return normalize_vectors(self._vectors.take(indices), self._length)

    def box(self, interval: range) -> np.ndarray:
        if interval not in self._boxes:
            sketches = self.sketches[interval.start : interval.stop]
            self._boxes[interval] = np.array(
                [sketches.min(axis=0), sketches.max(axis=0)], np.float64
            )
        return self._boxes[interval]


def find_candidate_interval_pairs(
    block: VectorBlock, left: range, right: range, max_distance: float, leaf: int
) -> Iterator[tuple[range, range]]:
    """Bisect two equal or disjoint intervals down to ``leaf`` vectors, pruning pairs over ``max_distance`` apart."""
    (left_low, left_high), (right_low, right_high) = block.box(left), block.box(right)
    gaps = np.maximum(0, np.maximum(left_low - right_high, right_low - left_high))
    if gaps @ gaps > max_distance * max_distance:
        return
    if max(len(left), len(right)) <= leaf:
        yield left, right
        return
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    first_half = longer[: len(longer) // 2]
    second_half = longer[len(longer) // 2 :]
    self_join_pairs = [
        (first_half, first_half),
        (first_half, second_half),
        (second_half, second_half),
    ]
    for pair in (
        self_join_pairs
        if left == right
        else [(first_half, shorter), (second_half, shorter)]
    ):
        yield from find_candidate_interval_pairs(block, *pair, max_distance, leaf)


def join_intervals(
    block: VectorBlock,
    left_interval: range,
    right_interval: range,
    counts: np.ndarray,
    threshold: float,
    leaf: int = LEAF_VECTORS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's degree, weighted by its matches' ``counts``, and the lowest index in its component.

    Edges are counted and contracted incrementally, so cliques are never materialized. For each pair of leaves, the
    sketches filter out most candidates, using a margin larger than their rounding error. The remaining candidates are
    verified against the full vectors in double precision.
    """
    degrees = np.zeros(len(counts), np.int64)
    parents = np.arange(len(counts))
    min_dot_product = threshold - (block.sketches.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    for left, right in find_candidate_interval_pairs(
        block, left_interval, right_interval, epsilon(threshold), leaf
    ):
        is_candidate = (
            block.sketches[left.start : left.stop]
            @ block.sketches[right.start : right.stop].T
            >= min_dot_product
        )
        if left == right:
            np.fill_diagonal(is_candidate, False)
        if not is_candidate.any():
            continue
        rows = np.flatnonzero(is_candidate.any(axis=1)) + left.start
        columns = np.flatnonzero(is_candidate.any(axis=0)) + right.start
        is_match = block.units(rows) @ block.units(columns).T >= threshold
        if left == right:
            is_match &= rows[:, None] < columns
        degrees[rows] += is_match @ counts[columns]
        degrees[columns] += counts[rows] @ is_match
        row_roots = _find_roots(parents, rows)
        column_roots = _find_roots(parents, columns)
        row_matches, column_matches = np.nonzero(
            is_match & (row_roots[:, None] != column_roots)
        )
        old_roots, new_roots = contract_to_stars(
            row_roots[row_matches], column_roots[column_matches]
        )
        parents[old_roots] = new_roots
    return degrees, _find_roots(parents, np.arange(len(parents)))


def _find_roots(parents: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``indices``, applying path compression to ``parents`` in place."""
    while not np.array_equal(ancestors := parents[parents[indices]], parents[indices]):
        parents[indices] = ancestors
    return ancestors
