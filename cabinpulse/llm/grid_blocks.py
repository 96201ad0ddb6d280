"""The final recursion levels of the grid order join, run on a single tile within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cabinpulse.llm.components import union_sets

LEAF_VECTORS = 512
LINKS_SCHEMA = pa.schema(dict.fromkeys(["a", "b", "n_links"], pa.int64()))


def normalize_vectors(vectors: pa.ListArray, target_length: int) -> np.ndarray:
    """L2-normalize, then truncate or zero-pad to ``target_length``, which never increases distances."""
    lengths = vectors.value_lengths().to_numpy()
    normalized = np.zeros((len(vectors), target_length))
    for length in np.unique(lengths):
        matrix = _to_scaled_matrix(vectors.filter(lengths == length))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        normalized[lengths == length, :length] = matrix[:, :target_length]
    return normalized


def join_blocks(
    left: pa.StructArray,
    right: pa.StructArray | None,
    axes: np.ndarray,
    threshold: float,
    epsilon: float,
) -> Iterator[pa.RecordBatch]:
    """Similarity-join ``left`` with ``right``, or with itself if ``right`` is None.

    For each linked node ``a``, yield ``b``, the smallest node reachable within this tile, and
    ``n_links``, the number of input rows that its neighbours represent.
    """
    all_points = left if right is None else pa.concat_arrays([left, right])
    lengths = all_points.field("vector").value_lengths().to_numpy()
    for length in np.unique(lengths):
        points = all_points.filter(lengths == length)
        left_range = range(np.count_nonzero(lengths[: len(left)] == length))
        right_range = (
            left_range if right is None else range(len(left_range), len(points))
        )
        if left_range and right_range:
            yield _SortedVectors(points, axes, threshold, epsilon).links(
                left_range, right_range
            )


class _SortedVectors:
    """Equal-length vectors sorted in grid order."""

    def __init__(
        self, points: pa.StructArray, axes: np.ndarray, threshold: float, epsilon: float
    ):
        self._threshold = threshold
        self._epsilon = epsilon
        self._nodes, self._copies = (
            points.field(name).to_numpy() for name in ("node", "copies")
        )
        self._vectors = _to_scaled_matrix(points.field("vector"))
        self._squares = np.einsum("ij,ij->i", self._vectors, self._vectors)
        unit_vectors = self._vectors / np.sqrt(self._squares)[:, None]
        self._places = np.ascontiguousarray(
            (unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]).T
        )
        self._rough = unit_vectors.astype(np.float32)
        self._rough_threshold = threshold - (unit_vectors.shape[1] + 4) * float(
            np.finfo(np.float32).eps
        )
        self._n_links = np.zeros(len(points), np.int64)
        self._labels = np.arange(len(points))

    def links(self, a: range, b: range) -> pa.RecordBatch:
        self._join(a, b)
        min_nodes = self._nodes.copy()
        is_linked = self._n_links > 0
        np.minimum.at(min_nodes, self._labels, self._nodes)
        columns = {
            "a": self._nodes,
            "b": min_nodes[self._labels],
            "n_links": self._n_links,
        }
        return pa.record_batch(columns).filter(is_linked)

    def _join(self, a: range, b: range) -> None:
        """Recursively join two index ranges, which must be equal or disjoint."""
        a_coords = self._places[:, a.start : a.stop]
        b_coords = self._places[:, b.start : b.stop]
        gaps = np.maximum(
            a_coords.min(1) - b_coords.max(1), b_coords.min(1) - a_coords.max(1)
        ).clip(0)
        if gaps @ gaps > self._epsilon**2:
            return
        longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
        if len(longer) <= LEAF_VECTORS:
            return self._compare(a, b)
        low = longer[: len(longer) // 2]
        high = longer[len(longer) // 2 :]
        pairs = (
            [(low, low), (low, high), (high, high)]
            if a == b
            else [(low, shorter), (high, shorter)]
        )
        for pair in pairs:
            self._join(*pair)

    def _compare(self, a: range, b: range) -> None:
        """Link similar vectors: prune most in single precision, then verify in double precision."""
        approx_similarities = (
            self._rough[a.start : a.stop] @ self._rough[b.start : b.stop].T
        )
        is_candidate = approx_similarities >= self._rough_threshold
        if a == b:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return
        rows = a.start + np.flatnonzero(is_candidate.any(1))
        columns = b.start + np.flatnonzero(is_candidate.any(0))
        norm_products = np.sqrt(np.outer(self._squares[rows], self._squares[columns]))
        is_linked = (
            self._vectors[rows] @ self._vectors[columns].T / norm_products
            >= self._threshold
        )
        if a == b:
            is_linked &= rows[:, None] < columns
        self._n_links[rows] += is_linked @ self._copies[columns]
        self._n_links[columns] += self._copies[rows] @ is_linked
        row_indices, column_indices = np.nonzero(is_linked)
        union_sets(self._labels, rows[row_indices], columns[column_indices])


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
