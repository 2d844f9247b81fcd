"""Find vector pairs across two blocks whose cosine similarity meets a threshold.

Unit vectors are rotated onto their principal axes, which preserves dot products but concentrates
most of the difference between two vectors in the leading dimensions. The dot product over those
dimensions plus the product of the residual norms is an upper bound on the cosine similarity.
Vectors with no remaining candidate under that bound are pruned before more dimensions are added.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A tile with this many rows and columns fits in the CPU cache.
_TILE_SIZE = 512
# Much larger than the rounding error of a rotation, so pruning never drops a true match.
COSINE_TOLERANCE = 1e-9


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaled by powers of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class CosineSearch:
    """Exact cosine similarity search. ``axes`` holds orthonormal columns, principal axis first."""

    def __init__(self, matrix: np.ndarray, axes: np.ndarray, threshold: float):
        self._matrix, self._threshold = matrix, threshold
        self._norms = np.linalg.norm(matrix, axis=1)
        rotated = normalize_rows(matrix) @ axes
        stage_bounds = sorted({0, len(axes) // 4, len(axes) // 2, len(axes)})
        self._stages = [
            (rotated[:, start:end].copy(), np.linalg.norm(rotated[:, end:], axis=1))
            for start, end in pairwise(stage_bounds)
        ]

    def pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's matching index pairs with left < right. Both inputs must be sorted."""
        for rows in np.split(left, range(_TILE_SIZE, len(left), _TILE_SIZE)):
            remaining = right[right >= rows[0]]
            for columns in np.split(
                remaining, range(_TILE_SIZE, len(remaining), _TILE_SIZE)
            ):
                yield self._tile(rows, columns)

    def _tile(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        dot_products = 0.0
        candidates = rows[:, None] < columns
        for coords, residual in self._stages:
            dot_products = dot_products + coords[rows] @ coords[columns].T
            candidates &= (
                dot_products + np.outer(residual[rows], residual[columns])
                >= self._threshold - COSINE_TOLERANCE
            )
            active_rows = candidates.any(axis=1)
            active_columns = candidates.any(axis=0)
            rows = rows[active_rows]
            columns = columns[active_columns]
            if not len(rows):
                return rows, columns
            active = np.ix_(active_rows, active_columns)
            dot_products = dot_products[active]
            candidates = candidates[active]
        # Verify the remaining candidates against the original, unrotated vectors.
        norm_products = np.outer(self._norms[rows], self._norms[columns])
        cosines = self._matrix[rows] @ self._matrix[columns].T / norm_products
        row_indices, column_indices = np.nonzero(
            candidates & (cosines >= self._threshold)
        )
        return rows[row_indices], columns[column_indices]
