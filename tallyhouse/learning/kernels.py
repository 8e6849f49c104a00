"""Explicit kernel feature maps using the Nystroem approximation (Williams and Seeger 2001).

An exact kernel method evaluates the kernel for every pair of rows. A linear model on features built
from a fixed number of landmarks gives nearly the same result, at a cost linear in the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.learning.vectors import PAIRS_PER_TILE, distance_tiles

KERNELS = ("linear", "rbf", "poly", "sigmoid")


@dataclass(frozen=True)
class DesignMatrix:
    """A design matrix in factored form: kernel ``values`` times ``basis``, plus a trailing intercept column.

    Computing the product would dominate the cost of a pass, and it is only needed for a few rows.
    """

    values: np.ndarray
    basis: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``weights`` with each row of the design matrix."""
        return weights[:, :-1] @ self.basis.T @ self.values.T + weights[:, -1:]

    def total(self, rows: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the selected rows."""
        return np.append(
            row_weights @ self.values[rows] @ self.basis, row_weights.sum()
        )

    def coordinates(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Materialize the selected rows of the design matrix."""
        values = self.values[rows]
        return np.column_stack([values @ self.basis, np.ones(len(values))])


@dataclass(frozen=True)
class FeatureMap:
    """A map to features whose dot products approximate a kernel. The last feature is 1, for the intercept."""

    kernel: str
    gamma: float
    landmarks: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(cls, landmarks: np.ndarray, kernel: str, gamma: float) -> FeatureMap:
        """Fit the feature map on ``landmarks``, which should be a random sample of the training rows."""
        if kernel not in KERNELS:
            raise ValueError(f"kernel must be one of {', '.join(KERNELS)}")
        if kernel == "linear":
            return cls(kernel, gamma, landmarks, np.eye(landmarks.shape[1]))
        eigenvalues, eigenvectors = np.linalg.eigh(
            _compute_kernel_matrix(kernel, gamma, landmarks, landmarks)
        )
        # The sigmoid kernel can have negative eigenvalues, so use their absolute values.
        magnitudes = np.abs(eigenvalues)
        mask = magnitudes > 1e-12 * magnitudes.max()
        return cls(
            kernel, gamma, landmarks, eigenvectors[:, mask] / np.sqrt(magnitudes[mask])
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self.design(points).coordinates()

    def design(self, points: np.ndarray) -> DesignMatrix:
        """Return the design matrix of ``points`` in factored form."""
        # Centring on a landmark changes only the intercept, and keeps the equations well conditioned.
        if self.kernel == "linear":
            return DesignMatrix(points - self.landmarks[:1], self.basis)
        origin = _compute_kernel_matrix(
            self.kernel, self.gamma, self.landmarks[:1], self.landmarks
        )
        return DesignMatrix(
            _compute_kernel_matrix(
                self.kernel, self.gamma, points, self.landmarks, origin
            ),
            self.basis,
        )


def _compute_kernel_matrix(
    kernel: str,
    gamma: float,
    points: np.ndarray,
    landmarks: np.ndarray,
    offset: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Compute the kernel between points and landmarks, minus ``offset``, in tiles that fit in the CPU cache."""
    values = np.empty((len(points), len(landmarks)))
    if kernel == "rbf":
        for rows, sq_distances in distance_tiles(points, landmarks):
            sq_distances *= -gamma
            np.subtract(
                np.exp(sq_distances, out=sq_distances), offset, out=values[rows]
            )
        return values
    tile_rows = PAIRS_PER_TILE // (2 * len(landmarks)) + 1
    scaled_landmarks = np.ascontiguousarray(gamma * landmarks.T)
    for start in range(0, len(points), tile_rows):
        tile = np.matmul(
            points[start : start + tile_rows],
            scaled_landmarks,
            out=values[start : start + tile_rows],
        )
        if kernel == "poly":
            tile *= tile * tile
        else:
            np.tanh(tile, out=tile)
        tile -= offset
    return values
