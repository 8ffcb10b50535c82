"""Gradient descent for the small models in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import RDD

MEAN_MEMORY, SQUARE_MEMORY = 0.8, 0.95
_FIXED_POINT_SCALE = 2.0**24


def fixed_point_sum(vectors: RDD) -> np.ndarray:
    """Sum equal-length vectors, such as per-task gradients. Return 0 for an empty RDD.

    Tree aggregation avoids sending all vectors to one process, and fixed-point integers make the sum order-independent.
    """
    quantized = vectors.map(
        lambda vector: np.rint(vector * _FIXED_POINT_SCALE).astype(np.int64)
    )
    return np.asarray(
        quantized.treeAggregate(0, np.add, np.add, depth=3) / _FIXED_POINT_SCALE
    )


def flatten_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Flatten and concatenate the arrays into a single vector."""
    return np.concatenate([array.ravel() for array in arrays])


def unflatten_arrays(
    arrays: Sequence[np.ndarray], vector: np.ndarray
) -> list[np.ndarray]:
    """Split `vector` into arrays with the shapes and dtypes of `arrays`. Inverse of `flatten_arrays`."""
    parts = np.split(vector, np.cumsum([array.size for array in arrays]))
    return [
        part.astype(array.dtype).reshape(array.shape)
        for part, array in zip(parts, arrays)
    ]


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates `parameters` in place.

    Gradients are summed over examples. A gradient well below `damping` barely changes its weight, which
    keeps rare features from being fitted as fast as common ones.
    """

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        rate: float,
        decay: float = 0.0,
        damping: float = 1.0,
    ):
        self.parameters = parameters
        self.rate = rate
        self.decay = decay
        self.damping = damping
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimization step, given the gradient of the loss for each parameter."""
        self.steps += 1
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            exp_avg += (1 - MEAN_MEMORY) * (grad - exp_avg)
            exp_avg_sq += (1 - SQUARE_MEMORY) * (grad * grad - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - SQUARE_MEMORY**self.steps)) + self.damping
            param *= 1 - self.rate * self.decay
            param -= self.rate / (1 - MEAN_MEMORY**self.steps) * exp_avg / denom
