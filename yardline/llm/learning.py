"""Gradient descent utilities shared by the NumPy models."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]
# Maps each parameter name to (index, gradient). The index must have no duplicates; all other gradients are 0.
SparseGradients = dict[str, tuple[object, np.ndarray]]


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, parameters: Parameters, learning_rate: float, steps: int):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._taken = 0

    def step(self, gradients: Parameters) -> None:
        """Apply one optimization step using dense gradients."""
        self.sparse_step(
            {name: (..., gradient) for name, gradient in gradients.items()}
        )

    def sparse_step(self, gradients: SparseGradients) -> None:
        """Apply one optimization step to the indexed entries, leaving other values and their moments unchanged."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, (index, gradient) in gradients.items():
            first_moment = self._means[name][index]
            second_moment = self._squares[name][index]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._means[name][index], self._squares[name][index] = (
                first_moment,
                second_moment,
            )
            self._parameters[name][index] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities, in place."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def softmax_error(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the gradient of the cross-entropy loss with respect to the logits, in place."""
    softmax(logits)[np.arange(len(targets)), targets] -= 1
    return logits


def sum_rows_by_index(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum rows by index (scatter-add), which gives the gradient of an embedding lookup at ``indices``."""
    width = rows.shape[-1]
    flat_indices = indices.reshape(-1, 1).astype(np.int64) * width + np.arange(width)
    return (
        np.bincount(flat_indices.ravel(), rows.ravel(), size * width)
        .reshape(size, width)
        .astype(rows.dtype)
    )
