"""A neural network that predicts a token from its left and right context.

Each context position has its own embedding table. The embeddings are summed and passed through a
ReLU, and a two-level hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001)
predicts a class and then the token within it. Token ids are frequency ranks, and the most frequent
tokens get single-token classes. Class size grows as tokens get rarer, so both softmax levels stay
small for most predictions, even with a large vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from yardline.llm.learning import Parameters, SparseGradients, sum_rows_by_index

SINGLE_TOKEN_CLASSES = 16
TOKENS_PER_CLASS = 96
# Class size as a fraction of the number of preceding ids, used once it exceeds ``TOKENS_PER_CLASS``.
CLASS_GROWTH = 1 / 6


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-token model whose dimensions are inferred from its parameter shapes."""

    parameters: Parameters

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, radius: int, hidden_size: int, seed: int
    ) -> WindowNetwork:
        """Initialize an untrained network that predicts the smoothed unigram distribution."""
        rng = np.random.default_rng(seed)
        token_probs = (counts + 1) / (counts + 1).sum()
        bounds = _class_bounds(len(counts))
        class_probs = np.add.reduceat(token_probs, bounds[:-1])
        parameters = {
            "embeddings": rng.normal(
                0, 0.05, (2 * radius, len(counts) + 1, hidden_size)
            ),
            "hidden_bias": np.full(hidden_size, 0.1),
            "classes": np.zeros((len(class_probs), hidden_size)),
            "class_bias": np.log(class_probs),
            "members": np.zeros((len(counts), hidden_size)),
            "member_bias": np.log(
                token_probs / np.repeat(class_probs, np.diff(bounds))
            ),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in parameters.items()}
        )

    def pad(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text so no context window spans two texts. Return the padded ids and the non-padding positions."""
        context_size, table_size, _ = self.parameters["embeddings"].shape
        padded_ids = np.insert(
            ids, np.repeat(offsets, context_size // 2), table_size - 1
        )
        return padded_ids, np.flatnonzero(padded_ids != table_size - 1)

    def log_probabilities(
        self, padded_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position, given its context."""
        params = self.parameters
        hidden = self._hidden(self._contexts(padded_ids, positions))
        ids = padded_ids[positions]
        classes = self._class_of.take(ids)
        log_probs = _log_softmax_at(
            params["classes"], params["class_bias"], hidden, classes
        )
        for members, rows in self._shared_classes(classes):
            member_params = params["members"][members], params["member_bias"][members]
            log_probs[rows] += _log_softmax_at(
                *member_params, hidden.take(rows, axis=0), ids[rows] - members.start
            )
        return log_probs

    def gradients(
        self, padded_ids: np.ndarray, positions: np.ndarray
    ) -> SparseGradients:
        """Return sparse gradients of the summed negative log-likelihood, covering only the parameters used."""
        params = self.parameters
        contexts = self._contexts(padded_ids, positions)
        hidden = self._hidden(contexts)
        ids = padded_ids[positions]
        classes = self._class_of.take(ids)
        error = _softmax_error(params["classes"], params["class_bias"], hidden, classes)
        grads = {
            "classes": (..., error @ hidden),
            "class_bias": (..., error.sum(axis=1)),
        }
        hidden_error = error.T @ params["classes"]
        by_class = []
        for members, rows in self._shared_classes(classes):
            member_weights = params["members"][members]
            inputs = hidden.take(rows, axis=0)
            error = _softmax_error(
                member_weights,
                params["member_bias"][members],
                inputs,
                ids[rows] - members.start,
            )
            by_class.append(
                (
                    np.arange(members.start, members.stop),
                    error @ inputs,
                    error.sum(axis=1),
                )
            )
            hidden_error[rows] += error.T @ member_weights
        if by_class:
            indices, weight_grads, bias_grads = map(np.concatenate, zip(*by_class))
            grads |= {
                "members": (indices, weight_grads),
                "member_bias": (indices, bias_grads),
            }
        hidden_error *= hidden > 0
        by_table = []
        for table, tokens in enumerate(contexts):
            indices, inverse = np.unique(tokens.astype(np.int32), return_inverse=True)
            by_table.append(
                (
                    np.full(len(indices), table),
                    indices,
                    sum_rows_by_index(inverse, hidden_error, len(indices)),
                )
            )
        tables, indices, weight_grads = map(np.concatenate, zip(*by_table))
        return grads | {
            "embeddings": ((tables, indices), weight_grads),
            "hidden_bias": (..., hidden_error.sum(axis=0)),
        }

    @cached_property
    def _bounds(self) -> list[int]:
        return _class_bounds(len(self.parameters["members"]))

    @cached_property
    def _class_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._bounds) - 1, dtype=np.uint8), np.diff(self._bounds)
        )

    def _shared_classes(
        self, classes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the token id slice and row indices of each multi-token class in ``classes``."""
        rows_by_class = np.split(
            classes.argsort(kind="stable"), np.bincount(classes).cumsum()
        )
        for (start, stop), rows in zip(pairwise(self._bounds), rows_by_class):
            if stop - start > 1 and len(rows):
                yield slice(start, stop), rows

    def _contexts(
        self, padded_ids: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the context token ids for each position, masking the target token by excluding it."""
        radius = len(self.parameters["embeddings"]) // 2
        return [
            padded_ids[positions + offset]
            for offset in range(-radius, radius + 1)
            if offset
        ]

    def _hidden(self, contexts: list[np.ndarray]) -> np.ndarray:
        hidden = np.tile(self.parameters["hidden_bias"], (len(contexts[0]), 1))
        for table, tokens in zip(self.parameters["embeddings"], contexts):
            hidden += table.take(tokens, axis=0)
        return np.maximum(hidden, 0, out=hidden)


def _class_bounds(vocab_size: int) -> list[int]:
    """Return the first token id of each class, followed by the exclusive end of the last class."""
    bounds = list(range(min(SINGLE_TOKEN_CLASSES, vocab_size) + 1))
    while (start := bounds[-1]) < vocab_size:
        bounds.append(
            min(start + max(TOKENS_PER_CLASS, int(start * CLASS_GROWTH)), vocab_size)
        )
    return bounds


def _logits(weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Return max-shifted logits. One column per token lets reductions operate on long rows, which is much faster."""
    logits = weights @ hidden.T
    logits += bias[:, None]
    logits -= logits.max(axis=0)
    return logits


def _log_softmax_at(
    weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    logits = _logits(weights, bias, hidden)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _softmax_error(
    weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    error = _logits(weights, bias, hidden)
    error /= np.exp(error, out=error).sum(axis=0)
    error[targets, np.arange(len(targets))] -= 1
    return error
