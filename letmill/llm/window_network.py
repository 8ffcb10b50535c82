"""A small open-vocabulary network that predicts a masked word from its left and right context.

A word vector is a sum of hashed embeddings (Svenstrup et al., 2017). The context vectors pass through
a ReLU layer that is used to score a set of soft word classes. Each word's own vector determines
its membership in those classes. Summing over the classes,

    p(word | context) = count(word) * sum(score * membership(word)) / sum(score * size)

where a class's size is the sum of `count * membership` over all words. The probabilities therefore sum
to one for a vocabulary of any size, without a prediction having to evaluate any other word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from letmill.llm.words import group_ids_from_bounds

CONTEXT_RADIUS = 2
EMBEDDING_ROWS = 1 << 15
EMBEDDING_DIM = 16
HIDDEN_DIM = 32
NUM_CLASSES = 64

_CACHED_WORDS = 2048


def build_context_windows(
    word_ids: np.ndarray, bounds: np.ndarray, masked: np.ndarray, padding_id: int
) -> np.ndarray:
    """Return each `masked` position's context from left to right, then its word. Text edges are padded with `padding_id`."""
    positions = np.arange(len(word_ids)) + CONTEXT_RADIUS * (
        group_ids_from_bounds(bounds) + 1
    )
    padded = np.full(len(word_ids) + CONTEXT_RADIUS * len(bounds), padding_id)
    padded[positions] = word_ids
    return padded[
        positions[masked, None]
        + [*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1), 0]
    ]


def _stable_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate `logits` in place, scaled so that the maximum of each column is 1."""
    logits -= logits.max(axis=0)
    return np.exp(np.maximum(logits, -30, out=logits), out=logits)


def _normalise(values: np.ndarray) -> np.ndarray:
    return np.multiply(values, 1 / values.sum(axis=0), out=values)


class WindowNetwork(NamedTuple):
    """The weights of the masked-word prediction network."""

    embeddings: np.ndarray
    to_hidden: np.ndarray
    hidden_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_membership: np.ndarray

    @classmethod
    def untrained(cls) -> WindowNetwork:
        """Initialize random weights. Words start with peaked, varied memberships, or training would collapse to a few classes."""
        rng = np.random.default_rng(0)
        hidden_shapes = [
            (HIDDEN_DIM, 2 * CONTEXT_RADIUS * EMBEDDING_DIM),
            (HIDDEN_DIM, 1),
        ]
        weights = [
            rng.normal(0, 0.4, (EMBEDDING_ROWS, EMBEDDING_DIM)),
            *(rng.normal(0, 0.2, shape) for shape in hidden_shapes),
        ]
        # With equal class scores, the initial model predicts the unigram distribution.
        weights += [np.zeros((NUM_CLASSES, HIDDEN_DIM)), np.zeros((NUM_CLASSES, 1))]
        directions = rng.normal(size=(NUM_CLASSES, EMBEDDING_DIM))
        weights.append(
            3.5 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def vectors(self, row_indices: np.ndarray) -> np.ndarray:
        """Compute word vectors by summing the embedding rows indexed along the last axis of `row_indices`."""
        return sum(
            self.embeddings.take(indices, axis=0)
            for indices in np.moveaxis(row_indices, -1, 0)
        )

    def memberships(self, vectors: np.ndarray) -> np.ndarray:
        """Return the soft membership of each word (column) in each class (row)."""
        return _normalise(_stable_exp(self.to_membership @ vectors.T))

    def _forward(self, window_vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass, returning the context, hidden activations, class scores and masked-word memberships."""
        context = window_vectors.reshape(len(window_vectors), -1)[:, :-EMBEDDING_DIM]
        hidden = self.to_hidden @ context.T
        hidden += self.hidden_bias
        logits = self.to_class @ np.maximum(hidden, 0, out=hidden)
        logits += self.class_bias
        return (
            context,
            hidden,
            _stable_exp(logits),
            self.memberships(window_vectors[:, -1]),
        )

    def log_chances(
        self, vectors: np.ndarray, windows: np.ndarray, class_sizes: np.ndarray
    ) -> np.ndarray:
        """Return each masked word's log-probability, assuming a count of 1. `windows` holds indices into `vectors`."""
        sizes = class_sizes.astype(np.float32)
        probabilities = np.empty(len(windows))
        for start in range(0, len(windows), _CACHED_WORDS):
            chunk = slice(start, start + _CACHED_WORDS)
            *_, class_scores, memberships = self._forward(
                vectors.take(windows[chunk], axis=0)
            )
            probabilities[chunk] = np.einsum("cw,cw->w", class_scores, memberships) / (
                sizes @ class_scores
            )
        return np.log(probabilities)

    def slopes(self, row_indices: np.ndarray) -> WindowNetwork:
        """Compute the gradient of the summed negative log-likelihood, approximating the vocabulary by the masked words."""
        window_vectors = self.vectors(row_indices)
        context, hidden, class_scores, memberships = self._forward(window_vectors)
        sizes = memberships.sum(axis=1, keepdims=True)
        predicted = _normalise(class_scores * sizes)
        posterior = _normalise(class_scores * memberships)

        class_grads = predicted - posterior
        membership_grads = (
            memberships * (predicted.sum(axis=1, keepdims=True) / sizes) - posterior
        )
        membership_grads -= memberships * membership_grads.sum(axis=0)
        hidden_grads = (self.to_class.T @ class_grads) * (hidden > 0)

        grads_by_position = np.concatenate(
            [self.to_hidden.T @ hidden_grads, self.to_membership.T @ membership_grads]
        )
        grads_by_dim = (
            grads_by_position.reshape(-1, EMBEDDING_DIM, len(row_indices))
            .transpose(1, 0, 2)
            .reshape(EMBEDDING_DIM, -1)
            .astype(float)
        )
        flat_indices = row_indices.T.ravel().astype(np.intp)
        embedding_grads = [
            np.bincount(
                flat_indices, np.tile(grads, row_indices.shape[-1]), EMBEDDING_ROWS
            )
            for grads in grads_by_dim
        ]
        return WindowNetwork(
            np.ascontiguousarray(np.array(embedding_grads, np.float32).T),
            hidden_grads @ context,
            hidden_grads.sum(axis=1, keepdims=True),
            class_grads @ hidden.T,
            class_grads.sum(axis=1, keepdims=True),
            membership_grads @ window_vectors[:, -1],
        )
