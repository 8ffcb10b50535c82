"""A linear-chain conditional random field (Lafferty et al., 2001), vectorised over all tokens in a batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from letmill.llm.optimizer import (
    Adam,
    fixed_point_sum,
    flatten_arrays,
    unflatten_arrays,
)
from letmill.llm.words import mix

SLOT_BITS = 18
BLOCK_TOKENS = 64

# Every worker receives a full copy of the model, at 8 bytes per weight.
MAX_WEIGHTS = 1 << 24


class Features(NamedTuple):
    """Hashed features of items shared by many tokens, such as a word form or a document.

    Feature `i` uses the weights in hash slot `slots[i]` and belongs to item `owners[i]`. Token `t`
    inherits all features of item `things[t]`.
    """

    slots: np.ndarray
    owners: np.ndarray
    things: np.ndarray

    @classmethod
    def of(
        cls,
        family: int,
        item_ids: np.ndarray,
        *columns: np.ndarray | tuple[np.ndarray, np.ndarray],
    ) -> Features:
        """Hash feature columns into slots.

        Each column is either one integer per item or a (values, item IDs) pair. Families have separate weights.
        """
        columns = [
            column if isinstance(column, tuple) else (column, np.arange(len(column)))
            for column in columns
        ]
        hashes = np.concatenate(
            [
                mix(values, family << 8 | index)
                for index, (values, _) in enumerate(columns)
            ]
        )
        slots = (hashes >> (64 - SLOT_BITS)).astype(np.intp)
        return cls(slots, np.concatenate([owners for _, owners in columns]), item_ids)

    def count(self) -> int:
        """Return the number of items."""
        return 1 + max(self.owners.max(initial=0), self.things.max(initial=0))


class Batch(NamedTuple):
    """A batch of complete training sequences: token features, a sequence start mask and token labels."""

    features: Sequence[Features]
    starts: np.ndarray
    labels: np.ndarray

    def cells(self) -> np.ndarray:
        """Return the distinct (label, feature) pairs in the batch, packed as `label << SLOT_BITS | slot`."""
        observed_cells = []
        for label in np.unique(self.labels).tolist():
            for family in self.features:
                has_label = (
                    np.bincount(
                        family.things[self.labels == label], minlength=family.count()
                    )
                    > 0
                )
                observed_cells.append(
                    label << SLOT_BITS | family.slots[has_label[family.owners]]
                )
        return _union_cells(*observed_cells)


def _union_cells(*cells: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate(cells).astype(np.int32))
    merged = merged[np.diff(merged, prepend=-1) > 0]
    if len(merged) > MAX_WEIGHTS:
        raise ValueError(
            f"A model can have at most {MAX_WEIGHTS} weights. Train it on a smaller sample."
        )
    return merged


def sequence_start_mask(bounds: np.ndarray) -> np.ndarray:
    """Convert sequence boundaries to a boolean mask marking the first token of each sequence."""
    starts = np.zeros(bounds[-1] + 1, bool)
    starts[bounds] = True
    return starts[:-1]


def _forward_messages(
    evidence: np.ndarray, starts: np.ndarray, initial: np.ndarray, step_fn: Callable
) -> np.ndarray:
    """Compute the incoming forward message for each token.

    The message is `initial` at a sequence start, otherwise `step_fn` of the previous message and evidence.
    The computation is vectorised across blocks of tokens, each starting from a guessed message. A block is
    recomputed whenever the message from the previous block changes, so one long sequence costs no more
    than many short ones.
    """
    num_tokens = len(starts)

    def to_blocks(values: np.ndarray) -> np.ndarray:
        padded = np.pad(values, [(0, 0), (0, -num_tokens % BLOCK_TOKENS)], "edge")
        return np.ascontiguousarray(
            padded.reshape(len(values), -1, BLOCK_TOKENS).transpose(2, 0, 1)
        )

    evidence = to_blocks(evidence)
    starts = to_blocks(starts[None])
    num_blocks = evidence.shape[2]
    block_inputs = np.repeat(initial[:, None], num_blocks + 1, axis=1)
    messages = np.full((BLOCK_TOKENS, len(initial), num_blocks), np.nan, np.float32)
    pending = np.arange(num_blocks)
    while len(pending):
        active = slice(num_blocks) if len(pending) > num_blocks // 4 else pending
        message = block_inputs[:, active]
        for step in range(BLOCK_TOKENS):
            message = np.where(starts[step][:, active], initial[:, None], message)
            messages[step][:, active] = message
            message = step_fn(message, evidence[step][:, active])
        next_blocks = np.arange(num_blocks)[active] + 1
        changed = ~np.isclose(
            message, block_inputs[:, next_blocks], rtol=1e-5, atol=1e-10
        ).all(axis=0)
        block_inputs[:, next_blocks] = message
        pending = next_blocks[changed & (next_blocks < num_blocks)]
    return messages.transpose(1, 2, 0).reshape(len(initial), -1)[:, :num_tokens]


def _backward_messages(
    evidence: np.ndarray, starts: np.ndarray, initial: np.ndarray, step_fn: Callable
) -> np.ndarray:
    return _forward_messages(
        evidence[:, ::-1], np.roll(starts, -1)[::-1], initial, step_fn
    )[:, ::-1]


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF with sparse emission weights.

    `transitions[label, next_label]` is a transition score. `weights` is aligned with `cells`, the sorted
    (label, slot) keys; all other pairs have weight 0.
    """

    weights: np.ndarray
    transitions: np.ndarray
    cells: np.ndarray

    def _by_label(self) -> list[tuple[slice, np.ndarray]]:
        """Return each label's slice of `weights` and the corresponding hash slots."""
        bounds = np.searchsorted(
            self.cells,
            np.arange(len(self.transitions) + 1, dtype=np.int32) << SLOT_BITS,
        )
        return [
            (span, self.cells[span] % (1 << SLOT_BITS))
            for span in map(slice, bounds[:-1], bounds[1:])
        ]

    def scores(self, features: Sequence[Features]) -> np.ndarray:
        """Compute the emission score of each label (row) for each token (column)."""
        scores = np.zeros((len(self.transitions), len(features[0].things)), np.float32)
        counts = [family.count() for family in features]
        for row, (span, slots) in zip(scores, self._by_label()):
            weights = np.zeros(1 << SLOT_BITS, np.float32)
            weights[slots] = self.weights[span]
            for family, count in zip(features, counts):
                row += np.bincount(
                    family.owners, weights.take(family.slots), count
                ).astype(np.float32)[family.things]
        return scores

    def slopes(self, batch: Batch) -> np.ndarray:
        """Compute the flattened gradient of the batch's negative log-likelihood: weights first, then transitions."""
        potentials, alpha, beta = self._forward_backward(
            self.scores(batch.features), batch.starts
        )
        one_hot = (batch.labels == np.arange(len(alpha))[:, None]).astype(np.float32)
        has_next = ~batch.starts[1:]
        left = (alpha * potentials)[:, :-1]
        right = (potentials * beta)[:, 1:]
        exp_trans = np.exp(self.transitions)
        expected_counts = exp_trans * (
            (left * has_next / (left * (exp_trans @ right)).sum(axis=0)) @ right.T
        )
        weight_grad = np.zeros_like(self.weights)
        counts = [family.count() for family in batch.features]
        for errors, (span, slots) in zip(
            _normalise(alpha * potentials * beta) - one_hot, self._by_label()
        ):
            for family, count in zip(batch.features, counts):
                item_errors = np.bincount(family.things, errors, count)
                weight_grad[span] += np.bincount(
                    family.slots, item_errors.take(family.owners), 1 << SLOT_BITS
                )[slots]
        return flatten_arrays(
            [
                weight_grad,
                expected_counts - (one_hot[:, :-1] * has_next) @ one_hot[:, 1:].T,
            ]
        )

    def _forward_backward(
        self, scores: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's emission potentials and its scaled forward and backward messages."""
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), -40))
        exp_trans = np.exp(self.transitions)
        initial = np.ones(len(scores), np.float32)
        alpha = _forward_messages(
            potentials,
            starts,
            initial,
            lambda msg, emission: _normalise(exp_trans.T @ (msg * emission)),
        )
        beta = _backward_messages(
            potentials,
            starts,
            initial,
            lambda msg, emission: _normalise(exp_trans @ (msg * emission)),
        )
        return potentials, alpha, beta

    def marginals(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the marginal probability of each label for each token, given its full sequence."""
        if not len(starts):
            return scores
        potentials, alpha, beta = self._forward_backward(scores, starts)
        return _normalise(alpha * potentials * beta)

    def best_path(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the most probable label path for each sequence, using Viterbi decoding."""
        if not len(starts):
            return np.zeros(0, np.intp)

        def viterbi_step(message: np.ndarray, emission: np.ndarray) -> np.ndarray:
            best = ((message + emission)[:, None] + self.transitions[:, :, None]).max(
                axis=0
            )
            return best - best.max(axis=0)

        def backtrack(next_label: np.ndarray, pointers: np.ndarray) -> np.ndarray:
            return np.take_along_axis(pointers, next_label.astype(np.intp), axis=0)

        num_labels = len(scores)
        path_scores = (
            _forward_messages(
                scores, starts, np.zeros(num_labels, np.float32), viterbi_step
            )
            + scores
        )
        # Row k holds the best predecessor of label k; the last row holds the best label at the end of a sequence.
        backpointers = np.zeros((num_labels + 1, len(starts)), np.int16)
        for row, transition_scores in zip(
            backpointers, [*self.transitions.T, np.zeros(num_labels, np.float32)]
        ):
            best = path_scores[0] + transition_scores[0]
            for label in range(1, num_labels):
                candidate = path_scores[label] + transition_scores[label]
                row[candidate > best] = label
                np.maximum(best, candidate, out=best)
        next_labels = _backward_messages(
            backpointers, starts, np.array([num_labels], np.int16), backtrack
        )
        return backtrack(next_labels, backpointers)[0]


def _run_gradient_descent(
    cells: np.ndarray,
    count: int,
    epochs: int,
    grad_fn: Callable[[ChainModel], np.ndarray],
) -> ChainModel:
    parameters = np.zeros(len(cells), np.float32), np.zeros((count, count), np.float32)
    model = ChainModel(*parameters, cells)
    optimizer = Adam(parameters, rate=0.2, decay=0.05)
    for _ in range(epochs):
        optimizer.step(unflatten_arrays(parameters, grad_fn(model)))
    return model


def fit(
    features: Sequence[Features],
    starts: np.ndarray,
    labels: np.ndarray,
    count: int,
    epochs: int,
) -> ChainModel:
    """Train a CRF by maximising the conditional likelihood of `labels` over `epochs` full-batch gradient steps.

    Labels must be less than `count`. Intended for small label sets: training runs in the current process
    and allocates a weight for every (label, feature) pair.
    """
    cells = _union_cells(
        *(
            label << SLOT_BITS | family.slots
            for label in range(count)
            for family in features
        )
    )
    return _run_gradient_descent(
        cells,
        count,
        epochs,
        lambda model: model.slopes(Batch(features, starts, labels)),
    )


def fit_on_executors(batches: RDD, count: int, epochs: int) -> ChainModel:
    """Distributed version of `fit` for any number of labels. Each epoch sums the gradients of all `batches`.

    Weights are allocated only for observed (label, feature) pairs, so model size scales with the training
    sample size rather than with the sample size times the number of labels.
    """
    cells = batches.map(Batch.cells).treeReduce(_union_cells)
    return _run_gradient_descent(
        cells, count, epochs, lambda model: fixed_point_sum(batches.map(model.slopes))
    )
