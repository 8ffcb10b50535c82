"""Test forward-backward and Viterbi against brute-force path enumeration and sequential reference implementations."""

from itertools import product

import numpy as np
import pytest

from letmill.llm import crf
from letmill.llm.words import bounds_from_counts


def make_random_chain(lengths, self_transition_bias, score_std):
    rng = np.random.default_rng(0)
    bounds = bounds_from_counts(np.array(lengths))
    transitions = (rng.normal(size=(3, 3)) + self_transition_bias * np.eye(3)).astype(
        np.float32
    )
    scores = rng.normal(0, score_std, (3, bounds[-1])).astype(np.float32)
    return crf.ChainModel(None, transitions, None), scores, bounds


@pytest.mark.parametrize("block", [2, 64])
def test_matches_brute_force_path_enumeration(monkeypatch, block):
    monkeypatch.setattr(crf, "BLOCK_TOKENS", block)
    model, scores, bounds = make_random_chain([1, 7, 0, 2, 6, 1], 1, 1)
    start_mask = crf.sequence_start_mask(bounds)
    marginals = model.marginals(scores, start_mask)
    best_path = model.best_path(scores, start_mask)
    for positions in filter(len, map(np.arange, bounds[:-1], bounds[1:])):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        path_weights = np.exp(
            scores[paths, positions].sum(axis=1)
            + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        assert best_path[positions].tolist() == paths[path_weights.argmax()].tolist()
        expected = [
            path_weights @ (paths == label) / path_weights.sum() for label in range(3)
        ]
        assert np.allclose(marginals[:, positions], expected, atol=1e-5)


def test_long_sequence_with_strong_self_transitions_matches_reference():
    model, scores, bounds = make_random_chain([3000], 9, 0.3)
    model.transitions[np.diag_indices(3)] = 9
    transitions = np.exp(model.transitions.astype(float))
    emissions = np.exp(scores.T.astype(float))
    alpha = np.ones_like(emissions)
    beta = np.ones_like(emissions)
    viterbi_scores = scores[:, 0].astype(float)
    for t in range(1, len(emissions)):
        alpha[t], beta[-t - 1] = (
            alpha[t - 1] * emissions[t - 1]
        ) @ transitions, transitions @ (beta[-t] * emissions[-t])
        alpha[t], beta[-t - 1] = (
            alpha[t] / alpha[t].sum(),
            beta[-t - 1] / beta[-t - 1].sum(),
        )
        viterbi_scores = (viterbi_scores[:, None] + model.transitions).max(
            axis=0
        ) + scores[:, t]
    expected = (alpha * emissions * beta).T
    start_mask = crf.sequence_start_mask(bounds)
    assert np.allclose(
        model.marginals(scores, start_mask), expected / expected.sum(axis=0), atol=1e-3
    )
    path = model.best_path(scores, start_mask)
    path_score = np.append(
        scores[path, np.arange(len(path))], model.transitions[path[:-1], path[1:]]
    ).sum(dtype=float)
    assert path_score == pytest.approx(viterbi_scores.max(), abs=1e-2)


def test_learns_transitions_when_features_are_uninformative():
    labels = np.tile([0, 1, 2], 400)
    start_mask = crf.sequence_start_mask(np.arange(0, 1201, 12))
    features = [crf.Features.of(0, start_mask.astype(np.intp), np.arange(2))]
    model = crf.fit(features, start_mask, labels, 3, 40)
    assert (
        model.best_path(model.scores(features), start_mask).tolist() == labels.tolist()
    )
