"""Linear-chain conditional random fields in numpy, for many chains at once.

Tokens are numbered; a token's features are given once as parallel arrays
``feature`` and ``token``, however often the token occurs. Chains are rows of a
matrix of fixed width with a mask of valid places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def chain_places(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of consecutive token runs, cut into chains of at most ``width``: positions and mask."""
    lengths = np.asarray(lengths, np.int64)
    chains = -(-lengths // width)
    run = np.repeat(np.arange(len(lengths)), chains)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(chains) - chains, chains)
    ends = np.cumsum(lengths)
    places = ((ends - lengths)[run] + nth * width)[:, None] + np.arange(width)
    valid = places < ends[run][:, None]
    return np.where(valid, places, 0), valid


def posteriors(scores: np.ndarray, transitions: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every place by forward-backward, and the expected number of each transition."""
    step = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(local), np.ones_like(local)
    state = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    ahead[:, 0] = state
    for t in range(1, local.shape[1]):
        state = (state @ step) * local[:, t]
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    counts = np.zeros_like(step)
    for t in range(local.shape[1] - 2, -1, -1):
        coming = local[:, t + 1] * back[:, t + 1]
        seen = coming @ step.T
        goes_on = valid[:, t + 1, None]
        total = (ahead[:, t] * seen).sum(axis=1, keepdims=True)
        counts += np.where(goes_on, ahead[:, t] / total, 0).T @ coming
        back[:, t] = np.where(goes_on, seen / seen.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), counts * step


def best_labels(scores: np.ndarray, transitions: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """The most probable label sequence of every chain, by Viterbi; places that are not valid get label 0."""
    n, width, _ = scores.shape
    came = np.zeros(scores.shape, np.int8)
    best = scores[:, 0]
    for t in range(1, width):
        options = best[:, :, None] + transitions
        came[:, t] = options.argmax(axis=1)
        best = np.where(valid[:, t, None], options.max(axis=1) + scores[:, t], best)
    labels = np.zeros((n, width), np.int64)
    label, rows = best.argmax(axis=1), np.arange(n)
    for t in range(width - 1, -1, -1):
        labels[:, t] = np.where(valid[:, t], label, 0)
        if t:
            label = np.where(valid[:, t], came[rows, t, label], label)
    return labels


@dataclass(frozen=True)
class ChainWeights:
    features: np.ndarray  # (features, labels)
    transitions: np.ndarray  # (labels, labels)

    def token_scores(self, feature: np.ndarray, token: np.ndarray, n_tokens: int) -> np.ndarray:
        found = self.features[feature]
        return np.stack([np.bincount(token, found[:, k], n_tokens) for k in range(found.shape[1])], axis=1)


def fit(feature: np.ndarray, token: np.ndarray, n_features: int, chains: np.ndarray, labels: np.ndarray, valid: np.ndarray, n_labels: int, iterations: int = 60, rate: float = 0.1, decay: float = 1e-4) -> ChainWeights:
    """Maximise the likelihood of labelled chains with Adam on the exact gradient."""
    n_tokens, places = int(chains.max()) + 1, int(valid.sum())
    truth = np.eye(n_labels)[labels] * valid[:, :, None]
    paired = truth[:, :-1].reshape(-1, n_labels).T @ truth[:, 1:].reshape(-1, n_labels)
    weights = [np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for i in range(1, iterations + 1):
        model = ChainWeights(*weights)
        expected, pairs = posteriors(model.token_scores(feature, token, n_tokens)[chains], model.transitions, valid)
        missed = (truth - expected * valid[:, :, None]).reshape(-1, n_labels)
        by_token = [np.bincount(chains.ravel(), missed[:, k], n_tokens) for k in range(n_labels)]
        slopes = [np.stack([np.bincount(feature, g[token], n_features) for g in by_token], axis=1) / places - decay * weights[0], (paired - pairs) / places - decay * weights[1]]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            weights[k] = weights[k] + rate * (first[k] / (1 - 0.9**i)) / (np.sqrt(second[k] / (1 - 0.999**i)) + 1e-8)
    return ChainWeights(*weights)
