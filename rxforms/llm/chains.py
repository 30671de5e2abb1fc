"""Linear-chain conditional random fields in numpy.

Elements of all sequences lie one after another in flat arrays. Every step of a
recursion handles one position of all sequences that are long enough, so the
number of numpy calls depends on the longest sequence, not on their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class _Steps:
    """For each position, the flat indexes of the elements there, longest sequences first."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        order = np.argsort(-lengths, kind="stable")
        self.starts, lengths = starts[order], lengths[order]
        longest = int(lengths[0]) if len(lengths) else 0
        self.active = np.searchsorted(-lengths, -np.arange(longest), "left")
        self.ends = self.starts[lengths > 0] + lengths[lengths > 0] - 1

    def __len__(self) -> int:
        return len(self.active)

    def __getitem__(self, t: int) -> np.ndarray:
        return self.starts[: self.active[t]] + t


@dataclass(frozen=True)
class LinearChain:
    """Weights of features for each label, of label pairs, and of the first label."""

    weights: np.ndarray
    pairs: np.ndarray
    first: np.ndarray

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights

    def _forward(self, scores: np.ndarray, steps: _Steps) -> np.ndarray:
        alpha = scores.copy()
        for t in range(len(steps)):
            at = steps[t]
            alpha[at] += self.first if t == 0 else _log_sum(alpha[at - 1][:, :, None] + self.pairs, 1)
        return alpha

    def _backward(self, scores: np.ndarray, steps: _Steps) -> np.ndarray:
        beta = np.zeros_like(scores)
        for t in range(len(steps) - 1, 0, -1):
            at = steps[t]
            beta[at - 1] = _log_sum(self.pairs + (scores[at] + beta[at])[:, None, :], 2)
        return beta

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each label at each element, by the forward-backward recursions."""
        if not len(features):
            return np.zeros((0, len(self.first)))
        steps, scores = _Steps(lengths), self._emissions(features)
        both = self._forward(scores, steps) + self._backward(scores, steps)
        return np.exp(both - _log_sum(both, 1)[:, None])

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest label sequence (Viterbi); ties go to the lower label."""
        if not len(features):
            return np.zeros(0, np.int64)
        steps, best = _Steps(lengths), self._emissions(features)
        back = np.zeros(best.shape, np.int64)
        for t in range(len(steps)):
            at = steps[t]
            if t == 0:
                best[at] += self.first
                continue
            ways = best[at - 1][:, :, None] + self.pairs
            back[at] = ways.argmax(1)
            best[at] += ways.max(1)
        labels = np.zeros(len(best), np.int64)
        labels[steps.ends] = best[steps.ends].argmax(1)
        for t in range(len(steps) - 1, 0, -1):
            at = steps[t]
            labels[at - 1] = back[at, labels[at]]
        return labels


def fit_chain(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_labels: int,
    penalty: float = 1e-3,
    steps: int = 300,
    rate: float = 0.1,
) -> LinearChain:
    """Maximise the sequences' conditional likelihood less an L2 penalty, by Adam on the exact gradient."""
    n, k = features.shape
    walk = _Steps(lengths)
    truth = np.eye(n_labels)[labels]
    observed = [features.T @ truth, np.zeros((n_labels, n_labels)), np.zeros(n_labels)]
    for t in range(len(walk)):
        at = walk[t]
        if t:
            np.add.at(observed[1], (labels[at - 1], labels[at]), 1)
        else:
            observed[2] += truth[at].sum(0)
    values = [np.zeros((k, n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels)]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        chain = LinearChain(*values)
        scores = chain._emissions(features)
        alpha, beta = chain._forward(scores, walk), chain._backward(scores, walk)
        norm = _log_sum(alpha + beta, 1)
        p = np.exp(alpha + beta - norm[:, None])
        expected = [features.T @ p, np.zeros((n_labels, n_labels)), np.zeros(n_labels)]
        for t in range(len(walk)):
            at = walk[t]
            if t:
                both = alpha[at - 1][:, :, None] + chain.pairs + (scores[at] + beta[at])[:, None, :]
                expected[1] += np.exp(both - norm[at][:, None, None]).sum(0)
            else:
                expected[2] += p[at].sum(0)
        for i, value in enumerate(values):
            slope = (observed[i] - expected[i]) / max(1, n) - penalty * value
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            step_size = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            values[i] = value + step_size * mean[i] / (np.sqrt(square[i]) + 1e-8)
    return LinearChain(*values)
