"""Linear-chain conditional random fields with two labels, in numpy.

Sequences lie end to end in flat arrays; every step of the forward and
backward passes handles one position of all sequences at once.  Messages are
kept as log odds of label 1 against label 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """``weights`` turn features into the log odds of label 1 at a position;
    ``steps[i, j]`` is the log potential of going from label i to label j."""

    weights: np.ndarray
    steps: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights


def _walk(lengths: np.ndarray):
    """For each position from the start: flat indexes of the sequences that have it."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, left = starts[order], -lengths[order]
    for t in range(int(lengths.max(initial=0))):
        yield starts[:np.searchsorted(left, -t, side="left")] + t


def step(steps: np.ndarray, into: np.ndarray) -> np.ndarray:
    """Log odds after one step, for log odds ``into`` before it.

    ``steps`` is [2, 2] or, with a potential of its own per sequence, [2, 2, n].
    """
    return np.logaddexp(steps[0, 1], steps[1, 1] + into) - np.logaddexp(steps[0, 0], steps[1, 0] + into)


def messages(emissions: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward (own emission included) and backward (excluded) log odds.

    ``steps[..., k]``, if given per position, is the step into position k.
    """
    forward, backward = emissions.astype(float), np.zeros(len(emissions))
    at = lambda s, i: s if s.ndim == 2 else s[:, :, i]
    walk = list(_walk(lengths))
    for i in walk[1:]:
        forward[i] += step(at(steps, i), forward[i - 1])
    back = steps.swapaxes(0, 1)
    for i in reversed(walk[1:]):
        backward[i - 1] = step(at(back, i), emissions[i] + backward[i])
    return forward, backward


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray,
        rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Chain:
    """Maximise the likelihood of the label sequences by gradient steps."""
    weights, steps = np.zeros(features.shape[1]), np.zeros((2, 2))
    if not len(labels):
        return Chain(weights, steps)
    first = np.zeros(len(labels), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    later = np.flatnonzero(~first)
    seen = np.bincount(2 * labels[later - 1].astype(int) + labels[later].astype(int), minlength=4).reshape(2, 2)
    mean, square = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for n in range(1, rounds + 1):
        emissions = features @ weights
        forward, backward = messages(emissions, lengths, steps)
        f, b = forward[later - 1], (emissions + backward)[later]
        pairs = np.stack([np.full(len(later), steps[0, 0]), steps[0, 1] + b, steps[1, 0] + f, steps[1, 1] + f + b])
        pairs = np.exp(pairs - pairs.max(0, initial=-1e9))
        expected = (pairs / pairs.sum(0)).sum(1).reshape(2, 2)
        slope = np.concatenate([features.T @ (labels - probability(forward + backward)), (seen - expected).ravel()])
        slope = slope / len(labels) - decay * np.concatenate([weights, steps.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        move = rate * mean / (1 - 0.9 ** n) / (np.sqrt(square / (1 - 0.999 ** n)) + 1e-9)
        weights, steps = weights + move[:-4], steps + move[-4:].reshape(2, 2)
    return Chain(weights, steps)
