"""A linear-chain conditional random field with two tags, over many sequences at once.

Tag 1 marks a token. Its score is relative to tag 0: the token's own, plus that of the step
from the tag before. Sequences are stored side by side by their step in the chain, so that
one numpy operation moves all of them on by one token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Packed:
    """Order of the tokens by step, longest sequence first, and the number of sequences at each step."""

    order: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> Packed:
        lengths = np.asarray(lengths, np.int64)
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        order = np.lexsort((np.repeat(-lengths, lengths), steps))
        return cls(order, np.bincount(steps) if len(steps) else np.zeros(0, np.int64))


def marginals(scores: np.ndarray, packed: Packed, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: P(tag 1) of each token, and the expected number of each tag pair (2 x 2).

    steps[a, b] is the score of tag b after tag a.
    """
    factor = np.exp(np.clip(scores[packed.order], -30, 30))
    emit = np.stack([np.ones_like(factor), factor], axis=1)
    move = np.exp(steps)
    ends = np.cumsum(packed.counts)
    forward = np.empty_like(emit)
    for step, (end, count) in enumerate(zip(ends, packed.counts, strict=True)):
        here = slice(end - count, end)
        if step:
            before = end - count - packed.counts[step - 1]
            forward[here] = (forward[before : before + count] @ move) * emit[here]
        else:
            forward[here] = emit[here]
        forward[here] /= forward[here].sum(axis=1, keepdims=True)
    backward = np.ones_like(emit)
    pairs = np.zeros((2, 2))
    for step in range(len(ends) - 1, 0, -1):
        count, start = packed.counts[step], ends[step] - packed.counts[step]
        before = start - packed.counts[step - 1]
        ahead = backward[start : start + count] * emit[start : start + count]
        joint = forward[before : before + count, :, None] * move * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        ahead = ahead @ move.T
        backward[before : before + count] = ahead / ahead.sum(axis=1, keepdims=True)
    both = forward * backward
    marked = np.empty(len(scores))
    marked[packed.order] = both[:, 1] / both.sum(axis=1)
    return marked, pairs


def fit(features: np.ndarray, n_features: int, tags: np.ndarray, lengths: np.ndarray, rounds: int, penalty: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and the scores of steps, by maximum likelihood with Adam.

    features: a row of feature numbers for each token, -1 for none.
    """
    packed = Packed.of(lengths)
    weights, steps = np.zeros(n_features + 1), np.zeros((2, 2))
    first = np.zeros(len(tags), bool)
    first[np.cumsum(lengths) - lengths] = True
    follow = ~first
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[np.flatnonzero(follow) - 1], tags[follow]), 1)
    moments = [np.zeros((2, n_features + 1)), np.zeros((2, 2, 2))]
    for turn in range(1, rounds + 1):
        marked, pairs = marginals(weights[features].sum(axis=1), packed, steps)
        error = np.repeat((tags - marked)[:, None], features.shape[1], axis=1)
        slope = np.bincount(features.ravel() % (n_features + 1), error.ravel(), n_features + 1)
        slope[-1] = 0
        for value, gradient, moment in ((weights, slope - penalty * weights, moments[0]), (steps, seen - pairs, moments[1])):
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.99 * moment[1] + 0.01 * gradient**2
            value += 0.3 * (moment[0] / (1 - 0.9**turn)) / (np.sqrt(moment[1] / (1 - 0.99**turn)) + 1e-8)
    return weights[:-1], steps
