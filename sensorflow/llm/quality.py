"""Document quality by positive-unlabelled learning.

Only texts known to be good are trusted; all others are a mixture of good and bad ones. A
small network is trained on the non-negative form of the unbiased risk, which needs the
share of good texts in the mixture; that share is estimated first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts
from sensorflow.llm.tables import bounded_sample

HIDDEN = 24
# The score of every text where there is too little to learn from.
UNDECIDED = 0.5
# Bytes by kind: space, line end, letter, capital, digit, usual sign, other sign, beyond ASCII.
KINDS = np.array(
    [
        0 if b == 32 else 1 if b in (10, 13) else 3 if 65 <= b <= 90 else 2 if 97 <= b <= 122 else 4 if 48 <= b <= 57
        else 5 if b in b".,;:?'\"()-" else 7 if b >= 128 else 6
        for b in range(256)
    ]
)


def text_features(text: str) -> list[float]:
    """Shares of kinds of characters, word lengths, and how much words and lines repeat."""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    kinds = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=8) / max(1, len(data))
    count = max(1, len(words))
    return [
        *np.sqrt(kinds),
        np.log1p(len(words)),
        np.log1p(len(data) / count),
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        np.log1p(len(data) / len(lines)),
    ]


class TooFewTexts(ValueError):
    """There are not two trusted and two unlabelled texts to learn from."""


@dataclass
class QualityModel:
    """Standardisation and the weights of a network with one hidden layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights[0] + self.weights[1])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of being good."""
        return 1 / (1 + np.exp(-np.clip(self.hidden(features) @ self.weights[2] + self.weights[3], -30, 30)))


def train(good: np.ndarray, mixed: np.ndarray, prior: float, rounds: int, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss.

    The risk of calling bad texts good is that of the mixture less that of its good part. Where
    a step finds the difference negative, which is over-fitting, it goes the other way.
    """
    random = np.random.default_rng(seed)
    both = np.concatenate([good, mixed])
    shape = good.shape[1]
    weights = [random.normal(0, shape**-0.5, (shape, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3, weights, prior)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for turn in range(1, rounds + 1):
        g, m = good[random.integers(0, len(good), 512)], mixed[random.integers(0, len(mixed), 512)]
        rows = np.concatenate([g, m])
        chance = model.scores(rows)
        p, q = chance[: len(g)], chance[len(g) :]
        # d loss(z, +1)/dz = p - 1 and d loss(z, -1)/dz = p.
        bad_risk = -np.log(1 - q + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        if bad_risk >= 0:
            slope = np.concatenate([prior * (p - 1 - p) / len(g), q / len(m)])
        else:
            slope = np.concatenate([prior * p / len(g), -q / len(m)])
        inside = model.hidden(rows)
        inner = slope[:, None] * weights[2] * (1 - inside**2)
        x = np.clip((rows - model.mean) / model.scale, -8, 8)
        for i, gradient in enumerate((x.T @ inner, inner.sum(axis=0), inside.T @ slope, np.array([slope.sum()]))):
            first, second = moments[i]
            gradient = gradient + 1e-4 * weights[i]
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            weights[i] -= 0.01 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
    return model


def good_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """The largest share of the mixture that can be good.

    Any set of texts holds at least that share of its part of the good ones; the sets tried are
    those above a score that tells the two samples apart, with half of the good texts or more.
    """
    order = np.sort(good)
    shares = [np.mean(mixed >= order[int(len(order) * part)]) / np.mean(good >= order[int(len(order) * part)]) for part in np.arange(0.02, 0.5, 0.02)]
    return float(np.clip(min(shares), 0.05, 0.98))


def learn(good: np.ndarray, mixed: np.ndarray, rounds: int = 3000) -> QualityModel:
    half_good, half_mixed = len(good) // 2, len(mixed) // 2
    first = train(good[:half_good], mixed[:half_mixed], 0.5, rounds // 3)
    prior = good_share(first.scores(good[half_good:]), first.scores(mixed[half_mixed:]))
    return train(good, mixed, prior, rounds)


def features_of(texts: list[str]) -> np.ndarray:
    return np.array([text_features(t) for t in texts])


def judge(texts: list[str], score: Callable[[np.ndarray], np.ndarray]) -> dict[str, object]:
    return {"score": score(features_of(texts))}


def fit_quality(good: DataFrame, mixed: DataFrame, text: str = "text", key: str = "doc_id", max_rows: int = 10_000) -> QualityModel:
    """A model from trusted good texts and unlabelled ones, max_rows of each at most.

    The rows are picked by the hash of `key`; only their features come to the driver. With fewer
    than two good or two unlabelled texts it raises TooFewTexts, as each half is used apart.
    """
    samples = []
    for rows in (good, mixed):
        made = map_texts(bounded_sample(rows, key, max_rows), lambda texts: {"features": features_of(texts).tolist()}, {"features": "array<double>"}, [key], text)
        found = made.orderBy(F.xxhash64(key, "features")).select("features").toPandas()
        if len(found) < 2:
            raise TooFewTexts("quality needs two trusted texts and two unlabelled ones")
        samples.append(np.stack(found.features.to_numpy()))
    return learn(*samples)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of docs with score, the probability (0 to 1) that the whole text is good.

    Null and empty texts are scored by the same features as others. Equal texts score alike.
    """
    return map_texts(docs, partial(judge, score=model.scores), {"score": "double"}, keep, text)
