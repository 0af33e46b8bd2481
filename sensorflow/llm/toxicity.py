"""Toxic passages and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts
from sensorflow.llm.chain_field import Packed, fit, marginals
from sensorflow.llm.near_duplicates import BAND_ROWS, SLOTS
from sensorflow.llm.shingles import band_hashes, shingle_set, super_minhash
from sensorflow.llm.tables import bounded_bytes, bounded_sample

TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]")
# Words that are less likely to be toxic than this say nothing about their text.
LEAST_CHANCE = 0.1
# A sequence is a sentence; a longer run of words goes on in a new one.
LONGEST = 200
# Text of each kind that is gathered to learn from.
SAMPLE_BYTES = 32 << 20
REMEMBERED = 400_000


def word_features(word: str) -> tuple[str, str, str]:
    """The word itself and its first letters, which words of one stem share."""
    return word, f"{word[:4]}*", f"{word[:5]}*" if len(word) > 4 else "*"


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    # A text's score is a logistic function of its evidence, with this slope and offset.
    document: tuple[float, float]


class WordScores(dict):
    """The model's score of each word, worked out when the word is first met."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> float:
        get = self.model.weights.get
        score = self[word] = self.model.bias + sum(get(f, 0.0) for f in word_features(word))
        return score


def lower_in_place(text: str) -> str:
    """The text in lower case, each character at its old place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(low if len(low := c.lower()) == 1 else c for c in text)


def sentences(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words in lower case, the length of each sequence, and how many words each text has."""
    words: list[str] = []
    lengths: list[int] = []
    counts = []
    for text in texts:
        before, start = len(words), len(words)
        for token in TOKEN.findall(lower_in_place(text)):
            if token in ".!?\n" or len(words) - start == LONGEST:
                if len(words) > start:
                    lengths.append(len(words) - start)
                    start = len(words)
                if token in ".!?\n":
                    continue
            words.append(token)
        if len(words) > start:
            lengths.append(len(words) - start)
        counts.append(len(words) - before)
    return words, np.array(lengths, np.int64), np.array(counts, np.int64)


def unlike_texts(texts: list[str]) -> list[int]:
    """Places of the texts without those that are copies or near copies of an earlier one."""
    bands = band_hashes(super_minhash([shingle_set(t, 3) for t in texts], SLOTS), BAND_ROWS).tolist()
    seen: set[tuple[int, int]] = set()
    found = []
    for place, own in enumerate(bands):
        keys = set(enumerate(own))
        if not keys & seen:
            found.append(place)
        seen |= keys
    return found


def telling_features(texts: list[str], toxic: list[int]) -> set[str]:
    """Features in a thirtieth of the toxic texts or more, and at least five times rarer in others.

    They must be in five toxic texts, or in a third of them if there are fewer than fifteen.
    """
    held = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        held[label].update({f for word in set(TOKEN.findall(lower_in_place(text))) if word.isalpha() for f in word_features(word)})
    totals = [max(1, toxic.count(0)), max(1, toxic.count(1))]
    return {f for f, n in held[1].items() if f != "*" and n >= max(min(5, totals[1] / 3), totals[1] / 30) and n / totals[1] > 5 * (held[0][f] + 0.5) / totals[0]}


def evidence(chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the sum of -log(1 - p) over the words that are toxic with probability p."""
    each = np.where(chances >= LEAST_CHANCE, -np.log1p(-np.minimum(chances, 1 - 1e-4)), 0)
    totals = np.concatenate([[0], np.cumsum(each)])
    ends = np.cumsum(counts)
    return np.maximum(totals[ends] - totals[ends - counts], 0)


def logistic_line(x: np.ndarray, label: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one variable, with both classes weighing the same."""
    table = np.column_stack([x, np.ones(len(x))])
    weight = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    line = np.zeros(2)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(table @ line, -30, 30)))
        slope = table.T @ (weight * (label - chance)) - 1e-3 * line
        bend = (table * (weight * chance * (1 - chance))[:, None]).T @ table + 1e-3 * np.eye(2)
        line += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(line[0]), float(line[1])


def train(texts: list[str], toxic: list[int], rounds: int = 30) -> ToxicityModel:
    """Tag the words of toxic texts that have a telling feature, and fit the field to these tags.

    Near copies count once, so that a text with many of them doesn't make its words telling.
    """
    if 1 not in toxic or 0 not in toxic:
        return ToxicityModel({}, -10.0, np.zeros((2, 2)), (0.0, -10.0 if 1 not in toxic else 10.0))
    places = unlike_texts(texts)
    texts, toxic = [texts[i] for i in places], [toxic[i] for i in places]
    telling = telling_features(texts, toxic)
    if not telling:
        # Nothing tells toxic texts from others, so each gets the share of toxic ones.
        share = sum(toxic) / len(toxic)
        return ToxicityModel({}, -10.0, np.zeros((2, 2)), (0.0, float(np.log(share / (1 - share)))))
    words, lengths, counts = sentences(texts)
    common = Counter(f for word in words for f in word_features(word))
    names = {f: i for i, f in enumerate(sorted(f for f, n in common.items() if n >= min(3, sum(toxic)) and f != "*"))}
    kinds = {word: [len(names), *(names.get(f, -1) for f in word_features(word))] for word in set(words)}
    marked = {word: int(any(f in telling for f in word_features(word))) for word in kinds}
    features = np.array([kinds[word] for word in words], np.int64).reshape(len(words), -1)
    tags = np.array([marked[word] for word in words], np.int64) * np.repeat(toxic, counts)
    weights, steps = fit(features, len(names) + 1, tags, lengths, rounds)
    chances, _ = marginals(weights[features].sum(axis=1), Packed.of(lengths), steps)
    line = logistic_line(evidence(chances, counts), np.array(toxic))
    return ToxicityModel({f: w for f, i in names.items() if abs(w := float(weights[i])) > 1e-3}, float(weights[-1]), steps, line)


# The scores of the model in use, which a worker keeps from one batch of texts to the next.
SCORES: list[WordScores] = []


def tag(texts: list[str], model: Broadcast) -> dict[str, object]:
    if not SCORES or SCORES[0].model is not model.value or len(SCORES[0]) > REMEMBERED:
        SCORES[:] = [WordScores(model.value)]
    scores = SCORES[0]
    words, lengths, counts = sentences(texts)
    own = np.fromiter(map(scores.__getitem__, words), np.float64, len(words))
    chance, _ = marginals(own, Packed.of(lengths), model.value.steps)
    ends = np.cumsum(counts)
    slope, offset = model.value.document
    score = 1 / (1 + np.exp(-np.clip(slope * evidence(chance, counts) + offset, -30, 30)))
    spans: list[list[dict]] = [[] for _ in texts]
    toxic = np.flatnonzero(chance >= 0.5)
    owner = np.searchsorted(ends, toxic, side="right")
    for i in set(owner.tolist()):
        places = [m.span() for m in TOKEN.finditer(lower_in_place(texts[i])) if m[0] not in ".!?\n"]
        spans[i] = [{"start": places[j][0], "end": places[j][1]} for j in toxic[owner == i] - (ends[i] - counts[i])]
    return {"score": score, "spans": spans}


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", max_rows: int = 1500) -> ToxicityModel:
    """A model from labelled documents: max_rows toxic ones and as many others at most.

    Rows with a null label don't count. The rows are picked by the hash of `key`; of very long
    texts fewer are taken, so that neither kind has more than about SAMPLE_BYTES. The labels
    are of whole documents; the words that tell toxic ones from others become tagged tokens.
    """
    texts, toxic = [], []
    for value in (0, 1):
        chosen = bounded_sample(labelled.where(F.col(label) == value), key, max_rows)
        rows = bounded_bytes(chosen.select(F.coalesce(F.col(text), F.lit("")).alias("text")), "text", SAMPLE_BYTES).orderBy(F.xxhash64("text")).toPandas()
        texts += rows.text.tolist()
        toxic += [value] * len(rows)
    return train(texts, toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of docs with score and spans.

    A word's probability to be part of a toxic passage is evidence against its text; score (0
    to 1) grows with the sum. spans lists the words where it is 0.5 or more, by start and end in
    code points. Null texts and texts without words have no evidence and get the lowest score.
    Each text counts whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, partial(tag, model=shared), {"score": "double", "spans": "array<struct<start:int,end:int>>"}, keep, text)
