"""Stretches of a text that repeat themselves: generation loops, counters, copied phrases.

A run is a stretch of consecutive words that has a smallest period q (words q apart are equal),
holds at least four periods and six words, and cannot be extended by a neighbouring word.

All suffixes of a text are sorted, and classes of them are united in the order of falling
common length. The positions of a class are kept in order, so that the union shows which
positions become neighbours. Neighbours at distance d whose suffixes share at least 3d words
are the first two periods of a run.
"""

from __future__ import annotations

from bisect import bisect
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from sensorflow.llm.batches import map_texts

LEAST_PERIODS = 4
LEAST_WORDS = 6
# A run's suffixes share at least this many words with the suffixes one period later.
LEAST_COMMON = LEAST_WORDS - 1

RUN_COLUMNS = {"runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"}


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def repeated_places(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether the LEAST_COMMON words from each place on may occur again in the same text.

    Compared by hash: a place that repeats is always found, another one hardly ever.
    """
    count = len(words) - LEAST_COMMON + 1
    found = np.zeros(len(words), dtype=bool)
    if count < 2:
        return found
    mixed = owner[:count].astype(np.uint64)
    for i in range(LEAST_COMMON):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count].astype(np.uint64)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words in the order of their suffixes, and the words each shares with the one before.

    Sorted by doubling: ranks[k] orders the places by their first 2**k words. Places whose
    rank is already theirs alone are not sorted again.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    ranks = []
    keys = words[order]
    while True:
        first = np.r_[True, keys[1:] != keys[:-1]]
        if not ranks:
            rank = np.empty(size + 1, dtype=np.int32)
            rank[size] = -1
            rank[order] = np.maximum.accumulate(np.where(first, np.arange(size), 0))
            slots = np.arange(size)
        else:
            rank = ranks[-1].copy()
            rank[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0))
        ranks.append(rank)
        starts = np.append(first, True)
        tied = ~(starts[:-1] & starts[1:])
        slots = slots[tied]
        if not len(slots):
            break
        places = order[slots]
        reach = np.minimum(places + (1 << (len(ranks) - 1)), size)
        keys = rank[places].astype(np.int64) * (size + 2) + rank[reach] + 1
        by_key = np.argsort(keys, kind="stable")
        order[slots] = places[by_key]
        keys = keys[by_key]
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size, dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = (ranks[k][left] == ranks[k][right]) & (left < size) & (right < size)
        step = same.astype(np.int64) << k
        common[1:] += step
        left = np.minimum(left + step, size)
        right = np.minimum(right + step, size)
    return order, common


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of the word numbers, by start and period."""
    order, common = sorted_suffixes(words)
    edges = np.flatnonzero(common >= LEAST_COMMON)
    edges = edges[np.argsort(-common[edges], kind="stable")].tolist()
    places, common, values = order.tolist(), common.tolist(), words.tolist()
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def root_of(i: int) -> int:
        while (above := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[above]
        return i

    periods: dict[tuple[int, int], int] = {}
    for edge in edges:
        shared = common[edge]
        a, b = root_of(edge - 1), root_of(edge)
        large, small = members.pop(a, None) or [places[a]], members.pop(b, None) or [places[b]]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        last = None
        for place in small:
            at = bisect(large, place)
            # Two places of the same class were neighbours before.
            pairs = [(large[at - 1], place)] if at and large[at - 1] != last else []
            if at < len(large):
                pairs.append((place, large[at]))
            for start, later in pairs:
                period = later - start
                if period * (LEAST_PERIODS - 1) <= shared and (not start or values[start - 1] != values[later - 1]):
                    # The same stretch may be met with a multiple of its period.
                    stretch = (start, shared + period)
                    periods[stretch] = min(period, periods.get(stretch, period))
            large.insert(at, place)
            last = place
        parent[b] = a
        members[a] = large
    return sorted((start, length, period) for (start, length), period in periods.items())


def kept_words(count: int, runs: list[tuple[int, int, int]]) -> bytearray:
    """1 for each word that stays when only the first period of every run is kept."""
    kept = bytearray(b"\x01") * count
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return kept


def runs_of_texts(texts: list[str]) -> dict[str, list]:
    """The runs of each text, and the text without their repeats."""
    split = [text.encode("utf-8", "replace").split() for text in texts]
    numbers = WordNumbers()
    lengths = np.array([len(words) for words in split], dtype=np.int64)
    ends = np.cumsum(lengths)
    flat = np.fromiter((numbers[w] for words in split for w in words), np.int64, int(lengths.sum()))
    again = np.append(0, np.cumsum(repeated_places(flat, np.repeat(np.arange(len(split)), lengths))))
    repeats = again[ends] - again[ends - lengths]
    runs, collapsed = [], []
    for words, end, length, some in zip(split, ends.tolist(), lengths.tolist(), repeats.tolist(), strict=True):
        found = find_runs(flat[end - length : end]) if some else []
        runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
        collapsed.append(b" ".join(compress(words, kept_words(length, found)) if found else words).decode())
    return {"runs": runs, "collapsed": collapsed}


def periodic_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep`, the runs of each text, and `collapsed`, the text without their repeats.

    Words are what ASCII white space parts, compared exactly and numbered from 0. runs holds
    start, length and period in words, by start, then period. collapsed keeps the first
    period of each run and joins the words that stay by one space. A null, empty or blank
    text has no runs and an empty collapsed text. Each row is judged by itself, so repeated
    rows get equal results; a text of any length is handled whole, in one task. A kept
    column named runs or collapsed gives way to the result.
    """
    return map_texts(docs, runs_of_texts, RUN_COLUMNS, keep, text)
