"""Token ids of whole texts by a tokenizers model, encoding each distinct word once."""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, normalizers

# Distinct words whose ids a worker remembers before it starts anew: some 100 MB.
REMEMBERED = 400_000
# Letters of Latin-1 that have one form in lower case, and the signs that may follow them.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for `count` places of each row, one row after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


@contextmanager
def collector_paused() -> Iterator[None]:
    """Keep Python from searching for reference cycles, which takes long among many small lists."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


def flat(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some lists, and the length of each list."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(counts.sum())), counts


def lower_case_ids(tokenizer: Tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Encodes words for a byte-level model that takes lower case and parts letters from signs.

    Normalising and splitting take most of the time. They have nothing to do for a Latin word
    in lower case, so its letters go to the library's model at once, if it is the first word
    with these letters, and the signs after it are looked up.
    """
    model, spell = tokenizer.model, normalizers.ByteLevel().normalize_str
    signs: dict[str, tuple[int, ...]] = {"": ()}
    stems: dict[str, tuple[int, ...]] = {}

    def encode(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def ids_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, others = [], []
        for word in words:
            match = LATIN_WORD.fullmatch(word)
            if not match:
                others.append(len(found))
                found.append(())
                continue
            letters, after = match[1].lower(), match[2]
            if after not in signs:
                signs[after] = tuple(encode([after])[0])
            ids = stems.get(letters)
            if ids is None:
                spelled = letters if letters.isascii() else spell(letters)
                ids = stems[letters] = tuple([token.id for token in model.tokenize(spelled)])
            found.append(ids + signs[after] if after else ids)
        for place, ids in zip(others, encode([words[i] for i in others]), strict=True):
            found[place] = ids
        if len(signs) > 10_000:
            signs.clear()
            signs[""] = ()
        if len(stems) > REMEMBERED:
            stems.clear()
        return *flat(found), np.ones(len(words), bool)

    return ids_of


class Numbers(dict):
    """Numbers words in the order in which they are first asked for; `new` lists those since it was emptied."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes texts word by word, for tokenizers whose tokens never cross a space.

    ids_of encodes a batch of words; a word seen before is looked up. It returns all ids, how
    many each word has, and whether another implementation, if it asks one, agrees on the word.
    """

    def __init__(self, ids_of: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], remembered: int = REMEMBERED) -> None:
        self.ids_of = ids_of
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.agrees = np.empty(0, bool)

    def learn(self, words: list[str]) -> None:
        ids, counts, agrees = self.ids_of(words)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])
        self.agrees = np.concatenate([self.agrees, agrees])

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For texts as lists of their words: all ids, how many each text has, whether all its words agree."""
        if len(self.known) > self.remembered:
            self.forget()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
        if self.known.new:
            with collector_paused():
                self.learn(self.known.new)
            self.known.new = []
        counts = self.counts[which]
        ids = self.ids[expand(self.starts[which], counts)]
        ends = np.cumsum(sizes)
        totals = np.concatenate([[0], np.cumsum(counts)])
        wrong = np.concatenate([[0], np.cumsum(~self.agrees[which])])
        return ids, totals[ends] - totals[ends - sizes], wrong[ends] == wrong[ends - sizes]
