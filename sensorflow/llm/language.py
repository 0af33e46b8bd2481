"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector is the product of its
letters' vectors, each rotated by its place in the n-gram; a text's vector is the sum over
its n-grams, and a language's prototype the sum over its texts. Texts take the language
whose prototype has the largest cosine with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts, text_slices
from sensorflow.llm.shingles import MULTIPLIER, mix
from sensorflow.llm.tables import sample_of_each

DIMENSIONS = 1024
GRAM = 3
UNDETERMINED = "und"
# Texts whose n-grams are counted in one dense table, and text that is taken on at once. Both
# bound a task's memory.
TEXTS_AT_ONCE = 128
SLICE_BYTES = 1 << 20


@cache
def letter_table() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The +1/-1 vector of each code point, the same on every machine; 0 is the word boundary."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(MULTIPLIER) + words
    bits = np.unpackbits(mix(mix(seeds)).astype("<u8").view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """Bind the rotated vectors of the letters of each n-gram, which packs 21 bits a letter."""
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(GRAM):
        letters, where = np.unique((grams >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        bound *= np.roll(letter_vectors(letters), place, axis=1)[where]
    return bound.astype(np.float32)


def letter_grams(text: str) -> np.ndarray:
    """Packed n-grams of the lower-case letters of a text; other characters part words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letters = letter_table()[points]
    if not letters.any():
        return np.empty(0, np.int64)
    points[~letters] = 0
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    points = np.concatenate([[0], points[kept], [0]])
    if len(points) > 3 and points[-2] == 0:
        points = points[:-1]
    return sum(points[i : len(points) - GRAM + 1 + i] << (21 * i) for i in range(GRAM))


def text_vectors(texts: list[str]) -> np.ndarray:
    """A row for each text: the sum of its n-gram vectors, zero without letters."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        grams = [letter_grams(t) for t in texts[start : start + TEXTS_AT_ONCE]]
        names, where = np.unique(np.concatenate(grams), return_inverse=True)
        if len(names):
            owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
            counts = np.bincount(owner * len(names) + where, minlength=len(grams) * len(names))
            counts = counts.reshape(len(grams), len(names)).astype(np.float32)
            for part in range(0, len(names), 4096):
                vectors[start : start + len(grams)] += counts[:, part : part + 4096] @ gram_vectors(names[part : part + 4096])
    return vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, place, total) of the unit vectors of one partition's texts."""
    totals: dict[str, np.ndarray] = {}
    for part in (part for batch in batches for part in text_slices(batch, 1, SLICE_BYTES)):
        languages = np.array(part.column(0).to_pylist(), object)
        vectors = unit(text_vectors([t or "" for t in part.column(1).to_pylist()]))
        for language in set(languages):
            totals[language] = totals.get(language, 0) + vectors[languages == language].sum(axis=0, dtype=np.float64)
    for language, total in totals.items():
        arrays = [pa.array([language] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)]
        yield pa.RecordBatch.from_arrays(arrays, names=["lang", "place", "total"])


def language_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 20_000, key: str = "doc_id") -> dict[str, np.ndarray]:
    """The unit prototype of each language of `labelled`, from about max_rows of its rows at most.

    Rows with a null language don't count. The rows are picked for each language apart, so a rare
    one has its prototype too, and by the hash of `key`, so each run takes the same ones. The driver gets one vector for each language.
    """
    known = labelled.where(F.col(lang).isNotNull())
    sample = sample_of_each(known, lang, key, max_rows).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    totals = sample.mapInArrow(bundle, "lang string, place int, total double").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    table = totals.toPandas().pivot(index="lang", columns="place", values="total").sort_index()
    return dict(zip(table.index, unit(table.to_numpy(np.float64)), strict=True))


def closest(texts: list[str], names: list[str], prototypes: np.ndarray) -> dict[str, object]:
    vectors = unit(text_vectors(texts))
    lettered = vectors.any(axis=1)
    if not names:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    cosines = vectors.astype(np.float64) @ prototypes.T
    best = cosines.argmax(axis=1)
    scores = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0.0)
    return {"lang_pred": [names[b] if known else UNDETERMINED for b, known in zip(best, lettered, strict=True)], "score": scores}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of docs with lang_pred and score, the cosine with its prototype (0 to 1).

    Null texts and texts without letters get the language `und` and the score 0, and so does
    every text if there are no prototypes. Ties go to the first language by name. Each row is
    judged on its whole text alone, so repeated rows get equal results.
    """
    names = list(prototypes)
    table = np.array([prototypes[n] for n in names])
    return map_texts(docs, partial(closest, names=names, prototypes=table), {"lang_pred": "string", "score": "double"}, keep, text, SLICE_BYTES)
