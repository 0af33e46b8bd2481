"""Small texts and tables that the tests build. Names, secrets and insults in them are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, secrets string, score string, matches string, n_words string"


def words(seed: int, count: int, letters: str = "abcdefghiklmnoprstu") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(count))


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with further columns that have the names of results."""
    return spark.createDataFrame([(key, text, None, "s", None, "m", None) for key, text in texts], SCHEMA)


# Null, empty and blank texts, repeated rows and keys, no key, one very long text and one long word.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no key here"), (5, words(5, 40_000)),
    (6, "x" * 50_000), (7, "é" * 30 + " ŒUVRE İstanbul ǅ 🙂 ́e"), (8, "a  b ▁c "),
]
