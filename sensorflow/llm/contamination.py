"""Benchmark passages in documents, found with suffix arrays of the documents.

Each task builds a suffix array over the words of its documents, a shard at a time, and
looks up every suffix of every benchmark item in it by binary search. The matches are
verbatim runs of words, each with its item and its place in the document.

Words are runs of digits, letters a-z (A-Z in lower case) and characters beyond ASCII.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts

WINDOW = 13
# Text of benchmark items that is sent to the executors at once.
BENCHMARK_BYTES = 32 << 20
MATCHES = "array<struct<item:string,start:int,length:int>>"
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
    for byte in range(256)
)


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row number and the value of start, start + 1, ... for `count` values of each row."""
    rows = np.repeat(np.arange(len(starts)), counts)
    return rows, starts[rows] + np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]


@dataclass
class BenchmarkWindows:
    """The distinct windows of a benchmark, where each is first found, and which items have it.

    An item shorter than a window is one window of its own length. Places count through
    the words of all items.
    """

    words: np.ndarray  # a row of hashes for each distinct window, zero beyond its length
    lengths: np.ndarray
    place: np.ndarray  # where each window is first found
    item_starts: np.ndarray
    item_ids: np.ndarray
    first_item: np.ndarray  # into items, for each window
    item_count: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, str]], window: int) -> BenchmarkWindows:
        hashes = [word_hashes(text) for _, text in items]
        sizes = np.array([len(h) for h in hashes], np.int64)
        item_starts = np.cumsum(sizes) - sizes
        lengths = np.minimum(sizes, window)
        item, places = expand(item_starts, np.where(sizes > 0, sizes - lengths + 1, 0))
        words = np.concatenate([np.zeros(0, np.uint64), *hashes, np.zeros(window, np.uint64)])
        column = np.arange(window)
        table = np.where(column < lengths[item][:, None], words[places[:, None] + column], 0)
        keyed = np.column_stack([lengths[item].astype(np.uint64), table])
        distinct, first, which = np.unique(keyed, axis=0, return_index=True, return_inverse=True)
        # Each window with each of its items once, however often the item repeats it.
        window_of, item_of = np.divmod(np.unique(which.reshape(-1) * len(items) + item), max(1, len(items)))
        counts = np.bincount(window_of, minlength=len(distinct))
        return cls(
            distinct[:, 1:], distinct[:, 0].astype(np.int64), places[first], item_starts,
            np.array([item for item, _ in items], object), np.cumsum(counts) - counts, counts, item_of,
        )


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of `symbols` in the order of the `depth` symbols that begin there.

    Ranks of shorter runs are joined, three at a time where they fit an integer, into
    ranks of longer ones. The end sorts first.
    """
    rank, length = symbols.astype(np.int64), 1
    order = np.argsort(rank) if depth == 1 else rank
    while length < depth:
        base = int(rank.max(initial=0)) + 2
        joined = rank.copy()
        terms = 3 if base**3 < 2**63 else 2
        for term in range(1, terms):
            step = min(term * length, depth - length)
            joined *= base
            joined[:-step] += rank[step:] + 1
        order = np.argsort(joined)
        joined = joined[order]
        rank[order] = np.cumsum(np.concatenate([[0], joined[1:] != joined[:-1]]))
        length = min(terms * length, depth)
    return order


def search(symbols: np.ndarray, order: np.ndarray, windows: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search: how many suffixes come before each window, or before and with it."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
    column = np.arange(windows.shape[1])
    padded = np.concatenate([symbols, np.full(windows.shape[1], -1)])
    while (low < high).any():
        middle = (low + high) // 2
        place = order[np.minimum(middle, len(order) - 1)]
        gap = np.where(column < lengths[:, None], padded[place[:, None] + column] - windows, 0)
        sign = gap[np.arange(len(gap)), (gap != 0).argmax(axis=1)]
        right = ((sign <= 0) if after else (sign < 0)) & (low < high)
        low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
    return low


def shard_matches(hashes: list[np.ndarray], benchmark: BenchmarkWindows) -> tuple[list[list[dict]], list[list[str]]]:
    """For each document of a shard its longest verbatim matches, and the items that they are from.

    A place is matched once, however many items have its words; the items are looked up once
    for each window of a document.
    """
    window = benchmark.words.shape[1]
    found: list[list[dict]] = [[] for _ in hashes]
    sources: list[list[str]] = [[] for _ in hashes]
    end = np.zeros(1, np.uint64)  # parts the documents; no window holds it within its length
    names, symbols = np.unique(np.concatenate([part for h in hashes for part in (h, end)]), return_inverse=True)
    known = np.minimum(np.searchsorted(names, benchmark.words), len(names) - 1)
    inside = np.arange(window) < benchmark.lengths[:, None]
    possible = np.flatnonzero(((names[known] == benchmark.words) | ~inside).all(axis=1))
    if not len(possible):
        return found, sources
    order = suffix_array(symbols, window)
    wanted, lengths = known[possible], benchmark.lengths[possible]
    first = search(symbols, order, wanted, lengths, after=False)
    row, at = expand(first, search(symbols, order, wanted, lengths, after=True) - first)
    which, place = possible[row], order[at]
    source = benchmark.place[which]
    # Matches that go on word by word in both texts lie on one diagonal.
    item = np.searchsorted(benchmark.item_starts, source, side="right") - 1
    by_run = np.lexsort((place, item, place - source))
    which, place, source, item = which[by_run], place[by_run], source[by_run], item[by_run]
    breaks = (np.diff(place) != 1) | (np.diff(source) != 1) | (np.diff(item) != 0)
    starts = np.flatnonzero(np.concatenate([[len(place) > 0], breaks]))
    ends = np.concatenate([starts[1:], [len(place)]]) - 1
    sizes = np.array([len(h) + 1 for h in hashes])
    doc_starts = np.cumsum(sizes) - sizes
    for s, e in zip(starts, ends, strict=True) if len(place) else ():
        doc = int(np.searchsorted(doc_starts, place[s], side="right")) - 1
        length = int(place[e] - place[s] + benchmark.lengths[which[e]])
        found[doc].append({"item": benchmark.item_ids[item[s]], "start": int(place[s] - doc_starts[doc]), "length": length})
    docs = np.searchsorted(doc_starts, place, side="right") - 1
    docs, windows = np.divmod(np.unique(docs * len(benchmark.lengths) + which), len(benchmark.lengths))
    edges = np.searchsorted(docs, np.arange(len(hashes) + 1))
    for doc in np.unique(docs).tolist():
        own = windows[edges[doc] : edges[doc + 1]]
        items = np.unique(benchmark.items[expand(benchmark.first_item[own], benchmark.item_count[own])[1]])
        sources[doc] = sorted(set(benchmark.item_ids[items].tolist()))
    return found, sources


def match(texts: list[str], benchmark: Broadcast) -> dict[str, object]:
    hashes = [word_hashes(t) for t in texts]
    found, items = shard_matches(hashes, benchmark.value)
    return {"n_words": [len(h) for h in hashes], "found": found, "found_items": items}


def hit_words(matches: Column) -> Column:
    """How many words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    none = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))
        return F.struct((done["words"] + fresh).alias("words"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, none, add, lambda done: done["words"])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW, item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The columns `keep` of docs with n_words, and matches and items, the benchmark passages in each text.

    A match has an item that holds it, the first word's place in the document and the length in
    words. items names all items with a match, in the order of strings. A match holds `window` words at least, or the whole of an item that has fewer. Null and blank
    texts, of documents or items, have no words and no matches. An item without an id goes
    by the empty one. Rows that repeat a document are judged alike.

    The benchmark goes to the executors in parts of bounded size, each of which is looked
    up in turn, so its size is free; a usual one is a single part.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BENCHMARK_BYTES + 1
    names = {"_text", "n_words", "matches", "items", "found", "found_items"}
    kept = [name for name in keep if name.lower() not in names]
    result = docs.select(*kept, F.col(text).alias("_text"), F.array().cast(MATCHES).alias("matches"), F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        windows = BenchmarkWindows.of([tuple(row) for row in chosen.collect()], window)
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        result = map_texts(result, partial(match, benchmark=shared), {"n_words": "bigint", "found": MATCHES, "found_items": "array<string>"}, [*kept, "matches", "items", "_text"][: None if part < parts - 1 else -1], "_text")
        items = F.array_sort(F.array_union("items", "found_items"))
        result = result.withColumns({"matches": F.concat("matches", "found"), "items": items}).drop("found", "found_items")
    return result


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth or more of a document's words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs without the documents of which benchmark passages make up a twentieth or more."""
    matched = benchmark_matches(docs, benchmark, docs.columns, window)
    return matched.where(~is_contaminated(hit_words(F.col("matches")), F.col("n_words"))).select(*docs.columns)
