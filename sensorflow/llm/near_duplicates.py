"""Near-duplicate documents by SuperMinHash banding, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts
from sensorflow.llm.components import EDGE, UnionFind, joined_stars
from sensorflow.llm.shingles import band_hashes, digest, shingle_set, super_minhash
from sensorflow.llm.tables import written
from sensorflow.operators.lookup import lookup_join, plan_lookup

# 25 bands of 4 slots miss a pair of similarity 0.8 about once in 500,000 times, and a
# closer pair less often. 101 is the next prime.
SLOTS = 101
BAND_ROWS = 4
MISSED = 2e-6
# The most slots that a signature can have, also a prime.
MOST_SLOTS = 127
# Members of a bucket that are compared with each other at once, and the shingles in their sets.
BLOCK = 512
BLOCK_SHINGLES = 4 << 20

# Ids up to this size are sent to the texts; more of them are joined by a shuffle.
BROADCAST_BYTES = 64 << 20

KEYS = ["band", "bucket", "first", "second"]


def banding(percent: int) -> tuple[int, int]:
    """The slots of a signature and of each band that miss a pair of `percent` % similarity as seldom as MISSED.

    Longer bands keep more of the other pairs apart, but the less similar a pair is, the more
    of them it takes.
    """
    if percent >= 80:
        return SLOTS, BAND_ROWS
    for slots, rows in ((SLOTS, 3), (SLOTS, 2), (SLOTS, 1), (MOST_SLOTS, 1)):
        if (1 - (percent / 100) ** rows) ** (slots // rows) <= MISSED:
            return slots, rows
    raise ValueError(f"bands can't find near-duplicates of {percent} % similarity; 10 % is the least")


def sign(texts: list[str], words: int, slots: int, rows: int) -> dict[str, object]:
    sets = [shingle_set(text, words) for text in texts]
    bands = band_hashes(super_minhash(sets, slots), rows)
    return {
        "n_shingles": [len(s) for s in sets],
        "set_name": [digest(s) if len(s) else None for s in sets],
        "bands": [b if len(s) else None for s, b in zip(sets, bands, strict=True)],
    }


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[tuple]]]:
    """(key, rows) for each run of equal values in the first len(KEYS) columns of sorted batches."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[: len(KEYS)] != key:
                if rows:
                    yield key, rows
                key, rows = row[: len(KEYS)], []
            rows.append(row[len(KEYS) :])
    if rows:
        yield key, rows


def bucket_links(key: tuple, rows: list[tuple], words: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join what is similar within one block, or between the two blocks, of a bucket.

    rows: (id, block, bands, text). A pair is looked at in the first band that it shares
    and only while nothing else joins it, so the links are a spanning forest.
    """
    band, _, first, second = key
    ids = [row[0] for row in rows]
    block = np.array([row[1] for row in rows])
    bands = np.array([row[2][:band] for row in rows], np.int64).reshape(len(rows), band)
    sets = [shingle_set(row[3] or "", words) for row in rows]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    root = np.arange(len(rows))
    for i in range(len(rows) - 1):
        open_pairs = root != root[i]
        open_pairs[: i + 1] = False
        if first != second:
            open_pairs &= block != block[i]
        open_pairs &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        if open_pairs.any() and band:
            open_pairs &= ~(bands == bands[i]).any(axis=1)
        if not open_pairs.any():
            continue
        own = np.zeros(len(names), bool)
        own[codes[starts[i] : starts[i] + sizes[i]]] = True
        common = np.add.reduceat(own[codes], starts, dtype=np.int64)
        similar = open_pairs & (100 * common >= percent * (sizes + sizes[i] - common))
        for j in np.flatnonzero(similar):
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                yield ids[i], ids[j]


def links(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The similar documents of a partition as stars: one link from each to the least id it reaches."""
    sets = UnionFind()
    for key, rows in groups(batches):
        for a, b in bucket_links(key, rows, words, percent):
            sets.union(a, b)
    yield sets.stars()


def parts_of(members: Column, shingles: Column) -> Column:
    """Blocks that hold so many members with so many shingles."""
    return F.greatest(F.ceil(members / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def block_of(parts: Column) -> Column:
    return F.pmod(F.xxhash64("id"), parts).cast("int")


def leader_blocks(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Blocks of the buckets' members, each with its bucket's leader.

    A member goes to one of its buckets only. Most of what is alike thus becomes one group, for
    one copy of each text, before all buckets are looked at.
    """
    sized = buckets.withColumn("parts", parts_of(F.col("members"), F.col("shingles")))
    choice = F.min(F.struct("leader", "bucket", "parts")).alias("chosen")
    dealt = members.join(sized, ["band", "bucket"]).groupBy("id").agg(choice).select("id", "chosen.*")
    dealt = dealt.select("id", "leader", "bucket", block_of(F.col("parts")).alias("block"))
    leaders = dealt.select(F.col("leader").alias("id"), "leader", "bucket", "block").distinct()
    both = dealt.where("id != leader").union(leaders)
    return both.select(F.lit(0).alias("band"), "bucket", F.col("block").alias("first"), F.col("block").alias("second"), "id", "block")


def open_blocks(buckets: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks with the pairs of buckets that aren't in one group yet, under KEYS.

    A bucket's main group is its leader's. Its blocks are compared with those of the other
    members only, and a bucket that is one group is done.
    """
    # A member's root is its group's, or itself.
    alone = members.where("band = 0").select(F.col("id").alias("node"), F.col("id").alias("root"))
    roots = alone.union(groups.select("node", "root")).groupBy("node").agg(F.min("root").alias("root"))
    led = buckets.join(roots, F.col("leader") == F.col("node")).select("band", "bucket", F.col("root").alias("main_root"))
    shared = members.join(led, ["band", "bucket"])
    placed = shared.join(roots, F.col("id") == F.col("node")).withColumn("main", F.col("root") == F.col("main_root"))
    placed = written(placed.select("band", "bucket", "id", "n_shingles", "main"), "members")
    main = F.col("main").cast("bigint")
    sizes = placed.groupBy("band", "bucket").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"),
        F.sum(main).alias("main_members"), F.sum(main * F.col("n_shingles")).alias("main_shingles"),
    ).where("main_members < members")
    main_parts = parts_of(F.col("main_members"), F.col("main_shingles"))
    rest_parts = parts_of(F.col("members") - F.col("main_members"), F.col("shingles") - F.col("main_shingles"))
    # A bucket that fits one block is compared as one.
    small = parts_of(F.col("members"), F.col("shingles")) <= 1
    sizes = sizes.select("band", "bucket", F.when(~small, main_parts).otherwise(0).alias("main_parts"), F.when(~small, rest_parts).otherwise(1).alias("rest_parts"))
    dealt = placed.select("band", "bucket", "id", "main").join(sizes, ["band", "bucket"])
    # The main group's blocks are numbered first.
    apart = F.col("main") & (F.col("main_parts") > 0)
    dealt = dealt.withColumn("block", F.when(apart, block_of(F.greatest("main_parts", F.lit(1)))).otherwise(F.col("main_parts") + block_of(F.col("rest_parts"))))
    others = F.sequence(F.when(apart, F.col("main_parts")).otherwise(0), F.col("main_parts") + F.col("rest_parts") - 1)
    dealt = dealt.withColumn("other", F.explode(others))
    return dealt.select("band", "bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "id", "block")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a similarity of `percent` % or more.

    Returns for each row of docs: the key, n_shingles (set size), component_id (smallest key
    that links reach, its own included) and kept (whether the key is that smallest one).

    Texts with the same set count as one from the start. The others meet in the buckets of
    their bands, where links are confirmed on the whole sets. A large bucket is dealt out in
    blocks. Each text first meets the least one of one of its buckets, which makes one group of
    most that are alike; only pairs of blocks that aren't in one group by then are compared.
    `percent` is 10 or more.

    Null, empty and blank texts have an empty set and are alone. Rows that repeat a key are
    copies of one document and get the same result. Rows without a key are alone, with a
    null component_id, and are kept. Other columns are ignored.
    """
    slots, rows = banding(percent)
    source = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    signed = written(
        map_texts(
            source, partial(sign, words=words, slots=slots, rows=rows),
            {"n_shingles": "bigint", "set_name": "binary", "bands": "array<bigint>"}, ["_key"], "_text",
        ),
        "signatures",
    )
    named = signed.where("_key is not null and set_name is not null")
    firsts = written(named.groupBy("set_name").agg(F.min("_key").alias("id")), "sets")
    signatures = named.join(firsts.select(F.col("id").alias("_key")), "_key", "left_semi").dropDuplicates(["_key"])
    members = signatures.select(F.col("_key").alias("id"), "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    sizes = [F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.min("id").alias("leader")]
    buckets = written(members.groupBy("band", "bucket").agg(*sizes).where("members > 1"), "buckets")

    # Every text that shares a bucket is in these blocks. The others take no further part.
    led = written(leader_blocks(buckets, members), "blocks")
    wanted = led.select("id").distinct()
    plan = plan_lookup(wanted, BROADCAST_BYTES)
    texts = lookup_join(source.withColumnRenamed("_key", "id"), wanted, "id", plan, how="left_semi").dropDuplicates(["id"])
    texts = written(texts.join(signatures.select(F.col("_key").alias("id"), "bands"), "id"), "texts")

    def compared(placed: DataFrame) -> DataFrame:
        rows = placed.join(texts, "id").select(*KEYS, "id", "block", "bands", "_text")
        rows = rows.repartition(*KEYS).sortWithinPartitions(*KEYS, "id")
        return rows.mapInArrow(partial(links, words=words, percent=percent), EDGE)

    groups = joined_stars(compared(led))
    apart = written(open_blocks(buckets, members, groups), "blocks")
    components = joined_stars(groups.union(compared(apart)))

    grouped = firsts.join(components.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.select("set_name", F.coalesce("root", "id").alias("component_id"))
    lone = signed.where("_key is null or set_name is null").withColumn("component_id", F.col("_key"))
    result = signed.where("_key is not null").join(grouped, "set_name").select("_key", "n_shingles", "component_id")
    result = result.union(lone.select("_key", "n_shingles", "component_id"))
    kept = F.coalesce(F.col("_key") == F.col("component_id"), F.lit(True))
    return result.select(F.col("_key").alias(key), "n_shingles", "component_id", kept.alias("kept"))
