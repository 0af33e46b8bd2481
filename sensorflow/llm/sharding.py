"""Shards of bounded size by extendible hashing, in DataFrame operations alone.

A document's shard is named by the first bits of its hash, as many as it takes for the shard
to fit its limit. A histogram of bytes over short hash prefixes gives the sizes; where one
prefix still holds too much, only its documents are counted again over longer ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import written

HASH_BITS = 62
# Further bits looked at when a prefix is too large, and for the first histogram.
MORE_BITS = 6
# Shards' worth of equal rows that are numbered together.
PART = 8


def prefix(bits: Column | int) -> Column:
    """The first bits of _hash, as a number."""
    bits = bits if isinstance(bits, Column) else F.lit(bits)
    return F.call_function("shiftright", F.col("_hash"), (F.lit(HASH_BITS) - bits).cast("int"))


def histogram(rows: DataFrame, depth: int) -> DataFrame:
    """Bytes and rows under each prefix of `depth` bits; `alike` where all have the same hash."""
    sums = rows.groupBy(F.lit(depth).alias("depth"), prefix(depth).alias("slot"))
    return sums.agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("rows"), (F.min("_hash") == F.max("_hash")).alias("alike"))


def prefix_sizes(rows: DataFrame, limit: int, first: int) -> DataFrame:
    """A histogram whose prefixes are long enough: none over the limit could still be split."""
    done, depth = [], first
    counted = written(histogram(rows, depth), "prefixes")
    while True:
        large = (F.col("bytes") > limit) & ~F.col("alike") & (F.col("depth") < HASH_BITS)
        done.append(counted.where(~large))
        if counted.where(large).isEmpty():
            return reduce(DataFrame.union, done)
        slots = counted.where(large).select(F.col("slot").alias("_slot"))
        rows = rows.withColumn("_slot", prefix(depth)).join(slots, "_slot", "left_semi").drop("_slot")
        depth = min(depth + MORE_BITS, HASH_BITS)
        counted = written(histogram(rows, depth), "prefixes")


def shard_directory(sizes: DataFrame, limit: int, first: int) -> DataFrame:
    """The shards under each prefix of `first` bits: (_slot, shards as depth, slot and parts).

    A shard is the shortest prefix that fits the limit. All documents behind a prefix that
    is over it have one hash; they are numbered in `parts` parts, which is 0 for other shards.
    """
    steps = sizes.withColumn("at", F.explode(F.sequence(F.lit(0), "depth")))
    steps = steps.withColumn("node", F.expr("shiftright(slot, depth - at)"))
    fitting = steps.groupBy("at", "node").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit)
    fits = steps.join(fitting, ["at", "node"], "left").groupBy("depth", "slot", "bytes", "rows")
    shards = fits.agg(F.min(F.when(F.col("total").isNotNull(), F.col("at"))).alias("fit"))
    parts = F.when(F.col("fit").isNull() & (F.col("rows") > 1), F.ceil(F.col("bytes") / (PART * limit))).otherwise(0)
    at = F.coalesce("fit", "depth").alias("depth")
    named = shards.select(at, F.expr("shiftright(slot, depth - coalesce(fit, depth))").alias("slot"), parts.cast("bigint").alias("parts"), F.expr(f"shiftright(slot, depth - {first})").alias("_slot"))
    return named.groupBy("_slot").agg(F.collect_set(F.struct("depth", "slot", "parts")).alias("_shards"))


def paged(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of which many are equal, with _page: as many of the equal ones on each page as fit the limit."""
    # Row ids are the same on each read, so a task that runs again gives the same pages.
    parts = F.col("_own.parts")
    dealt = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.pmod(F.xxhash64("_row"), parts))
    number = F.row_number().over(Window.partitionBy("_hash", "_bytes", "_part").orderBy("_row")) - 1
    fitting = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("_bytes")))
    return dealt.withColumn("_page", F.col("_part") + parts * F.floor(number / fitting))


def assign_shards(docs: DataFrame, limit: int, keep: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns `keep` of docs with n_bytes (of the text in UTF-8) and shard.

    The texts of a shard have `limit` bytes together at most, unless it is a single longer one.
    The name of a shard is its hash prefix in binary; all documents are in the shard `all` if
    they fit. Null texts have no bytes. Rows that are equal in key and text have the same hash;
    when they are too many for one shard, they fill several pages, each a shard of its own.
    """
    kept = [name for name in keep if name.lower() not in {"n_bytes", "shard", "_hash", "_bytes", "_slot", "_shards", "_own", "_row", "_part", "_page"}]
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("bigint")
    mixed = F.pmod(F.xxhash64(docs[key], docs[text]), F.lit(1 << HASH_BITS))
    rows = docs.select(*kept, mixed.alias("_hash"), size.alias("_bytes"))
    narrow = rows.select("_hash", "_bytes")
    total = narrow.agg(F.sum("_bytes")).first()[0] or 0
    first = min(HASH_BITS, (total // limit).bit_length() + MORE_BITS // 2)
    directory = written(shard_directory(prefix_sizes(narrow, limit, first), limit, first), "directory")
    own = F.filter("_shards", lambda s: F.call_function("shiftright", F.col("_hash"), (F.lit(HASH_BITS) - s["depth"]).cast("int")) == s["slot"])[0]
    placed = rows.withColumn("_slot", prefix(first)).join(directory, "_slot").withColumn("_own", own)
    bits = F.when(F.col("_own.depth") == 0, "all").otherwise(F.lpad(F.bin("_own.slot"), F.col("_own.depth"), F.lit("0")))
    columns = [*kept, F.col("_bytes").alias("n_bytes")]
    if directory.where(F.exists("_shards", lambda s: s["parts"] > 0)).isEmpty():
        return placed.select(*columns, bits.alias("shard"))
    pages = paged(placed.where("_own.parts > 0"), limit).select(*columns, F.concat_ws("-", bits, "_page").alias("shard"))
    return placed.where("_own.parts = 0").select(*columns, bits.alias("shard")).union(pages)


def write_shards(docs: DataFrame, limit: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write docs as Parquet to the new folder `path`, one folder for each shard, each by one task."""
    assign_shards(docs, limit, docs.columns, key, text).repartition("shard").write.partitionBy("shard").parquet(path)
