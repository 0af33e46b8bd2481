"""Exact top-k search by distributed histogram selection.

Every query is scored against all vectors. Histograms of the scores, summed over the
cluster, narrow down the k-th highest score of each query until it is known exactly; then
only what reaches it leaves the tasks. Scores are integers, so the search for it ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import written

SCALE = 256
BINS = 1024
# Queries that are sent to the executors at once, and scores that a task holds at once.
QUERY_BLOCK = 4096
SCORES_AT_ONCE = 1 << 21


@dataclass
class Selection:
    """A block of queries and what is known of their k-th highest scores: low <= score < high."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    above: np.ndarray  # how many scores are at `high` or over it
    k: int

    @property
    def width(self) -> np.ndarray:
        return -(-(self.high - self.low) // BINS)


def quantized(column: pa.Array) -> np.ndarray:
    """floor(256 * x) of each component, as doubles, which hold these integers exactly."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).reshape(len(column), -1)


def scored(batches: Iterable[pa.RecordBatch], queries: Selection) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, scores) of successive vectors; a row of scores for each query, -inf for its own id."""
    step = max(1, SCORES_AT_ONCE // max(1, len(queries.ids)))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            scores = queries.vectors @ quantized(part.column(1)).T
            scores[queries.ids[:, None] == ids] = -np.inf
            yield ids, scores


def top_bins(batches: Iterable[pa.RecordBatch], queries: Broadcast) -> Iterator[pa.RecordBatch]:
    """(query, needed, bin, count) of one partition, from the highest bin down to where enough are counted.

    The k-th highest score of all partitions is in no lower bin than that of one of them.
    """
    known: Selection = queries.value
    size, needed = len(known.ids), known.k - known.above
    histogram = np.zeros(size * BINS, np.int64)
    for _, scores in scored(batches, known):
        row, column = np.nonzero((scores >= known.low[:, None]) & (scores < known.high[:, None]))
        bins = ((scores[row, column] - known.low[row]) // known.width[row]).astype(np.int64)
        histogram += np.bincount(row * BINS + bins, minlength=size * BINS)
    histogram = histogram.reshape(size, BINS)
    higher = np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1] - histogram
    row, column = np.nonzero((histogram > 0) & (higher < needed[:, None]))
    values = (row, needed[row], column, histogram[row, column])
    yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], names=["query", "needed", "bin", "count"])


def best_rows(batches: Iterable[pa.RecordBatch], queries: Broadcast) -> Iterator[pa.RecordBatch]:
    """Scores over the k-th highest one, and with it those of the smallest ids that may be needed."""
    known: Selection = queries.value
    for ids, scores in scored(batches, known):
        by_id = np.argsort(ids, kind="stable")
        ids, scores = ids[by_id], scores[:, by_id]
        tied = scores == known.low[:, None]
        tied &= np.cumsum(tied, axis=1) <= (known.k - known.above)[:, None]
        row, column = np.nonzero(tied | (scores > known.low[:, None]) & np.isfinite(scores))
        arrays = [pa.array(a.astype(np.int64)) for a in (known.ids[row], ids[column], scores[row, column])]
        yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])


def narrowed(vectors: DataFrame, known: Selection) -> Selection:
    """The selection after one more histogram: each query's k-th score lies in one of its bins."""
    queries = vectors.sparkSession.sparkContext.broadcast(known)
    counts = vectors.mapInArrow(partial(top_bins, queries=queries), "query bigint, needed bigint, bin bigint, count bigint")
    totals = counts.groupBy("query", "needed", "bin").agg(F.sum("count").alias("count"))
    reached = F.sum("count").over(Window.partitionBy("query").orderBy(F.desc("bin")))
    found = totals.withColumn("higher", reached - F.col("count")).where("higher < needed and higher + count >= needed")
    low, high, above = known.low.copy(), known.low + 1, known.above.copy()
    # One row for each query of the block; a query with fewer than k scores has none and takes them all.
    for query, place, higher in found.select("query", "bin", "higher").collect():
        low[query] = known.low[query] + place * known.width[query]
        high[query] = min(low[query] + known.width[query], known.high[query])
        above[query] += higher
    return replace(known, low=low, high=high, above=above)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k highest inner products with other vectors.

    Components count as floor(256 * x), so scores are integers; they are exact up to 2**53. Ties
    go to the smaller id. A query meets the vectors with as many components as it has, and gets
    them all if they are fewer than k; each number of components is searched apart. Vectors that
    are null, empty or hold null or non-finite components take no part, nor do those without an
    id. Rows with the query's own id are not its neighbours; rows that repeat an id are
    neighbours of their own.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where("id is not null and size(vector) > 0").where(
            ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        )

    length = F.size("vector")
    largest = dict(usable(vectors).groupBy(length).agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).collect())
    numbers = dict(usable(queries).groupBy(length).agg(F.countDistinct("id")).collect())
    results = [spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")]
    for size in sorted(largest.keys() & numbers.keys()):
        rows = usable(vectors).where(length == size)
        asked = usable(queries).where(length == size).dropDuplicates(["id"])
        blocks = numbers[size] // QUERY_BLOCK + 1
        for block in range(blocks):
            chosen = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
            if not chosen.num_rows:
                continue
            own = quantized(chosen["vector"].chunk(0))
            # No score is as low as the first lower bound.
            bound = np.abs(own).sum(axis=1) * (np.ceil(largest[size] * SCALE) + 1) + 1
            known = Selection(chosen["id"].to_numpy(), own, -bound, bound, np.zeros(len(own), np.int64), k)
            while (known.high - known.low > 1).any():
                known = narrowed(rows, known)
            shared = spark.sparkContext.broadcast(known)
            best = rows.mapInArrow(partial(best_rows, queries=shared), "query_id bigint, vec_id bigint, score bigint")
            # Written block by block, so that the last plan only reads files, however many blocks there are.
            results.append(written(best, "nearest"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
