"""A corpus as token files: concatenated ids with Elias-Fano document boundaries.

The files are a Parquet table, so that they can lie in any store that Spark writes to and a
lost task leaves nothing behind. A row is a segment: successive documents, their ids as one
run of little-endian integers of 2 or 4 bytes, and the coded ends of the documents in it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm.batches import text_slices
from sensorflow.llm.elias_fano import EliasFano
from sensorflow.llm.tokens import WordEncoder, lower_case_ids

SEGMENT = (
    "partition int, first_token bigint, n_tokens bigint, id_bytes int, doc_ids array<bigint>, ids binary, low_bits int, low binary, high binary"
)
SEGMENT_NAMES = [column.split()[0] for column in SEGMENT.split(", ")]


@cache
def word_encoder(model: str) -> WordEncoder:
    return WordEncoder(lower_case_ids(Tokenizer.from_str(model)))


def read_model(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def segments(batches: Iterable[pa.RecordBatch], model: Broadcast, end_id: int, id_bytes: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(model.value)
    partition, first = TaskContext.get().partitionId(), 0
    for batch in batches:
        for part in text_slices(batch, 1):
            texts = [(t or "").replace("\n", " ").split(" ") for t in part.column(1).to_pylist()]
            ids, counts, _ = encoder.encode(texts)
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            bounds = EliasFano.of(ends + np.arange(1, len(ends) + 1))
            values = [
                partition, first, len(ids), id_bytes, part.column(0).to_pylist(), ids.astype(f"<u{id_bytes}").tobytes(),
                bounds.low_bits, bounds.low, bounds.high,
            ]
            yield pa.RecordBatch.from_pylist([dict(zip(SEGMENT_NAMES, values, strict=True))], schema=ARROW_SEGMENT)
            first += len(ids)


ARROW_SEGMENT = pa.schema(
    [
        ("partition", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
    ]
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text and write token files to the new folder `path`, in ascending key order.

    end_id follows the ids of each document. The tokenizer has to be a byte-level one that takes
    text in lower case, drops white space and parts letters from signs; special tokens are not
    added. A null text is an empty
    one. A null key comes first; repeated keys are documents of their own, in the order of
    their texts' hashes.
    """
    model = read_model(tokenizer_file)
    largest = max(Tokenizer.from_str(model).get_vocab_size(with_added_tokens=True) - 1, end_id)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    make = partial(segments, model=shared, end_id=end_id, id_bytes=2 if largest < 1 << 16 else 4)
    ordered.mapInArrow(make, SEGMENT).write.parquet(path)


def documents_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            bounds = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"])
            ends = bounds.select(np.arange(bounds.size))
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            checks = [zlib.crc32(ids[s:e].tobytes()) for s, e in zip(starts, ends, strict=True)]
            arrays = [
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + row["first_token"] + starts, pa.int64()),
                pa.array(ends - starts, pa.int64()), pa.array(checks, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def with_bases(spark: SparkSession, path: str) -> DataFrame:
    """The segments with `base`, the number of tokens in the partitions before theirs."""
    table = spark.read.schema(SEGMENT).parquet(path)
    totals = sorted(map(tuple, table.groupBy("partition").agg(F.sum("n_tokens")).collect()))
    bases, done = [], 0
    for partition, tokens in totals:
        bases.append((partition, done))
        done += tokens
    # One row for each task that wrote: no more than the scheduler itself keeps.
    return table.join(F.broadcast(spark.createDataFrame(bases, "partition int, base bigint")), "partition")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    start counts the ids of all documents before it; n_tokens includes the end id; ids_crc32
    is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    return with_bases(spark, path).mapInArrow(documents_of, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def default_tokenizer(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
