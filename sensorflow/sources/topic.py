"""The message topic, read from Kafka or from a folder with the Kafka source's columns."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sensorflow.sources.listing import list_in_few_tasks

# Columns of Spark's Kafka source; a file-backed topic uses the same record schema.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Topic name used by the producers.
DEFAULT_TOPIC = "json"

# Kafka's number for the earliest offset of a partition.
EARLIEST = -2

# Record identity within a topic.
RECORD_ID = ("partition", "offset")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a file-backed topic (Parquet with the Kafka source's columns) as a batch."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read a file-backed topic folder as a stream; new files are picked up as they land.

    ``max_files_per_trigger`` bounds the size of each micro-batch; ``file_glob``
    keeps only the file names that match it.
    """
    list_in_few_tasks(spark)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    *,
    stream: bool = True,
    starting_offsets: str | Mapping[int, int] = "earliest",
    partitions: int = 0,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    include_headers: bool = False,
) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka connector on the classpath).

    ``min_partitions`` splits large Kafka partitions into several Spark tasks without
    a shuffle, which is how a hot partition is spread over the cluster. Kafka wants an offset
    for every partition: with ``partitions``, the topic's number of them, those that
    ``starting_offsets`` doesn't name start at the earliest one.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", kafka_offsets_option(topic, starting_offsets, partitions))
    )
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    if include_headers:
        reader = reader.option("includeHeaders", "true")
    return reader.load()


def kafka_offsets_option(topic: str, starting_offsets: str | Mapping[int, int], partitions: int = 0) -> str:
    """The ``startingOffsets`` option text: ``earliest``, ``latest`` or per-partition JSON.

    Of the topic's first ``partitions`` partitions, those without an offset start at the earliest one.
    """
    if isinstance(starting_offsets, str):
        return starting_offsets
    starts = dict.fromkeys(range(partitions), EARLIEST) | {int(p): int(o) for p, o in starting_offsets.items()}
    return json.dumps({topic: {str(p): starts[p] for p in sorted(starts)}})


def from_offsets(
    records: DataFrame,
    starting_offsets: str | Mapping[int, int],
    latest: Mapping[int, int] | None = None,
) -> DataFrame:
    """Keep the records at or after a starting offset of their partition.

    ``earliest`` keeps everything. A mapping gives a start per partition; partitions
    it does not name start at the earliest offset. ``latest`` keeps only records
    after ``latest``, the highest offset per partition when the replay started.
    The predicate is on plain columns, so it reaches the Parquet scan.
    """
    if isinstance(starting_offsets, str):
        if starting_offsets == "earliest":
            return records
        if starting_offsets == "latest":
            if latest is None:
                raise ValueError("a latest replay needs the current end offset of each partition")
            return records.where(_offset_condition({p: o + 1 for p, o in latest.items()}, False))
        raise ValueError(f"unknown starting offsets: {starting_offsets!r}")
    return records.where(_offset_condition(starting_offsets, True))


def _offset_condition(starts: Mapping[int, int], others_pass: bool) -> Column:
    named = [int(p) for p in starts]
    cond = F.lit(others_pass) & ~F.col("partition").isin(named) if named else F.lit(others_pass)
    for part, start in starts.items():
        cond = cond | ((F.col("partition") == F.lit(int(part))) & (F.col("offset") >= F.lit(int(start))))
    return cond


def end_offsets(records: DataFrame) -> dict[int, int]:
    """Highest offset per partition; one small aggregate, one row per topic partition."""
    rows = records.groupBy("partition").agg(F.max("offset").alias("end")).collect()
    return {int(r["partition"]): int(r["end"]) for r in rows}
