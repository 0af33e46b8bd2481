"""The temperature job over the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sensorflow.functions.text import decode_utf8
from sensorflow.operators.decode import decode_payload
from sensorflow.operators.lookup import DEFAULT_BROADCAST_BYTES, plan_lookup
from sensorflow.plans.job import JobOutput, JobSettings, process_batch
from sensorflow.sources.registry import check_registry

# Identity of a topic record.
TOPIC_ID_SCHEMA = StructType([StructField("partition", IntegerType()), StructField("offset", LongType())])
TOPIC_ID = TOPIC_ID_SCHEMA.fieldNames()


def topic_records(topic: DataFrame) -> DataFrame:
    """Topic records as (partition, offset, payload); only these columns are read."""
    return decode_payload(topic.select(*TOPIC_ID, "value")).select(*TOPIC_ID, "payload")


def producer_keys(topic: DataFrame) -> DataFrame:
    """The producers' record keys as sensor ids: a cheap stand-in for the parsed ids.

    Only the key column is read, so counting it costs a fraction of parsing. It is
    used to find heavy sensors when the registry is too large to broadcast.
    """
    return topic.select(decode_utf8(F.col("key")).alias("sensor_id"))


def topic_output(root: str) -> JobOutput:
    """The output folders of a topic job rooted at ``root``."""
    return JobOutput(root, TOPIC_ID_SCHEMA)


def run_topic_batch(
    spark: SparkSession,
    topic: DataFrame,
    registry: DataFrame,
    root: str,
    settings: JobSettings = JobSettings(),
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> JobOutput:
    """Run the job once over every record of ``topic`` and write its outputs under ``root``.

    The registry is checked first; a repeated or NULL id stops the job before any
    record is read.
    """
    checked = check_registry(registry)
    plan = plan_lookup(checked, broadcast_limit_bytes, key_counts_from=producer_keys(topic))
    output = topic_output(root)
    output.require_unused(spark)
    process_batch(topic_records(topic), checked, plan, output, 0, settings)
    return output


def preview(results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` emitted lines with the smallest (partition, offset), printed untruncated.

    A top-k: each task keeps its own ``n`` smallest and only those reach the driver.
    """
    first = results.orderBy(F.col("partition"), F.col("offset")).limit(n).select("partition", "offset", "line")
    # Ten rows or so, computed once and then both printed and returned.
    found = results.sparkSession.createDataFrame(first.collect(), first.schema)
    found.show(n, truncate=False)
    return found
