"""Small builders shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.sources.registry import registry_from_rows
from sensorflow.sources.topic import TOPIC_SCHEMA

# A made-up registry for the tests: three sensors, the third one disabled.
SMALL_REGISTRY = [
    ("1/3/25", "Température 1er", True),
    ("2/3/25", "Température 2ème", True),
    ("3/3/25", "Température 3ème", False),
]


def registry(spark: SparkSession, rows=SMALL_REGISTRY) -> DataFrame:
    return registry_from_rows(spark, list(rows))


def topic(spark: SparkSession, payloads: list, partition: int = 0, first_offset: int = 0) -> DataFrame:
    """Topic records carrying the given payloads (str, bytes or None)."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((None, value, "json", partition, first_offset + i, None, 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def registry_dict(df: DataFrame) -> dict:
    return {r["sensor_id"]: (r["sensor_name"], r["enabled"]) for r in df.collect()}
