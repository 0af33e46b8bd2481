"""Exported readings beside the sensor's last topic reading at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.clock import period_start

HOUR_SECONDS = 3600
# What decides between topic readings: the latest instant, then the latest record.
TOPIC_ORDER = ("measured_at", "timestamp", "partition", "offset")


def last_known(exports: DataFrame, topic: DataFrame, period_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Each export with ``latest``, the sensor's last topic reading not after it, or NULL.

    ``exports`` needs sensor_id and measured_at, ``topic`` also timestamp, partition, offset
    and celsius. Both are cut into periods, so that a busy sensor is spread over many tasks:
    within a period the readings are walked in order, and of the periods before, only the
    last topic reading of each is looked at.
    """
    reading = F.struct(*TOPIC_ORDER, "celsius")
    order = [F.col("measured_at"), F.col("latest").isNull(), F.col("latest")]
    period = period_start(F.col("measured_at"), period_seconds).alias("period")
    known = topic.select("sensor_id", "measured_at", period, reading.alias("latest"), F.lit(None).cast(exports_type(exports)).alias("export"))
    asked = exports.select("sensor_id", "measured_at", period, F.lit(None).cast(known.schema["latest"].dataType).alias("latest"), F.struct(*exports.columns).alias("export"))
    events = known.union(asked)

    earlier = Window.partitionBy("sensor_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = events.groupBy("sensor_id", "period").agg(F.max("latest").alias("newest"))
    carried = periods.select("sensor_id", "period", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))

    so_far = Window.partitionBy("sensor_id", "period").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    walked = events.withColumn("latest", F.last("latest", ignorenulls=True).over(so_far)).where("export is not null")
    joined = walked.select("sensor_id", "period", "latest", "export").join(carried, ["sensor_id", "period"], "left")
    return joined.select("export.*", F.coalesce("latest", "carried").alias("latest"))


def exports_type(exports: DataFrame) -> str:
    """The type of an export row as a struct."""
    return exports.select(F.struct(*exports.columns).alias("row")).schema["row"].dataType.simpleString()


def compare_exports(exports: DataFrame, topic: DataFrame) -> DataFrame:
    """Exported temperatures less the last topic temperature, in 32-bit arithmetic; NULL where there is none."""
    found = last_known(exports.select("reading_id", "sensor_id", "measured_at", "celsius"), topic)
    return found.select(
        "reading_id", "sensor_id", "measured_at", "celsius",
        F.col("latest.measured_at").alias("topic_measured_at"),
        F.col("latest.celsius").alias("topic_celsius"),
        (F.col("celsius") - F.col("latest.celsius")).alias("difference"),
    )
