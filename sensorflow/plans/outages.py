"""Sensors that fell silent.

A sensor's record times are cut into periods as long as the silence allowed. Two neighbouring
records of one period can't be too far apart, so a period's first and last record say all that
is needed. They are found before the shuffle; a sensor then has one row for each period, however
many records it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.clock import period_start

DAY_SECONDS = 24 * 3600


def sensor_outages(records: DataFrame, registry: DataFrame, now_micros: int | None, longest_silence: int = DAY_SECONDS) -> DataFrame:
    """One row for each silence of an enabled sensor that is longer than ``longest_silence`` seconds.

    ``records`` has sensor_id and ``timestamp``, the records' own time; ``now_micros`` is the
    latest time known of any sensor, in epoch microseconds (None if there are no records at all). A silence that lasts until
    then has no end, and a sensor without records has neither beginning nor end.
    """
    period = period_start(F.col("timestamp"), longest_silence)
    ends = records.groupBy("sensor_id", period.alias("period")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("period"))
    spans = ends.select("sensor_id", F.col("last").alias("silent_from"), following.alias("silent_until"))
    allowed = F.lit(int(longest_silence) * 1_000_000)
    until = F.coalesce(F.unix_micros("silent_until"), F.lit(now_micros).cast("bigint"))
    silent = until - F.unix_micros("silent_from") > allowed
    # Spans that are no silence stay until the join, where they tell that the sensor has reported.
    enabled = registry.where("enabled").select("sensor_id", "sensor_name")
    joined = enabled.join(spans.withColumn("silent", silent), "sensor_id", "left")
    return joined.where(F.coalesce("silent", F.lit(True))).select("sensor_id", "sensor_name", "silent_from", "silent_until")
