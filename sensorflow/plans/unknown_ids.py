"""Unregistered sensor ids, with the registered sensor that each probably stands for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import measure as M


def plain_id(sensor_id: Column) -> Column:
    """An id without what gateways get wrong: outer blanks, dashes for slashes, leading zeros of a part."""
    trimmed = F.regexp_replace(sensor_id, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.regexp_replace(F.translate(trimmed, "-", "/"), r"(?<![^/])0+(?=[0-9])", "")


def unknown_id_matches(classified: list[DataFrame], registry: DataFrame) -> DataFrame:
    """Each distinct id that was refused as unknown, its refused rows, and the one sensor that fits it.

    ``sensor_id`` is NULL if no registered id is alike, or more than one.
    """
    refused = [df.where(F.col("reject_reason") == M.UNKNOWN_SENSOR).groupBy("sensor_id").count() for df in classified]
    unknown = reduce(DataFrame.union, refused).groupBy(F.col("sensor_id").alias("unknown_id")).agg(F.sum("count").alias("readings"))
    alike = registry.groupBy(plain_id(F.col("sensor_id")).alias("plain")).agg(F.min("sensor_id").alias("sensor_id"), F.count("*").alias("n"))
    joined = unknown.withColumn("plain", plain_id(F.col("unknown_id"))).join(alike.where("n = 1"), "plain", "left")
    return joined.select("unknown_id", "sensor_id", "readings")
