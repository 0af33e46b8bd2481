"""Kelvin to Celsius in 32-bit arithmetic, and the result line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import measure as M


def cast_kelvin(df: DataFrame, value_col: str = "value_raw") -> DataFrame:
    """Add ``kelvin``: the Java float literal in ``value_col`` as a 32-bit float, else NULL."""
    return df.withColumn("kelvin", M.kelvin(F.col(value_col)))


def kelvin_to_celsius(df: DataFrame, kelvin_col: str = "kelvin") -> DataFrame:
    """Add ``celsius`` = kelvin - 273.15, both 32-bit; no rounding, no range check."""
    return df.withColumn("celsius", M.kelvin_to_celsius(F.col(kelvin_col)))


def format_line(df: DataFrame) -> DataFrame:
    """Add ``line``: ``name ; timestamp ; celsius`` with a NULL name printed as ``null``."""
    return df.withColumn("line", M.result_line(F.col("sensor_name"), F.col("ts_raw"), F.col("celsius")))
