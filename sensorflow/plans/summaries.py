"""Summaries of the reading history per sensor: hours, and distributions of days and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.clock import period_start
from sensorflow.plans.readings import is_finite

HOUR = 3600
DAY = 24 * HOUR

# Size of a day's sketch. Its rank error is about 0.2 percent of the readings, a fifth of what is promised.
SKETCH_SIZE = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def hourly_temperature(history: DataFrame) -> DataFrame:
    """Readings, least, mean and greatest temperature of each sensor and UTC hour.

    Every reading counts once, whatever its copies. NaN and infinite values are ignored, and
    hours without others have no row. The mean is summed in 64-bit arithmetic.
    """
    hours = history.where(is_finite(F.col("celsius"))).withColumn("hour", period_start(F.col("measured_at"), HOUR))
    return hours.groupBy("sensor_id", "hour").agg(
        F.count("*").alias("readings"),
        F.min("celsius").alias("min_celsius"),
        F.avg(F.col("celsius").cast("double")).alias("mean_celsius"),
        F.max("celsius").alias("max_celsius"),
    )


def daily_sketches(history: DataFrame) -> DataFrame:
    """One sketch of the temperatures of each sensor and UTC day, with the number of readings.

    Sketches of any days merge into one of the whole time, so that quantiles of longer periods
    need these rows and not the readings.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("measured_at") / DAY).cast("int"))
    finite = history.where(is_finite(F.col("celsius")))
    return finite.groupBy("sensor_id", day.alias("day")).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_float("celsius", SKETCH_SIZE).alias("sketch")
    )


def temperature_quantiles(days: DataFrame) -> DataFrame:
    """Quantiles of each sensor's days and calendar months, from the stored days alone."""
    months = days.groupBy("sensor_id", F.trunc("day", "month").alias("start")).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_float("sketch", SKETCH_SIZE).alias("sketch")
    )
    daily = days.select("sensor_id", F.lit("day").alias("period"), F.col("day").alias("start"), "readings", "sketch")
    both = daily.union(months.select("sensor_id", F.lit("month"), "start", "readings", "sketch"))
    quantiles = [F.kll_sketch_get_quantile_float("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return both.select("sensor_id", "period", "start", "readings", *quantiles)
