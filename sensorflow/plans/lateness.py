"""How late readings are in the topic, so that a windowed stream's watermark can be chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.clock import period_start

MINUTE = 60


def lateness_profile(readings: DataFrame, period_seconds: int = MINUTE) -> DataFrame:
    """Readings per whole minute of lateness, and how many are later still.

    ``readings`` has topic, partition, offset, timestamp and measured_at; equal places in the
    topic are copies. A reading is as late as its device time lies behind the latest one of
    all records before it, by record time. The running latest is found within short periods;
    from the periods before, one row each carries it on, so that no task walks the whole topic.
    """
    single = readings.dropDuplicates(["topic", "partition", "offset"]).withColumn("period", period_start(F.col("timestamp"), period_seconds))
    periods = single.groupBy("period").agg(F.max("measured_at").alias("latest"))
    # One row for each period of the topic's time, whatever its readings.
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("period", F.max("latest").over(before).alias("carried"))
    so_far = Window.partitionBy("period").orderBy("timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    walked = single.withColumn("newest", F.max("measured_at").over(so_far)).join(carried, "period")
    behind = F.unix_micros(F.greatest("newest", "carried")) - F.unix_micros("measured_at")
    late = F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0))
    minutes = walked.select(late.alias("late")).select(F.expr("late div 60000000").alias("late_minutes"))
    counts = minutes.groupBy("late_minutes").agg(F.count("*").alias("readings"))
    later = Window.orderBy(F.desc("late_minutes")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("late_minutes", "readings", F.coalesce(F.sum("readings").over(later), F.lit(0)).alias("lost"))
