"""Times when a sensor stayed too warm, kept up to date by a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.clock import period_start
from sensorflow.plans.drift import LEAST_CELSIUS, MOST_CELSIUS
from sensorflow.sinks.keyed import KeyedTable
from sensorflow.streaming.runner import DEFAULT_INTERVAL, start_reading_stream

INSTANTS = "sensor_id string, measured_at timestamp, sensor_name string, celsius float"


def merge_instants(readings: DataFrame) -> DataFrame:
    """One row for each sensor and instant, with the greatest temperature."""
    return readings.groupBy("sensor_id", "measured_at").agg(F.max("sensor_name").alias("sensor_name"), F.max("celsius").alias("celsius"))


@dataclass(frozen=True)
class Overheating:
    """What counts as an episode: warmer than ``limit``, for ``least`` seconds, with silences up to ``silence``."""

    limit: float = 24.0
    least: int = 3600
    silence: int = 24 * 3600

    def episodes(self, instants: DataFrame) -> DataFrame:
        """The longest runs of warm readings of each sensor.

        Runs are found within periods as long as the silence allowed. Only runs that reach a
        period's first or last reading, two for each period at most, are then joined across periods.
        """
        part = ["sensor_id", "period"]
        cut = instants.withColumn("period", period_start(F.col("measured_at"), self.silence)).withColumn("cool", (F.col("celsius") <= self.limit).cast("int"))
        whole = Window.partitionBy(*part).orderBy("measured_at")
        placed = cut.withColumn("run", F.sum("cool").over(whole.rowsBetween(Window.unboundedPreceding, 0)))
        placed = placed.withColumn("cools", F.sum("cool").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        runs = placed.where("cool = 0").groupBy(*part, "run", "cools").agg(
            F.min("measured_at").alias("warm_from"), F.max("measured_at").alias("warm_until"),
            F.count("*").alias("readings"), F.max("celsius").alias("max_celsius"), F.max("sensor_name").alias("sensor_name"),
        )
        at_edge = (F.col("run") == 0) | (F.col("run") == F.col("cools"))
        order = Window.partitionBy("sensor_id").orderBy("warm_from")
        gap = F.unix_micros("warm_from") - F.unix_micros(F.lag("warm_until").over(order))
        reached_end = F.lag(F.col("run") == F.col("cools")).over(order)
        # Within the silence allowed, no period lies between two runs.
        joins = (F.col("run") == 0) & reached_end & (gap <= self.silence * 1_000_000)
        edges = runs.where(at_edge).withColumn("begins", (~F.coalesce(joins, F.lit(False))).cast("int"))
        edges = edges.withColumn("episode", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        joined = edges.groupBy("sensor_id", "episode").agg(
            F.max("sensor_name").alias("sensor_name"), F.min("warm_from").alias("warm_from"), F.max("warm_until").alias("warm_until"),
            F.sum("readings").alias("readings"), F.max("max_celsius").alias("max_celsius"),
        )
        columns = ["sensor_id", "sensor_name", "warm_from", "warm_until", "readings", "max_celsius"]
        found = runs.where(~at_edge).select(*columns).union(joined.select(*columns))
        return found.where(F.unix_micros("warm_until") - F.unix_micros("warm_from") >= self.least * 1_000_000)


@dataclass(frozen=True)
class OverheatingTable:
    """Every instant that came in, under a folder, and the episodes that follow from them."""

    root: str
    rule: Overheating = Overheating()

    @property
    def instants(self) -> KeyedTable:
        return KeyedTable(self.root, INSTANTS, merge_instants)

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Add a batch's readings, without those of faulty sensors."""
        self.instants.add(readings.where(F.col("celsius").between(LEAST_CELSIUS, MOST_CELSIUS)), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rule.episodes(self.instants.read(spark))


def start_overheating_stream(
    stream: DataFrame, registry: DataFrame, root: str, checkpoint: str, *,
    rule: Overheating = Overheating(), available_now: bool = False, interval: str = DEFAULT_INTERVAL,
) -> tuple[StreamingQuery, OverheatingTable]:
    """Keep the episodes of all enabled sensors up to date while topic records stream in.

    A late reading may lengthen, join, split or remove episodes, so the readings are kept and
    the episodes follow from them. Order, batch sizes, repeats and restarts change nothing.
    """
    table = OverheatingTable(root, rule)
    query = start_reading_stream(stream, registry, root, table.add, checkpoint, available_now=available_now, interval=interval)
    return query, table
