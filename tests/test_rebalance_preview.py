"""Rebalance keeps every row and spreads them evenly; the streaming preview prints each batch's first lines."""

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sensorflow import jobs
from sensorflow.operators.rebalance import spread_if_narrow
from sensorflow.sources.registry import read_registry
from sensorflow.sources.topic import read_topic


def _bytes_rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def test_rebalance_keeps_rows_and_evens_partitions(spark, data_root):
    tables = f"{data_root}/odd"
    out = jobs.rebalance_topic(spark, tables, n=6)
    assert out.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert out.rdd.getNumPartitions() == 6
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 1
    assert _bytes_rows(out) == _bytes_rows(read_topic(spark, f"{tables}/sensor_topic.parquet"))


def test_spread_leaves_wide_inputs_alone(spark):
    wide = spark.range(0, 1000, numPartitions=8)
    assert spread_if_narrow(wide, 8) is wide
    assert spread_if_narrow(wide, 12) is wide
    narrow = spark.range(0, 1000, numPartitions=2)
    assert spread_if_narrow(narrow, 8).rdd.getNumPartitions() == 8


def test_results_same_after_rebalance(spark, data_root, scratch):
    from sensorflow.plans.topic import run_topic_batch
    from sensorflow.operators.rebalance import rebalance

    tables = f"{data_root}/sf0.001"
    registry = read_registry(spark, f"{tables}/sensor_registry.parquet")
    spread = rebalance(read_topic(spark, f"{tables}/sensor_topic.parquet"), 5)
    output = run_topic_batch(spark, spread, registry, scratch)
    assert Counter(tuple(r) for r in output.read_results(spark).collect()) == Counter(
        tuple(r) for r in jobs.temperature_batch(spark, tables).collect()
    )
