"""The lookup join: broadcast when small, salted shuffle when large, same rows either way."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorflow import jobs
from sensorflow.operators.lookup import StreamLookup, heavy_keys, lookup_join, plan_lookup
from sensorflow.plans.topic import run_topic_batch
from sensorflow.sources.registry import read_registry
from sensorflow.sources.topic import read_topic


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    keys = [f"s{i}" for i in range(50)]
    facts = []
    for i in range(6000):
        r = rng.random()
        if r < 1 / 3:
            k = "hot"
        elif r < 0.4:
            k = None
        elif r < 0.45:
            k = f"unknown{i % 7}"
        else:
            k = rng.choice(keys)
        facts.append((0, i, k))
    facts_df = spark.createDataFrame(facts, "partition int, offset bigint, sensor_id string")
    dim = spark.createDataFrame([(k, f"name {k}", i % 4 != 0) for i, k in enumerate(keys + ["hot"])], "sensor_id string, sensor_name string, enabled boolean")
    return facts_df, dim


def test_heavy_keys_are_bounded(skewed):
    facts, _ = skewed
    hot = heavy_keys(facts, "sensor_id", 8)
    assert set(hot) == {"hot"}
    assert hot["hot"] >= 2


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_shuffle_join_equals_broadcast(spark, skewed, how):
    facts, dim = skewed
    small = plan_lookup(dim)
    large = plan_lookup(dim, broadcast_limit_bytes=0, key_counts_from=facts, tasks=8)
    assert small.broadcast and not large.broadcast and "hot" in large.hot_buckets
    a = lookup_join(facts, dim, "sensor_id", small, how=how, salt_by=["partition", "offset"])
    b = lookup_join(facts, dim, "sensor_id", large, how=how, salt_by=["partition", "offset"])
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert Counter(tuple(r) for r in a.select(sorted(a.columns)).collect()) == Counter(
        tuple(r) for r in b.select(sorted(b.columns)).collect()
    )


def test_hot_key_is_split_over_tasks(spark, skewed):
    facts, dim = skewed
    large = plan_lookup(dim, broadcast_limit_bytes=0, key_counts_from=facts, tasks=8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(facts, dim, "sensor_id", large, how="left", salt_by=["partition", "offset"])
        sizes = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r["count"] for r in sizes) < 6000 / 3


def test_topic_job_with_shuffle_join_matches(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    registry = read_registry(spark, f"{tables}/sensor_registry.parquet")
    topic = read_topic(spark, f"{tables}/sensor_topic.parquet")
    output = run_topic_batch(spark, topic, registry, scratch, broadcast_limit_bytes=0)
    got = Counter(tuple(r) for r in output.read_results(spark).collect())
    assert got == Counter(tuple(r) for r in jobs.temperature_batch(spark, tables).collect())
    assert Counter(tuple(r) for r in output.read_quarantine(spark).collect()) == Counter(
        tuple(r) for r in jobs.quarantine_messages(spark, tables).collect()
    )


def test_prepared_side_gives_the_same_rows(spark, skewed):
    from sensorflow.operators.lookup import prepare_lookup

    facts, dim = skewed
    large = plan_lookup(dim, broadcast_limit_bytes=0, key_counts_from=facts, tasks=8)
    plan = prepare_lookup(dim, "sensor_id", large)
    assert plan.prepared_dim is not None and plan.prepared_dim.is_cached
    for how in ("left", "left_anti"):
        joined = lookup_join(facts, dim, "sensor_id", plan, how=how, salt_by=["partition", "offset"])
        broadcast = lookup_join(facts, dim, "sensor_id", plan_lookup(dim), how=how, salt_by=["partition", "offset"])
        assert Counter(tuple(r) for r in joined.select(sorted(joined.columns)).collect()) == Counter(
            tuple(r) for r in broadcast.select(sorted(broadcast.columns)).collect()
        )


def test_prepared_side_is_not_shuffled_again(spark, skewed):
    """With broadcasts off, only the record side is exchanged; the kept dimension keeps its partitioning."""
    from sensorflow.operators.lookup import prepare_lookup

    facts, dim = skewed
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = plan_lookup(dim, broadcast_limit_bytes=0, key_counts_from=facts, tasks=8)
        plan = prepare_lookup(dim, "sensor_id", large)
        joined = lookup_join(facts, dim, "sensor_id", plan, salt_by=["partition", "offset"])
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        plan.prepared_dim.unpersist()
    assert "SortMergeJoin" in final
    assert final.count("ENSURE_REQUIREMENTS") == 1
    assert "TableCacheQueryStage" in final


def test_stream_splits_keys_once_they_are_heavy(spark, skewed):
    """A key that sends a third of a batch is dealt over tasks, though nothing named it before."""
    facts, dim = skewed
    lookup = StreamLookup(dim, "sensor_id", plan_lookup(dim, broadcast_limit_bytes=0))
    assert not lookup.for_batch(facts.where("sensor_id <> 'hot'")).hot_buckets
    plan = lookup.for_batch(facts)
    assert set(plan.hot_buckets) == {"hot"} and lookup.for_batch(facts) is plan
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(facts, dim, "sensor_id", plan, salt_by=["partition", "offset"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        rows = Counter(map(tuple, joined.select(sorted(joined.columns)).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        plan.prepared_dim.unpersist()
    assert sum(sizes) == 6000 and max(sizes) < 6000 / 3
    plain = lookup_join(facts, dim, "sensor_id", plan_lookup(dim))
    assert rows == Counter(map(tuple, plain.select(sorted(plain.columns)).collect()))
