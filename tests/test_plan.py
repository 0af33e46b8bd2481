"""Plan shape of the flagship classification: one parse, a broadcast join, a pruned scan, no Python."""

import re

import pytest

from sensorflow import jobs
from sensorflow.operators.lookup import plan_lookup
from sensorflow.plans.classify import classify
from sensorflow.plans.topic import TOPIC_ID, topic_records
from sensorflow.sources.registry import read_registry
from sensorflow.sources.topic import read_topic


@pytest.fixture(scope="module")
def flagship_plan(spark, data_root):
    tables = f"{data_root}/sf0.001"
    registry = read_registry(spark, f"{tables}/sensor_registry.parquet")
    topic = read_topic(spark, f"{tables}/sensor_topic.parquet")
    classified = classify(topic_records(topic), registry, plan_lookup(registry), TOPIC_ID)
    kept = classified.where("outcome != 'disabled'")
    return kept._jdf.queryExecution().executedPlan().toString()


def test_json_parsed_once(flagship_plan):
    assert flagship_plan.count("parseJson") == 1


def test_registry_is_broadcast(flagship_plan):
    assert "BroadcastHashJoin" in flagship_plan
    assert "SortMergeJoin" not in flagship_plan


def test_no_shuffle_of_records(flagship_plan):
    exchanges = re.findall(r"(?<!Broadcast)Exchange (\w+)", flagship_plan)
    assert exchanges == []


def test_scan_reads_three_columns(flagship_plan):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", flagship_plan)
    assert "struct<value:binary,partition:int,offset:bigint>" in schemas


def test_no_python_in_the_job(flagship_plan):
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in flagship_plan


def test_filters_do_not_copy_the_parse(spark, data_root):
    plan = jobs.enrich_sensors(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
