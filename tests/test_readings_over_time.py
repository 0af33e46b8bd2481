"""Histories, summaries, silences and comparisons of readings against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow import jobs
from sensorflow.plans.comparison import last_known
from sensorflow.plans.outages import sensor_outages
from sensorflow.plans.unknown_ids import plain_id
from sensorflow.plans.summaries import daily_sketches, hourly_temperature, temperature_quantiles
from tests import history_rules as plain

TABLES = ["sf0.001", "odd"]


def number(value: float | None) -> str | None:
    """A 32-bit float as text, so that NaN equals NaN."""
    return None if value is None else str(np.float32(value))


@pytest.mark.parametrize("name", TABLES)
def test_history_holds_every_reading_once(spark, data_root, name):
    tables = f"{data_root}/{name}"
    found = jobs.reading_history(spark, tables).collect()
    got = {(r.sensor_id, r.measured_at, "nan" if np.isnan(r.celsius) else r.celsius): [*r[3:]] for r in found}
    assert got == plain.history(tables) and len(got) == len(found)


@pytest.mark.parametrize("name", TABLES)
def test_hours(spark, data_root, name):
    groups = defaultdict(list)
    for sensor, at, celsius in plain.finite(f"{data_root}/{name}"):
        groups[sensor, at.replace(minute=0, second=0, microsecond=0)].append(celsius)
    found = {(r.sensor_id, r.hour): r for r in jobs.hourly_temperature(spark, f"{data_root}/{name}").collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        row = found[key]
        assert (row.readings, row.min_celsius, row.max_celsius) == (len(values), min(values), max(values))
        assert row.mean_celsius == pytest.approx(sum(values) / len(values), rel=1e-12, abs=1e-12)


def test_a_file_read_again_changes_no_hour(spark):
    rows = [("1/1/1", dt.datetime(2025, 3, 1, 8), 20.5, 1, 0, 0), ("1/1/1", dt.datetime(2025, 3, 1, 8, 59, 59), 21.5, 0, 1, 0)]
    history = "sensor_id string, measured_at timestamp, celsius float, from_topic bigint, from_landing bigint, from_exports bigint"
    first = hourly_temperature(spark.createDataFrame(rows, history)).collect()
    assert [tuple(r) for r in first] == [("1/1/1", dt.datetime(2025, 3, 1, 8), 2, 20.5, 21.0, 21.5)]


@pytest.mark.parametrize("name", TABLES)
def test_latest_temperatures(spark, data_root, name):
    found = jobs.latest_temperature(spark, f"{data_root}/{name}").collect()
    got = {r.sensor_id: (r.sensor_name, r.measured_at, r.ts_raw, number(r.celsius)) for r in found}
    assert got == plain.latest(f"{data_root}/{name}") and len(got) == len(found)


@pytest.mark.parametrize("name", TABLES)
def test_outages(spark, data_root, name):
    found = Counter(map(tuple, jobs.sensor_outages(spark, f"{data_root}/{name}").collect()))
    assert found == plain.outages(f"{data_root}/{name}")


def test_outages_across_periods(spark):
    """Silences of exactly the allowed length are none, wherever they lie in the periods."""
    hour, begin = dt.timedelta(hours=1), dt.datetime(2025, 3, 1)
    times = {"a": [0, 24, 48], "b": [5, 29, 54], "c": [1], "d": [30], "e": [], "f": [0, 0, 23, 47.5]}
    records = [(sensor, begin + at * hour) for sensor, hours in times.items() for at in hours]
    registry = spark.createDataFrame([(s, None, s != "c") for s in times], "sensor_id string, sensor_name string, enabled boolean")
    now = int((begin + 54 * hour - plain.EPOCH).total_seconds()) * 10**6
    found = sensor_outages(spark.createDataFrame(records, "sensor_id string, timestamp timestamp"), registry, now).collect()
    assert {(r.sensor_id, r.silent_from, r.silent_until) for r in found} == {
        ("b", begin + 29 * hour, begin + 54 * hour), ("e", None, None), ("f", begin + 23 * hour, begin + 47.5 * hour)
    }


@pytest.mark.parametrize("name", TABLES)
def test_comparison_with_exports(spark, data_root, name):
    found = jobs.export_comparison(spark, f"{data_root}/{name}").collect()
    got = {r[0]: (r[1], r[2], number(r[3]), r[4], number(r[5]), number(r[6])) for r in found}
    assert got == plain.comparison(f"{data_root}/{name}") and len(got) == len(found)


def test_last_known_reading_of_long_ago(spark):
    """The last topic reading may lie many periods back, and equal times are settled by the record."""
    at = dt.datetime(2025, 3, 1)
    topic = [("a", at, at, 0, 5, 1.0), ("a", at, at, 1, 2, 2.0), ("a", at, at, 1, 2, 2.0), ("b", at + dt.timedelta(hours=3), at, 0, 1, 3.0)]
    exports = [(1, "a", at), (2, "a", at + dt.timedelta(days=9)), (3, "a", at - dt.timedelta(microseconds=1)), (4, "b", at), (5, "c", at)]
    known = spark.createDataFrame(topic, "sensor_id string, measured_at timestamp, timestamp timestamp, partition int, offset bigint, celsius float")
    asked = spark.createDataFrame(exports, "reading_id bigint, sensor_id string, measured_at timestamp")
    found = last_known(asked, known).select("reading_id", "latest.celsius").collect()
    assert sorted(map(tuple, found)) == [(1, 2.0), (2, 2.0), (3, None), (4, None), (5, None)]


def test_quantiles_stay_within_the_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.001"
    groups = defaultdict(list)
    for sensor, at, celsius in plain.finite(tables):
        groups[sensor, "day", at.date()].append(celsius)
        groups[sensor, "month", at.date().replace(day=1)].append(celsius)
    found = jobs.temperature_quantiles(spark, tables).collect()
    assert {tuple(r[:3]): r.readings for r in found} == {key: len(values) for key, values in groups.items()}
    for row in found:
        check_quantiles(row, groups[tuple(row[:3])])


def check_quantiles(row, values: list[float]) -> None:
    for q, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
        assert value in values
        assert sum(v <= value for v in values) >= (q - 0.01) * len(values)
        assert sum(v < value for v in values) <= (q + 0.01) * len(values)


def test_quantiles_of_a_busy_sensor(spark):
    """Months made from the stored days of 60,000 readings."""
    rows = spark.range(60_000).select(
        F.lit("a").alias("sensor_id"), F.timestamp_seconds(1_740_787_200 + F.col("id") * 40).alias("measured_at"),
        (F.pmod(F.xxhash64("id"), F.lit(5000)) / 100).cast("float").alias("celsius"),
    )
    values = [r.celsius for r in rows.select("celsius").collect()]
    days = daily_sketches(rows)
    month = temperature_quantiles(days).where("period = 'month'").collect()
    assert len(month) == 1 and month[0].readings == 60_000 and days.count() == 28
    check_quantiles(month[0], values)


@pytest.mark.parametrize("name", TABLES)
def test_unknown_ids(spark, data_root, name):
    found = {r.unknown_id: (r.sensor_id, r.readings) for r in jobs.unknown_id_matches(spark, f"{data_root}/{name}").collect()}
    assert found == plain.unknown_ids(f"{data_root}/{name}")


def test_ids_written_alike(spark):
    ids = ["007/0/00", " 1-2/3\t", "1/2/03", "0a/b", "", "-", "10/20", "\u00a01"]
    found = spark.createDataFrame([(i,) for i in ids], "id string").select("id", plain_id(F.col("id"))).collect()
    assert dict(map(tuple, found)) == {i: plain.plain_id(i) for i in ids}


@pytest.mark.parametrize("name", TABLES)
def test_lateness(spark, data_root, name):
    found = {r.late_minutes: (r.readings, r.lost) for r in jobs.lateness_profile(spark, f"{data_root}/{name}").collect()}
    assert found == plain.lateness(f"{data_root}/{name}")


@pytest.mark.parametrize("name", TABLES)
def test_gap_fills(spark, data_root, name):
    found = jobs.topic_gap_fill(spark, f"{data_root}/{name}").collect()
    got = {(r.sensor_id, r.measured_at, "nan" if np.isnan(r.celsius) else r.celsius): r.landed_at for r in found}
    assert got == plain.gap_fills(f"{data_root}/{name}") and len(got) == len(found)


@pytest.mark.parametrize("name", TABLES)
def test_overheating(spark, data_root, name):
    found = set(map(tuple, jobs.overheating_episodes(spark, f"{data_root}/{name}").collect()))
    assert found == plain.episodes(f"{data_root}/{name}")


@pytest.mark.parametrize("name", TABLES)
def test_drift(spark, data_root, name):
    found = {(r.sensor_id, r.direction): tuple(r)[2:] for r in jobs.sensor_drift(spark, f"{data_root}/{name}").collect()}
    want = plain.drifts(plain.finite(f"{data_root}/{name}"))
    assert found.keys() == want.keys()
    for key, (drift, begin, until) in want.items():
        assert found[key][0] == pytest.approx(drift, rel=1e-9, abs=1e-9) and found[key][1:] == (begin, until)
