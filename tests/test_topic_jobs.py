"""The topic jobs over the shared tables, compared with the plain-Python statement of the rules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from sensorflow import jobs
from tests import rules as R

SCALES = ["sf0.001", "odd"]


def _rows(path, columns):
    return pq.read_table(path, columns=columns).to_pylist()


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables = f"{data_root}/{request.param}"
    registry = {r["sensor_id"]: (r["sensor_name"], r["enabled"]) for r in _rows(f"{tables}/sensor_registry.parquet", None)}
    topic = _rows(f"{tables}/sensor_topic.parquet", ["partition", "offset", "value"])
    expected = []
    for r in topic:
        payload = R.decode(r["value"])
        expected.append((r["partition"], r["offset"], payload, R.judge(payload, registry)))
    return tables, expected


def test_decode_payload(spark, case):
    tables, expected = case
    got = Counter(tuple(r) for r in jobs.decode_payload(spark, tables).collect())
    assert got == Counter((p, o, payload) for p, o, payload, _ in expected)


def test_validate_measurements(spark, case):
    tables, expected = case
    got = Counter(tuple(r) for r in jobs.validate_measurements(spark, tables).collect())
    want = Counter((p, o, j.reason if j.reason != "unknown_sensor" else None) for p, o, _, j in expected)
    assert got == want


def test_parse_measurements(spark, case):
    tables, expected = case
    got = Counter(tuple(r) for r in jobs.parse_measurements(spark, tables).collect())
    want = Counter()
    for p, o, payload, _ in expected:
        ok, doc = R.first_json_value(payload)
        env = doc.get("mesure") if ok and isinstance(doc, dict) else None
        fields = [env.get(k) if isinstance(env, dict) and isinstance(env.get(k), str) else None for k in ("id", "timestamp", "value")]
        want[(p, o, *fields)] += 1
    assert got == want


def test_enrich_and_unknown(spark, case):
    tables, expected = case
    valid = [(p, o, j) for p, o, _, j in expected if j.reason in (None, "unknown_sensor")]
    got = Counter(tuple(r) for r in jobs.enrich_sensors(spark, tables).collect())
    want = Counter((p, o, j.sensor_id, j.ts_raw, j.value_raw, j.sensor_name, j.enabled) for p, o, j in valid)
    assert got == want
    unknown = Counter(tuple(r) for r in jobs.unknown_sensors(spark, tables).collect())
    assert unknown == Counter((p, o, j.sensor_id, j.ts_raw, j.value_raw) for p, o, j in valid if j.outcome == "unknown_sensor")


def _check_results(rows, expected):
    want = Counter()
    for p, o, _, j in expected:
        if j.outcome == "emit":
            want[(p, o, j.sensor_id, j.ts_raw, j.sensor_name, j.enabled)] += 1
    got = Counter()
    for r in rows:
        got[(r["partition"], r["offset"], r["sensor_id"], r["ts_raw"], r["sensor_name"], r["enabled"])] += 1
    assert got == want
    by_id = {(p, o): j for p, o, _, j in expected if j.outcome == "emit"}
    for r in rows:
        j = by_id[(r["partition"], r["offset"])]
        assert R.same_float(r["celsius"], j.celsius)
        prefix = R.line_prefix(j.sensor_name, j.ts_raw)
        assert r["line"].startswith(prefix)
        assert R.same_float(float(r["line"][len(prefix):]), j.celsius)


def test_temperature_batch(spark, case):
    tables, expected = case
    _check_results(jobs.temperature_batch(spark, tables).collect(), expected)


def test_quarantine_messages(spark, case):
    tables, expected = case
    got = Counter(tuple(r) for r in jobs.quarantine_messages(spark, tables).collect())
    want = Counter((p, o, payload, j.reason) for p, o, payload, j in expected if j.reason is not None)
    assert got == want


def test_outcome_counts(spark, case):
    tables, expected = case
    got = {r["outcome"]: r["records"] for r in jobs.outcome_counts(spark, tables).collect()}
    assert got == dict(Counter(j.outcome for _, _, _, j in expected))
    assert sum(got.values()) == len(expected)


def test_write_log_and_audit(spark, case):
    tables, expected = case
    log = Counter(tuple(r) for r in jobs.write_log(spark, tables).collect())
    results = jobs.temperature_batch(spark, tables).select("partition", "offset", "line").collect()
    assert log == Counter((p, o, f"LOG: {line}") for p, o, line in results)
    audit = Counter(tuple(r) for r in jobs.audit_received(spark, tables).collect())
    want = Counter((p, o, "Deserializer - Received - " + ("null" if payload is None else payload)) for p, o, payload, _ in expected)
    assert audit == want


def test_console_preview(spark, case, capsys):
    tables, expected = case
    rows = jobs.console_preview(spark, tables).collect()
    emitted = sorted((p, o) for p, o, _, j in expected if j.outcome == "emit")
    assert [(r["partition"], r["offset"]) for r in rows] == emitted[:10]
    printed = capsys.readouterr().out
    for r in rows:
        assert r["line"] in printed


def test_custom_stage(spark, case):
    tables, expected = case
    rows = jobs.custom_stage(spark, tables).collect()
    emitted = {(p, o): j for p, o, _, j in expected if j.outcome == "emit" and not (j.celsius != j.celsius)}
    assert Counter((r["partition"], r["offset"]) for r in rows) == Counter(
        (p, o) for p, o, _, j in expected if j.outcome == "emit" and not (j.celsius != j.celsius)
    )
    for r in rows:
        c = emitted[(r["partition"], r["offset"])].celsius
        band = "cold" if c < 18 else ("comfortable" if c < 24 else "warm")
        assert r["band"] == band
