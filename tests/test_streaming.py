"""Streaming runs: stream equals batch, restarts, replays after failure, offsets and landing files."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sensorflow import jobs
from sensorflow.sources.registry import read_registry
from tests import rules as R


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def batch_results(spark, tables):
    return _rows(jobs.temperature_batch(spark, tables))


@pytest.fixture(scope="module")
def batch_quarantine(spark, tables):
    return _rows(jobs.quarantine_messages(spark, tables))


def _write_chunks(tables, folder, pieces, which):
    """Write the topic split into ``pieces`` files by row position; only the chunks in ``which``."""
    table = pq.read_table(f"{tables}/sensor_topic.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // pieces)
    for k in which:
        pq.write_table(table.slice(k * size, size), f"{folder}/chunk-{k:03d}.parquet")


def _registry(spark, tables):
    return read_registry(spark, f"{tables}/sensor_registry.parquet")


def test_stream_equals_batch(spark, tables, batch_results):
    assert _rows(jobs.temperature_stream(spark, tables)) == batch_results


def _write_landing_files(tables, folder):
    """Write the landing_lines table back as files, one per file_path, lines joined by \\n."""
    lines = pq.read_table(f"{tables}/landing_lines.parquet").to_pylist()
    files = {}
    for r in lines:
        files.setdefault(r["file_path"], {})[r["line_no"]] = r["line"]
    for path, numbered in files.items():
        scheme, _, rest = path.partition("://")
        target = os.path.join(folder, scheme, rest)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write("\n".join(numbered[i] for i in sorted(numbered)).encode("utf-8"))
    return lines


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landing_batch_matches_rules(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    registry = {r["sensor_id"]: (r["sensor_name"], r["enabled"]) for r in pq.read_table(f"{tables}/sensor_registry.parquet").to_pylist()}
    want = {}
    for r in pq.read_table(f"{tables}/landing_lines.parquet").to_pylist():
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 and line.startswith("﻿"):
            line = line[1:]
        if line == "":
            continue
        j = R.judge(line, registry)
        if j.outcome == "emit":
            want[(r["file_path"], r["line_no"])] = j
    got = jobs.landing_batch(spark, tables).collect()
    assert Counter((r["file_path"], r["line_no"]) for r in got) == Counter(want.keys())
    for r in got:
        j = want[(r["file_path"], r["line_no"])]
        assert (r["sensor_id"], r["ts_raw"], r["sensor_name"], r["enabled"]) == (j.sensor_id, j.ts_raw, j.sensor_name, True)
        assert R.same_float(r["celsius"], j.celsius)
