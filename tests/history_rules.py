"""Plain-Python statements of the jobs over time: histories, summaries, silences, comparisons.

They judge every row one by one with tests/rules.py, so they are only for small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

from tests import rules

EPOCH = dt.datetime(1970, 1, 1)
DAY = dt.timedelta(days=1)


def instant(text: str) -> dt.datetime | None:
    """The UTC instant of a device time, or None."""
    if re.fullmatch(r"\d{12,14}", text, re.ASCII):
        micros = int(text) * 1000
    elif re.fullmatch(r"\d{15,17}", text, re.ASCII):
        micros = int(text)
    elif match := re.fullmatch(r"(\d{1,11})(?:\.(\d+))?", text, re.ASCII):
        micros = int(match[1]) * 10**6 + int((match[2] or "0").ljust(6, "0")[:6])
    elif match := re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?Z", text, re.ASCII):
        try:
            whole = dt.datetime.strptime(match[1], "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
        return whole + dt.timedelta(microseconds=int((match[2] or "0").ljust(6, "0")[:6]))
    else:
        return None
    return EPOCH + dt.timedelta(microseconds=micros)


@dataclass
class Reading:
    """An emitted row with the columns of its source."""

    sensor_id: str
    sensor_name: str | None
    ts_raw: str
    celsius: np.float32
    at: dt.datetime | None
    row: dict

    @property
    def key(self) -> tuple:
        return self.sensor_id, self.at, "nan" if np.isnan(self.celsius) else float(self.celsius)


def rows(tables: str, name: str) -> list[dict]:
    table = pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    for row in table:
        for key, value in row.items():
            if isinstance(value, dt.datetime) and value.tzinfo:
                row[key] = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return table


def sensors(tables: str) -> dict[str, tuple[str | None, bool]]:
    return {r["sensor_id"]: (r["sensor_name"], r["enabled"]) for r in rows(tables, "sensor_registry")}


def _judged(payloads: list[tuple[str | None, dict]], registry: dict) -> list[Reading]:
    found = []
    for payload, row in payloads:
        result = rules.judge(payload, registry)
        if result.outcome == "emit":
            found.append(Reading(result.sensor_id, result.sensor_name, result.ts_raw, result.celsius, instant(result.ts_raw), row))
    return found


def topic(tables: str) -> list[Reading]:
    return _judged([(rules.decode(r["value"]), r) for r in rows(tables, "sensor_topic")], sensors(tables))


def landing(tables: str) -> list[Reading]:
    payloads = []
    for row in rows(tables, "landing_lines"):
        line = row["line"].removesuffix("\r")
        line = line.removeprefix("\ufeff") if row["line_no"] == 1 else line
        if line:
            payloads.append((line, row))
    return _judged(payloads, sensors(tables))


def exports(tables: str) -> list[Reading]:
    registry, found = sensors(tables), []
    for row in rows(tables, "reading_exports"):
        name, enabled = registry.get(row["sensor_id"], (None, False))
        value = rules.java_float(row["value_raw"])
        if enabled and row["ts_raw"] is not None and value is not None:
            found.append(Reading(row["sensor_id"], name, row["ts_raw"], rules.celsius(value), instant(row["ts_raw"]), row))
    return found


def history(tables: str) -> dict[tuple, list[int]]:
    """Rows of each source per reading."""
    counts: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    for source, readings in enumerate((topic(tables), landing(tables), exports(tables))):
        for reading in readings:
            if reading.at:
                counts[reading.key][source] += 1
    return dict(counts)


def finite(tables: str) -> list[tuple[str, dt.datetime, float]]:
    return [key for key in history(tables) if key[2] != "nan" and abs(key[2]) < float("inf")]


def latest(tables: str) -> dict[str, tuple]:
    best: dict[str, tuple] = {}
    for r in topic(tables):
        place = (r.at, r.row["timestamp"], r.row["partition"], r.row["offset"])
        if r.at and (r.sensor_id not in best or place > best[r.sensor_id][0]):
            best[r.sensor_id] = (place, (r.sensor_name, r.at, r.ts_raw, str(r.celsius)))
    return {sensor: values for sensor, (_, values) in best.items()}


def outages(tables: str, longest: dt.timedelta = DAY) -> Counter:
    times = defaultdict(list)
    for r in topic(tables):
        times[r.sensor_id].append(r.row["timestamp"])
    now = max(r["timestamp"] for r in rows(tables, "sensor_topic"))
    found: Counter = Counter()
    for sensor, (name, enabled) in sensors(tables).items():
        if not enabled:
            continue
        if not times[sensor]:
            found[sensor, name, None, None] += 1
            continue
        ordered = sorted(times[sensor])
        for begin, end in zip(ordered, [*ordered[1:], None]):
            if (end or now) - begin > longest:
                found[sensor, name, begin, end] += 1
    return found


def comparison(tables: str) -> dict[int, tuple]:
    by_sensor = defaultdict(list)
    for r in topic(tables):
        if r.at:
            by_sensor[r.sensor_id].append(((r.at, r.row["timestamp"], r.row["partition"], r.row["offset"]), r.celsius))
    found = {}
    for r in exports(tables):
        if r.at:
            place, celsius = max((known for known in by_sensor[r.sensor_id] if known[0][0] <= r.at), key=lambda k: k[0], default=((None,), None))
            difference = None if celsius is None else str(r.celsius - celsius)
            found[r.row["reading_id"]] = (r.sensor_id, r.at, str(r.celsius), place[0], None if celsius is None else str(celsius), difference)
    return found


def plain_id(text: str) -> str:
    """An id without outer blanks, with slashes for dashes and no leading zeros in its parts."""
    return "/".join(re.sub(r"\A0+(?=[0-9])", "", part) for part in rules.java_trim(text).replace("-", "/").split("/"))


def unknown_ids(tables: str) -> dict[str, tuple[str | None, int]]:
    registry = sensors(tables)
    payloads = [rules.decode(r["value"]) for r in rows(tables, "sensor_topic")]
    for row in rows(tables, "landing_lines"):
        line = row["line"].removesuffix("\r")
        payloads.append(line.removeprefix("\ufeff") if row["line_no"] == 1 else line)
    judged = (rules.judge(p, registry) for p in payloads)
    refused = Counter(r.sensor_id for r in judged if r.outcome == "unknown_sensor")
    for row in rows(tables, "reading_exports"):
        if None not in (row["sensor_id"], row["ts_raw"]) and rules.java_float(row["value_raw"]) is not None and row["sensor_id"] not in registry:
            refused[row["sensor_id"]] += 1
    alike = defaultdict(list)
    for sensor in registry:
        alike[plain_id(sensor)].append(sensor)
    return {i: (alike[plain_id(i)][0] if len(alike[plain_id(i)]) == 1 else None, n) for i, n in refused.items()}


def lateness(tables: str) -> dict[int, tuple[int, int]]:
    found = {(r.row["topic"], r.row["partition"], r.row["offset"]): r for r in topic(tables) if r.at}
    newest, minutes = None, Counter()
    for r in sorted(found.values(), key=lambda r: (r.row["timestamp"], r.row["partition"], r.row["offset"])):
        late = max(newest - r.at, dt.timedelta()) if newest else dt.timedelta()
        newest = max(newest, r.at) if newest else r.at
        minutes[late // dt.timedelta(minutes=1)] += 1
    return {m: (n, sum(k for other, k in minutes.items() if other > m)) for m, n in minutes.items()}


def gap_fills(tables: str) -> dict[tuple, dt.datetime]:
    times = defaultdict(list)
    for r in topic(tables):
        if r.at:
            times[r.sensor_id].append(r.at)
    found: dict[tuple, dt.datetime] = {}
    for r in landing(tables):
        if r.at and not any(abs(r.at - at) <= dt.timedelta(hours=1) for at in times[r.sensor_id]):
            found[r.key] = min(r.row["file_time"], found.get(r.key, r.row["file_time"]))
    return found


def episodes(tables: str) -> set[tuple]:
    warmest: dict[str, dict[dt.datetime, float]] = defaultdict(dict)
    for r in topic(tables):
        if r.at and -50 <= r.celsius <= 60:
            warmest[r.sensor_id][r.at] = max(float(r.celsius), warmest[r.sensor_id].get(r.at, -99))
    found, registry = set(), sensors(tables)
    for sensor, values in warmest.items():
        run: list[dt.datetime] = []
        for at in [*sorted(values), None]:
            if run and (at is None or values[at] <= 24 or at - run[-1] > DAY):
                if run[-1] - run[0] >= dt.timedelta(hours=1):
                    found.add((sensor, registry[sensor][0], run[0], run[-1], len(run), max(values[t] for t in run)))
                run = []
            if at is not None and values[at] > 24:
                run.append(at)
    return found


def drifts(readings: list[tuple[str, dt.datetime, float]], slack: float = 0.4) -> dict[tuple[str, str], tuple]:
    usable = sorted(r for r in readings if -50 <= r[2] <= 60)
    hours = defaultdict(list)
    for sensor, at, celsius in usable:
        hours[sensor, at.hour].append(celsius)
    usual = {key: sum(values) / len(values) for key, values in hours.items()}
    level: dict[tuple[str, str], tuple] = {}
    best: dict[tuple[str, str], tuple] = {}
    for sensor, at, celsius in usable:
        for direction, sign in (("up", 1), ("down", -1)):
            total, begin = level.get((sensor, direction), (0.0, None))
            after = max(0.0, total + sign * (celsius - usual[sensor, at.hour]) - slack)
            begin = at if total == 0 else begin
            level[sensor, direction] = after, begin
            if after > best.get((sensor, direction), (0.0,))[0]:
                best[sensor, direction] = after, begin, at
    return best
