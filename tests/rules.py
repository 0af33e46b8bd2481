"""A plain-Python statement of the job's per-record rules, used to check the Spark jobs.

It is written independently of the Spark expressions: the standard ``json``
module with hooks for strictness, ``re`` for the Java float grammar and NumPy
for 32-bit arithmetic. It runs row by row, so it is only for small test tables.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

import numpy as np

JSON_SPACE = " \t\n\r"

FLOAT_LITERAL = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?\d+)[fFdD]?)",
    re.ASCII,
)


class _Refused(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Refused("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise _Refused(f"non-standard constant {name}")


_DECODER = json.JSONDecoder(object_pairs_hook=_no_duplicates, parse_constant=_no_constants)


def decode(value: bytes | None) -> str | None:
    """UTF-8 with each maximal invalid subsequence replaced by U+FFFD."""
    return None if value is None else bytes(value).decode("utf-8", "replace")


def first_json_value(text: str | None):
    """(ok, value): the first strict JSON value at the start of ``text``; trailing text is ignored."""
    if text is None or text == "":
        return False, None
    start = 0
    while start < len(text) and text[start] in JSON_SPACE:
        start += 1
    try:
        value, end = _DECODER.raw_decode(text, start)
    except (ValueError, _Refused):
        return False, None
    if isinstance(value, (int, float)) and not isinstance(value, bool) and end < len(text):
        # A number glued to more text is not a complete number.
        if text[end] not in JSON_SPACE and text[end] not in ",]}":
            return False, None
    return True, value


def java_trim(text: str) -> str:
    """String.trim(): strip characters up to U+0020 at both ends."""
    lo, hi = 0, len(text)
    while lo < hi and text[lo] <= " ":
        lo += 1
    while hi > lo and text[hi - 1] <= " ":
        hi -= 1
    return text[lo:hi]


def java_float(text: str | None) -> np.float32 | None:
    """Float.parseFloat, or None where it would throw."""
    if text is None:
        return None
    body = java_trim(text)
    if not FLOAT_LITERAL.fullmatch(body):
        return None
    sign = -1.0 if body.startswith("-") else 1.0
    core = body.lstrip("+-")
    if core == "NaN":
        return np.float32("nan")
    if core == "Infinity":
        return np.float32(sign * math.inf)
    if core[-1] in "fFdD":
        core = core[:-1]
    if core[:2] in ("0x", "0X"):
        number = float.fromhex(core)
    else:
        number = float(core)
    with np.errstate(over="ignore"):
        return np.float32(sign * number)


def celsius(kelvin: np.float32) -> np.float32:
    """Kelvin minus 273.15, both as 32-bit floats, in 32-bit arithmetic."""
    with np.errstate(invalid="ignore", over="ignore"):
        return np.float32(kelvin) - np.float32(273.15)


@dataclass
class Outcome:
    outcome: str
    reason: str | None
    sensor_id: str | None = None
    ts_raw: str | None = None
    value_raw: str | None = None
    celsius: np.float32 | None = None
    sensor_name: str | None = None
    enabled: bool | None = None


def envelope_fields(payload: str | None):
    """(reason, id, timestamp, value) under the structural rules; reason is None when valid."""
    ok, doc = first_json_value(payload)
    if not ok:
        return "invalid_json", None, None, None
    if not isinstance(doc, dict) or not isinstance(doc.get("mesure"), dict):
        return "missing_envelope", None, None, None
    env = doc["mesure"]
    fields = [env.get(k) if isinstance(env.get(k), str) else None for k in ("id", "timestamp", "value")]
    if any(f is None for f in fields):
        return "bad_field", *fields
    if java_float(fields[2]) is None:
        return "bad_number", *fields
    return None, *fields


def judge(payload: str | None, registry: dict[str, tuple[str | None, bool]]) -> Outcome:
    """The single outcome of one message."""
    reason, sid, ts, value = envelope_fields(payload)
    if reason is not None:
        return Outcome(reason, reason, sid, ts, value)
    if sid not in registry:
        return Outcome("unknown_sensor", "unknown_sensor", sid, ts, value)
    name, enabled = registry[sid]
    result = Outcome("emit" if enabled else "disabled", None, sid, ts, value, celsius(java_float(value)), name, enabled)
    return result


def line_prefix(name: str | None, ts: str) -> str:
    """The part of a result line before the Celsius text."""
    return f"{'null' if name is None else name} ; {ts} ; "


def same_float(a, b) -> bool:
    """Equality of 32-bit floats where NaN equals NaN."""
    if a is None or b is None:
        return a is None and b is None
    a, b = np.float32(a), np.float32(b)
    return (np.isnan(a) and np.isnan(b)) or a == b
