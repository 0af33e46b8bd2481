"""Properties: parsing inverts encoding, and conversion equals NumPy 32-bit arithmetic."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.functions import measure as M
from sensorflow.operators.parse import parse_and_validate
from tests import rules as R

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=30))
def test_parse_inverts_encoding(spark, triples):
    df = spark.createDataFrame(triples, "sensor_id string, ts_raw string, value_raw string")
    encoded = df.select(M.envelope_json(F.col("sensor_id"), F.col("ts_raw"), F.col("value_raw")).alias("payload"))
    parsed = parse_and_validate(encoded).collect()
    got = sorted((r["sensor_id"], r["ts_raw"], r["value_raw"]) for r in parsed)
    assert got == sorted(triples)
    for r in parsed:
        assert r["reject_reason"] in (None, "bad_number")
        assert (r["reject_reason"] is None) == (R.java_float(r["value_raw"]) is not None)


FLOATS = st.floats(width=32, allow_nan=True, allow_infinity=True)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FLOATS, min_size=1, max_size=50), st.sampled_from(["repr", "exp", "hex", "suffix"]))
def test_conversion_equals_float32(spark, values, style):
    def text(v):
        if np.isnan(v):
            return "NaN"
        if np.isinf(v):
            return "Infinity" if v > 0 else "-Infinity"
        if style == "exp":
            return f"{v:.9e}"
        if style == "hex":
            return float(v).hex()
        if style == "suffix":
            return f"{float(v)!r}f"
        return repr(float(v))

    texts = [text(v) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(M.kelvin_to_celsius(M.kelvin(F.col("v")))).collect()]
    for t, c in zip(texts, got):
        assert R.same_float(c, R.celsius(R.java_float(t))), t
