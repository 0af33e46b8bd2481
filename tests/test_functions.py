"""Golden cases for decoding, parsing, validation and conversion."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.functions import measure as M
from sensorflow.functions.text import decode_utf8, strip_line_ending
from tests import rules as R
from tests.helpers import registry, topic

# Kelvin text -> Celsius as Java prints a float.
NUMBER_CASES = [
    ("261", "-12.149994"),
    ("273.15", "0.0"),
    ("293.15", "20.0"),
    ("300", "26.850006"),
    ("0", "-273.15"),
    ("-5", "-278.15"),
    (" 261 ", "-12.149994"),
    ("\t261\n", "-12.149994"),
    ("2.61e2", "-12.149994"),
    ("273.1501", "9.1552734E-5"),
    ("2e7", "1.9999726E7"),
    ("261f", "-12.149994"),
    ("292.6F", "19.450012"),
    ("261d", "-12.149994"),
    ("0x1p8", "-17.149994"),
    ("0x1.25p8", "19.850006"),
    ("NaN", "NaN"),
    ("-NaN", "NaN"),
    ("Infinity", "Infinity"),
    ("-Infinity", "-Infinity"),
    ("1e40", "Infinity"),
    ("1.", "-272.15"),
    (".5", "-272.65"),
]

NOT_NUMBERS = ["inf", "nan", "-inf", "infinity", "26,1", "288,4", "", "   ", "n/a", "ERR:42", "e5", "1e", "0x1p", "Infinityf", "1_0", " 261", "--1"]


def test_number_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in NUMBER_CASES], "v string")
    got = [r[0] for r in df.select(M.java_float_text(M.kelvin_to_celsius(M.kelvin(F.col("v"))))).collect()]
    assert got == [c for _, c in NUMBER_CASES]


def test_not_numbers(spark):
    df = spark.createDataFrame([(v,) for v in NOT_NUMBERS], "v string")
    assert [r[0] for r in df.select(M.kelvin(F.col("v"))).collect()] == [None] * len(NOT_NUMBERS)
    for v in NOT_NUMBERS:
        assert R.java_float(v) is None


def test_celsius_matches_numpy_float32(spark):
    rng = np.random.default_rng(7)
    values = [f"{x:.{d}f}" for x, d in zip(rng.uniform(-50, 700, 500), rng.integers(0, 9, 500))]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(M.kelvin_to_celsius(M.kelvin(F.col("v")))).collect()]
    for v, c in zip(values, got):
        assert R.same_float(c, R.celsius(R.java_float(v))), v


# Message -> first reject reason, or the registry outcome. Payloads are made up for the test.
MESSAGE_CASES = [
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"261"}}', "emit"),
    ('{"x":1,"mesure":{"id":"2/3/25","timestamp":"noon","value":"261","u":"K"}}', "emit"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"261"}} junk', "emit"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"261"}}{"mesure":1}', "emit"),
    ('  {"mesure":{"id":"1/3/25","timestamp":"1","value":"261"}}\n', "emit"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"NaN"}}', "emit"),
    ('{"mesure":{"id":"3/3/25","timestamp":"1","value":"261"}}', "disabled"),
    ('{"mesure":{"id":"4/3/25","timestamp":"1","value":"261"}}', "unknown_sensor"),
    ('{"mesure":{"id":"1/3/25 ","timestamp":"1","value":"261"}}', "unknown_sensor"),
    ('{"mesure":{"id":"","timestamp":"1","value":"261"}}', "unknown_sensor"),
    ('{"mesure":{"id":"1/3/25"', "invalid_json"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"261","value":"300"}}', "invalid_json"),
    ('{"seq":1,"seq":2,"mesure":{"id":"1/3/25","timestamp":"1","value":"261"}}', "invalid_json"),
    ("{'mesure':{'id':'1/3/25','timestamp':'1','value':'261'}}", "invalid_json"),
    ('{mesure:{id:"1/3/25",timestamp:"1",value:"261"}}', "invalid_json"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"261",}}', "invalid_json"),
    ("﻿{\"mesure\":{\"id\":\"1/3/25\",\"timestamp\":\"1\",\"value\":\"261\"}}", "invalid_json"),
    ("", "invalid_json"),
    (None, "invalid_json"),
    ('{"id":"1/3/25","timestamp":"1","value":"261"}', "missing_envelope"),
    ('{"Mesure":{"id":"1/3/25","timestamp":"1","value":"261"}}', "missing_envelope"),
    ('{"mesure":"x"}', "missing_envelope"),
    ('{"mesure":null}', "missing_envelope"),
    ('[{"mesure":{"id":"1/3/25","timestamp":"1","value":"261"}}]', "missing_envelope"),
    ('"{\\"mesure\\":{}}"', "missing_envelope"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1"}}', "bad_field"),
    ('{"mesure":{"id":null,"timestamp":"1","value":"261"}}', "bad_field"),
    ('{"mesure":{"id":"1/3/25","timestamp":1,"value":"261"}}', "bad_field"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":261}}', "bad_field"),
    ('{"mesure":{}}', "bad_field"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"26,1"}}', "bad_number"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":""}}', "bad_number"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"inf"}}', "bad_number"),
    ('{"mesure":{"id":"1/3/25","timestamp":"1","value":"nan"}}', "bad_number"),
    ('{"mesure":{"id":"3/3/25","timestamp":"1","value":"abc"}}', "bad_number"),
]


@pytest.fixture(scope="module")
def judged(spark):
    from sensorflow.operators.lookup import plan_lookup
    from sensorflow.plans.classify import classify
    from sensorflow.plans.topic import TOPIC_ID, topic_records

    reg = registry(spark)
    out = classify(topic_records(topic(spark, [p for p, _ in MESSAGE_CASES])), reg, plan_lookup(reg), TOPIC_ID)
    return {r["offset"]: r for r in out.collect()}


def test_message_outcomes(judged):
    for i, (payload, expected) in enumerate(MESSAGE_CASES):
        assert judged[i]["outcome"] == expected, payload


def test_message_outcomes_match_rules(judged, spark):
    reg = {k: (n, e) for k, n, e in [("1/3/25", "Température 1er", True), ("2/3/25", "Température 2ème", True), ("3/3/25", "Température 3ème", False)]}
    for i, (payload, _) in enumerate(MESSAGE_CASES):
        assert judged[i]["outcome"] == R.judge(payload, reg).outcome, payload


def test_golden_line(judged):
    assert judged[0]["line"] == "Température 1er ; 1 ; -12.149994"
    assert judged[0]["payload"] is None
    assert judged[10]["payload"] == MESSAGE_CASES[10][0]
    assert judged[6]["line"] is None


def test_null_name_prints_null(spark):
    from sensorflow.functions.measure import result_line

    df = spark.createDataFrame([(None, "7", 1.5)], "n string, t string, c float")
    assert df.select(result_line(F.col("n"), F.col("t"), F.col("c"))).first()[0] == "null ; 7 ; 1.5"


def test_decode_replaces_invalid_bytes(spark):
    cases = [b"A\xffB", b"A\xff\xffB", b"A\xe2\x82", b"\xed\xa0\x80", b"", None, "é ; \n".encode()]
    df = spark.createDataFrame([(c,) for c in cases], "v binary")
    got = [r[0] for r in df.select(decode_utf8(F.col("v"))).collect()]
    assert got == [R.decode(c) for c in cases]
    assert got[0] == "A�B"


def test_strip_line_ending(spark):
    rows = [("﻿{}\r", 1), ("﻿{}\r", 2), ("x\r\r", 3), ("", 1), ("\r", 4)]
    df = spark.createDataFrame(rows, "line string, n long")
    got = [r[0] for r in df.select(strip_line_ending(F.col("line"), F.col("n") == 1)).collect()]
    assert got == ["{}", "﻿{}", "x\r", "", ""]


def test_filter_enabled_modes(spark):
    from sensorflow.operators.enrich import enrich_sensors
    from sensorflow.operators.outcome import filter_enabled, with_outcome
    from sensorflow.operators.parse import parse_and_validate
    from sensorflow.plans.topic import topic_records

    reg = registry(spark)
    good = [MESSAGE_CASES[0][0], MESSAGE_CASES[6][0]]
    staged = with_outcome(enrich_sensors(parse_and_validate(topic_records(topic(spark, good))), reg))
    assert [r["offset"] for r in filter_enabled(staged).collect()] == [0]
    assert [r["offset"] for r in filter_enabled(staged, on_error="fail").collect()] == [0]
    bad = with_outcome(enrich_sensors(parse_and_validate(topic_records(topic(spark, [MESSAGE_CASES[7][0]]))), reg))
    assert filter_enabled(bad).count() == 0
    with pytest.raises(Exception, match="unknown_sensor"):
        filter_enabled(bad, on_error="fail").collect()


def test_repeated_message_gives_repeated_lines(spark, scratch):
    from sensorflow.plans.topic import run_topic_batch

    message = '{ "mesure":{"id": "1/3/25","timestamp": "111111111","value": "261"} }'
    output = run_topic_batch(spark, topic(spark, [message] * 100), registry(spark), scratch)
    lines = [r["line"] for r in output.read_results(spark).collect()]
    assert lines == ["Température 1er ; 111111111 ; -12.149994"] * 100
    assert output.read_log(spark).collect()[0]["log_line"] == "LOG: Température 1er ; 111111111 ; -12.149994"
