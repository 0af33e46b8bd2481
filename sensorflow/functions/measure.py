"""Column expressions for parsing, validating and converting measurements.

A message is a strict JSON document ``{"mesure": {"id": .., "timestamp": ..,
"value": ..}}`` whose three leaves must be JSON strings. Parsing goes through
Spark's VARIANT type: ``try_parse_json`` refuses duplicate keys, single quotes,
bare keys and trailing commas, and ignores text after the first complete value,
which is exactly the strictness the job needs. ``from_json`` is not used because
it silently accepts numbers and missing fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorflow.functions.text import FIELD_SEPARATOR, java_null_text

# Reject reasons, in the order they are tested: a record gets the first that applies.
INVALID_JSON = "invalid_json"
MISSING_ENVELOPE = "missing_envelope"
BAD_FIELD = "bad_field"
BAD_NUMBER = "bad_number"
UNKNOWN_SENSOR = "unknown_sensor"
REJECT_REASONS = (INVALID_JSON, MISSING_ENVELOPE, BAD_FIELD, BAD_NUMBER, UNKNOWN_SENSOR)

# Outcomes of a valid record.
EMIT = "emit"
DISABLED = "disabled"
# Left out by a user's stage.
DROPPED = "dropped"
OUTCOMES = (EMIT, DISABLED) + REJECT_REASONS

# Envelope key and member names of the wire format.
ENVELOPE_KEY = "mesure"
ID_FIELD = "id"
TIMESTAMP_FIELD = "timestamp"
VALUE_FIELD = "value"

# The envelope object read as a struct of raw JSON values; extra members are ignored.
_ENVELOPE_TYPE = f"struct<{ID_FIELD}:variant,{TIMESTAMP_FIELD}:variant,{VALUE_FIELD}:variant>"

# A Java float literal as accepted by Float.parseFloat: optional surrounding
# characters up to U+0020, optional sign, then NaN, Infinity, decimal or
# exponent notation, or a hexadecimal float with a binary exponent, and an
# optional f/F/d/D suffix after a number. Digits can match in one way only, so that the
# time stays linear on long runs of them.
JAVA_FLOAT_LITERAL = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|"
    r"(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
    r"[\x00-\x20]*\z"
)

# Offset between Kelvin and Celsius; it is rounded to a 32-bit float before use.
KELVIN_OFFSET = 273.15


def parse_json(payload: Column) -> Column:
    """Strict JSON parse into a VARIANT; NULL for anything that is not strict JSON."""
    return F.try_parse_json(payload)


def envelope(doc: Column) -> Column:
    """The ``mesure`` object of a parsed document as a struct, NULL if absent or not an object."""
    return F.try_variant_get(doc, f"$.{ENVELOPE_KEY}", _ENVELOPE_TYPE)


def is_json_string(member: Column) -> Column:
    """True when a raw JSON member is present and is a JSON string."""
    return F.schema_of_variant(member).eqNullSafe(F.lit("STRING"))


def json_string(member: Column) -> Column:
    """Text of a JSON string member, escapes resolved; NULL when it is not a string."""
    return F.when(is_json_string(member), F.try_variant_get(member, "$", "string"))


def is_java_float(text: Column) -> Column:
    """True when the text is a Java float literal (see JAVA_FLOAT_LITERAL)."""
    return F.coalesce(text.rlike(JAVA_FLOAT_LITERAL), F.lit(False))


def structural_reason(
    payload: Column, doc: Column, env: Column, sensor_id: Column, ts_raw: Column, kelvin_value: Column
) -> Column:
    """First structural or numeric reject reason of a message, or NULL when it is valid.

    ``doc`` is the parsed payload, ``env`` the envelope struct taken from it,
    ``sensor_id`` and ``ts_raw`` the ``json_string`` texts of two members, and
    ``kelvin_value`` the ``kelvin`` of the third (NULL when it is absent, not a
    string or not a Java float literal). Registry membership is not tested here.
    """
    value_is_string = is_json_string(env[VALUE_FIELD])
    return (
        F.when(payload.isNull() | (payload == F.lit("")) | doc.isNull(), F.lit(INVALID_JSON))
        .when(env.isNull(), F.lit(MISSING_ENVELOPE))
        .when(sensor_id.isNull() | ts_raw.isNull() | ~value_is_string, F.lit(BAD_FIELD))
        .when(kelvin_value.isNull(), F.lit(BAD_NUMBER))
    )


def kelvin(value_text: Column) -> Column:
    """Read a Kelvin text as the nearest 32-bit float; NULL unless it is a Java float literal."""
    return F.when(is_java_float(value_text), value_text.try_cast("float"))


def kelvin_to_celsius(kelvin_value: Column) -> Column:
    """Celsius in 32-bit arithmetic; no rounding and no range check."""
    return kelvin_value - F.lit(KELVIN_OFFSET).cast("float")


def java_float_text(value: Column) -> Column:
    """A 32-bit float printed in Java notation, such as -12.149994, 20.0 or 9.1552734E-5."""
    return value.cast("string")


def result_line(sensor_name: Column, ts_raw: Column, celsius: Column) -> Column:
    """``name ; timestamp ; celsius``, with a NULL name printed as ``null``."""
    return F.concat(
        java_null_text(sensor_name),
        F.lit(FIELD_SEPARATOR),
        java_null_text(ts_raw),
        F.lit(FIELD_SEPARATOR),
        java_null_text(java_float_text(celsius)),
    )


def envelope_json(sensor_id: Column, ts_raw: Column, value_raw: Column) -> Column:
    """Encode three texts as a message ``{"mesure":{"id":..,"timestamp":..,"value":..}}``."""
    inner = F.struct(
        sensor_id.alias(ID_FIELD), ts_raw.alias(TIMESTAMP_FIELD), value_raw.alias(VALUE_FIELD)
    )
    return F.to_json(F.struct(inner.alias(ENVELOPE_KEY)))
