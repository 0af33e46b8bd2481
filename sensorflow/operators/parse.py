"""Parse message envelopes and label the records that must be refused.

The JSON parse is the costliest expression of the job, so it is computed once per
record. A filter on a parsed column (say ``reject_reason IS NULL``) would
otherwise be pushed below the projection by the optimizer, with the parse copied
into the filter once per reference. The derived columns are therefore emitted
through ``inline(array(struct(...)))``: predicates on generator output are not
pushed below the generator, so every later filter reads the computed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import measure as M

_DOC = "__doc"
_ENV = "__env"
_ID = "__id"
_TS = "__ts"
_VALUE = "__value"
_KELVIN = "__kelvin"


def _staged(records: DataFrame, payload_col: str) -> DataFrame:
    """Hidden columns, each computed once: parsed document, envelope, member texts, Kelvin."""
    parsed = records.withColumn(_DOC, M.parse_json(F.col(payload_col)))
    with_env = parsed.withColumn(_ENV, M.envelope(F.col(_DOC)))
    env = F.col(_ENV)
    texts = with_env.withColumns(
        {
            _ID: M.json_string(env[M.ID_FIELD]),
            _TS: M.json_string(env[M.TIMESTAMP_FIELD]),
            _VALUE: M.json_string(env[M.VALUE_FIELD]),
        }
    )
    return texts.withColumn(_KELVIN, M.kelvin(F.col(_VALUE)))


def _fields() -> list[Column]:
    return [F.col(_ID).alias("sensor_id"), F.col(_TS).alias("ts_raw"), F.col(_VALUE).alias("value_raw")]


def _reason(payload_col: str) -> Column:
    reason = M.structural_reason(
        F.col(payload_col), F.col(_DOC), F.col(_ENV), F.col(_ID), F.col(_TS), F.col(_KELVIN)
    )
    return reason.alias("reject_reason")


def computed_once(df: DataFrame, keep: list[str], derived: list[Column]) -> DataFrame:
    """``keep`` columns plus ``derived`` ones, each derived expression evaluated once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*derived))))


def parse_measurements(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``sensor_id``, ``ts_raw`` and ``value_raw``, the string members of ``mesure``.

    Each is NULL when the payload is not strict JSON, has no ``mesure`` object, or
    the member is absent or not a JSON string. Other members are ignored.
    """
    return computed_once(_staged(records, payload_col), records.columns, _fields())


def sampled_ids(records: DataFrame, payload_col: str = "payload", share: float = 0.01) -> DataFrame:
    """``sensor_id`` of about one record in a hundred.

    Shows which sensors are heavy before a shuffled join. It only decides how records are
    spread, never which ones are processed.
    """
    return parse_measurements(records.select(payload_col).sample(share, seed=1), payload_col).select("sensor_id")


def validate_measurements(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``reject_reason``: the first structural or numeric reason, or NULL."""
    return computed_once(_staged(records, payload_col), records.columns, [_reason(payload_col)])


def parse_and_validate(records: DataFrame, payload_col: str = "payload", with_kelvin: bool = False) -> DataFrame:
    """Both of the above from a single parse: the three texts and ``reject_reason``.

    With ``with_kelvin`` the value read as a 32-bit float is kept too, as ``kelvin``,
    so the conversion does not read the text a second time.
    """
    derived = [*_fields(), _reason(payload_col)]
    if with_kelvin:
        derived.append(F.col(_KELVIN).alias("kelvin"))
    return computed_once(_staged(records, payload_col), records.columns, derived)
