"""Give every record exactly one outcome, with its result line when it is emitted.

This is the whole per-record logic of the job, as one declarative plan: parse and
validate (one JSON parse per record), look the sensor up (a broadcast hash join
for a registry of measured size), convert to Celsius in 32-bit arithmetic and
format the line. There is no shuffle unless the registry is too large to
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import measure as M
from sensorflow.operators.custom import Change, Keep, run_stages
from sensorflow.operators.enrich import enrich_sensors
from sensorflow.operators.lookup import JoinPlan
from sensorflow.operators.outcome import with_outcome
from sensorflow.operators.parse import parse_and_validate

# Result columns after the record identity columns.
RESULT_COLUMNS = ["sensor_id", "ts_raw", "celsius", "sensor_name", "enabled", "line"]
# Quarantine columns after the record identity columns.
QUARANTINE_COLUMNS = ["payload", "reject_reason"]


def classify(
    records: DataFrame,
    registry: DataFrame,
    plan: JoinPlan,
    id_cols: list[str],
    payload_col: str = "payload",
    stages: Sequence[Change | Keep] = (),
) -> DataFrame:
    """Add the id and timestamp texts, Celsius, registry data, ``line``, ``reject_reason`` and ``outcome``.

    ``records`` holds the identity columns and the payload text; other columns are
    dropped. Validation runs for every record, before the enabled flag is looked at.
    ``stages`` run between the enabled filter and the conversion.
    """
    base = records.select(*id_cols, F.col(payload_col).alias("payload"))
    parsed = parse_and_validate(base, with_kelvin=True)
    valid = F.col("reject_reason").isNull()
    # Invalid records take no part in the lookup: their key is set to NULL.
    keyed = parsed.withColumn("sensor_id", F.when(valid, F.col("sensor_id")))
    enriched = enrich_sensors(keyed, registry, plan, salt_by=list(id_cols))
    typed = run_stages(with_outcome(enriched), stages)
    emitted = F.col("outcome") == F.lit(M.EMIT)
    celsius = M.kelvin_to_celsius(F.col("kelvin"))
    return typed.select(
        *id_cols,
        F.when(F.col("reject_reason").isNotNull(), F.col("payload")).alias("payload"),
        "sensor_id",
        "ts_raw",
        F.when(F.col("outcome").isin(M.EMIT, M.DISABLED), celsius).alias("celsius"),
        "sensor_name",
        "enabled",
        "reject_reason",
        "outcome",
    ).withColumn(
        "line",
        F.when(emitted, M.result_line(F.col("sensor_name"), F.col("ts_raw"), F.col("celsius"))),
    )


def results(classified: DataFrame, id_cols: list[str]) -> DataFrame:
    """The emitted records with the result columns."""
    return classified.where(F.col("outcome") == F.lit(M.EMIT)).select(*id_cols, *RESULT_COLUMNS)


def quarantine(classified: DataFrame, id_cols: list[str]) -> DataFrame:
    """The rejected records with their payload and first reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(*id_cols, *QUARANTINE_COLUMNS)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Records per outcome; a tiny aggregate, combined map-side before its shuffle."""
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))
