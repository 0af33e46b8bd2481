"""One outcome per record, and the enabled filter with its two error modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import measure as M

QUARANTINE = "quarantine"
FAIL = "fail"


def outcome(reject_reason: Column, enabled: Column) -> Column:
    """The record's outcome: its reject reason, ``unknown_sensor``, ``emit`` or ``disabled``.

    A valid record whose id matched no registry row has a NULL flag: that is an
    unknown sensor, not a disabled one.
    """
    return (
        F.when(reject_reason.isNotNull(), reject_reason)
        .when(enabled.isNull(), F.lit(M.UNKNOWN_SENSOR))
        .when(enabled, F.lit(M.EMIT))
        .otherwise(F.lit(M.DISABLED))
    )


def with_outcome(df: DataFrame) -> DataFrame:
    """Add ``outcome`` and complete ``reject_reason`` with ``unknown_sensor``."""
    out = df.withColumn("outcome", outcome(F.col("reject_reason"), F.col("enabled")))
    reason = F.when(~F.col("outcome").isin(M.EMIT, M.DISABLED), F.col("outcome"))
    return out.withColumn("reject_reason", reason)


def fail_on_reject(df: DataFrame, describe: Column) -> DataFrame:
    """Stop the job at the first rejected record, naming its reason.

    The guard sits in a filter predicate, so the optimizer cannot prune it away.
    ``describe`` identifies the record in the error message.
    """
    ok = F.col("outcome").isin(M.EMIT, M.DISABLED, M.DROPPED)
    message = F.concat(F.lit("rejected record: "), F.col("outcome"), F.lit(" at "), describe)
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def filter_enabled(df: DataFrame, on_error: str = QUARANTINE) -> DataFrame:
    """Keep emitted records: valid, registered and enabled.

    With ``on_error="fail"`` any rejected or unknown record stops the job instead
    of being left out; disabled sensors are always dropped quietly.
    """
    if on_error == FAIL:
        df = fail_on_reject(df, F.to_json(F.struct(*[F.col(c) for c in ("sensor_id",) if c in df.columns])))
    elif on_error != QUARANTINE:
        raise ValueError(f"on_error must be {QUARANTINE!r} or {FAIL!r}")
    return df.where(F.col("outcome") == F.lit(M.EMIT))
