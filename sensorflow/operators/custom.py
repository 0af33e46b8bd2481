"""A user's own per-record stage, added to the job like the built-in ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorflow.functions import measure as M


@dataclass(frozen=True)
class Change:
    """A stage inside the job that replaces a column of each record; a pandas UDF is a Column too."""

    column: str
    build: Callable[[DataFrame], Column]


@dataclass(frozen=True)
class Keep:
    """A stage inside the job that keeps the records for which a Column is true."""

    predicate: Callable[[DataFrame], Column]


def calls_python(typed: DataFrame, stage: Change | Keep) -> bool:
    """Whether a stage's Column calls a Python function."""
    column = stage.predicate(typed) if isinstance(stage, Keep) else stage.build(typed)
    pattern = typed.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.PYTHON_UDF()
    return typed.select(column)._jdf.queryExecution().analyzed().containsPattern(pattern)


def run_stages(typed: DataFrame, stages: Sequence[Change | Keep]) -> DataFrame:
    """Run user stages, in order, on the records that the job is about to emit.

    A record has sensor_id, ts_raw, kelvin, sensor_name and enabled. What a stage drops gets
    the outcome ``dropped``; it is not written and not quarantined. Rejected records and
    those of disabled sensors pass unchanged.

    Spark calls Python functions before it evaluates the condition around them. If a stage has
    one, emitted records therefore take a branch of their own, which no other record enters;
    the records are then parsed once for each branch.
    """
    if any(calls_python(typed, stage) for stage in stages):
        emitted = F.col("outcome") == F.lit(M.EMIT)
        return _staged(typed.where(emitted), stages).union(typed.where(~emitted))
    return _staged(typed, stages)


def _staged(typed: DataFrame, stages: Sequence[Change | Keep]) -> DataFrame:
    for stage in stages:
        # Also false for what an earlier stage has dropped.
        emitted = F.col("outcome") == F.lit(M.EMIT)
        if isinstance(stage, Keep):
            kept = F.coalesce(stage.predicate(typed), F.lit(False))
            typed = typed.withColumn("outcome", F.when(emitted & ~kept, F.lit(M.DROPPED)).otherwise(F.col("outcome")))
        else:
            old = F.col(stage.column)
            new = stage.build(typed).cast(typed.schema[stage.column].dataType)
            typed = typed.withColumn(stage.column, F.when(emitted, new).otherwise(old))
    return typed


def map_stage(df: DataFrame, columns: dict[str, Callable[[DataFrame], Column]]) -> DataFrame:
    """Add or replace columns computed by Column expressions (stays JVM-side)."""
    for name, build in columns.items():
        df = df.withColumn(name, build(df))
    return df


def filter_stage(df: DataFrame, predicate: Callable[[DataFrame], Column]) -> DataFrame:
    """Keep the rows for which a Column predicate is true."""
    return df.where(predicate(df))


def pandas_stage(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply opaque Python code to Arrow batches with ``mapInPandas``.

    ``fn`` maps one pandas batch to another with ``schema``; it may add columns
    (a map) or drop rows (a predicate). Use it only where Column expressions
    cannot say what the stage does.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)
