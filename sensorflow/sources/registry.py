"""The sensor registry: one row per sensor, with its display name and enabled flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

REGISTRY_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("sensor_name", StringType()),
        StructField("enabled", BooleanType()),
    ]
)


# The registry check returns the table unchanged when it passes; stated as SQL over the table.
CHECKED_REGISTRY_SQL = "SELECT sensor_id, sensor_name, enabled FROM sensor_registry"


class RegistryError(ValueError):
    """The registry cannot serve as a lookup table: an id repeats or a required field is missing."""


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry table as stored."""
    return spark.read.parquet(path).select(*(F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA))


def registry_from_rows(spark: SparkSession, rows: list[tuple[str, str | None, bool]]) -> DataFrame:
    """A registry given inline, as (sensor_id, sensor_name, enabled) tuples."""
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def check_registry(registry: DataFrame) -> DataFrame:
    """Return the registry unchanged, or raise RegistryError.

    Ids are compared byte for byte: a repeated id would multiply readings in the
    lookup join, a NULL id matches nothing, and a NULL flag would make a known
    sensor look unknown. The check is one distributed aggregate.
    """
    stats = registry.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sensor_id").isNull()).alias("null_ids"),
        F.count_if(F.col("enabled").isNull()).alias("null_flags"),
        F.count_distinct("sensor_id").alias("ids"),
    ).first()
    repeats = stats["rows"] - stats["null_ids"] - stats["ids"]
    problems = []
    if stats["null_ids"]:
        problems.append(f"{stats['null_ids']} rows have a NULL sensor_id")
    if repeats:
        examples = [
            r["sensor_id"]
            for r in registry.groupBy("sensor_id").count().where("count > 1 AND sensor_id IS NOT NULL").limit(5).collect()
        ]
        problems.append(f"{repeats} repeated sensor_id rows, e.g. {examples!r}")
    if stats["null_flags"]:
        problems.append(f"{stats['null_flags']} rows have a NULL enabled flag")
    if problems:
        raise RegistryError("sensor registry refused: " + "; ".join(problems))
    return registry
