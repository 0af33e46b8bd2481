"""Attach registry data to measurements by exact sensor id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.operators.lookup import JoinPlan, lookup_join, plan_lookup


def enrich_sensors(
    measurements: DataFrame,
    registry: DataFrame,
    plan: JoinPlan | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Add ``sensor_name`` and ``enabled``; an unregistered id gets NULL for both.

    Ids match exactly (case, spaces and Unicode form count). The registry has
    unique ids, so no measurement is multiplied.
    """
    plan = plan or plan_lookup(registry, key_counts_from=measurements if salt_by else None)
    dim = registry.select("sensor_id", "sensor_name", "enabled")
    joined = lookup_join(measurements, dim, "sensor_id", plan, how="left", salt_by=salt_by)
    return joined.select(*measurements.columns, "sensor_name", "enabled")


def unknown_sensors(
    measurements: DataFrame,
    registry: DataFrame,
    plan: JoinPlan | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Keep the measurements whose id is not in the registry (disabled sensors are known)."""
    plan = plan or plan_lookup(registry, key_counts_from=measurements if salt_by else None)
    dim = registry.select("sensor_id")
    missing = lookup_join(measurements, dim, "sensor_id", plan, how="left_anti", salt_by=salt_by)
    return missing.select(*measurements.columns)
