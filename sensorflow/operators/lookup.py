"""Many-to-one lookup join of records against a dimension table with unique keys.

A small dimension is broadcast, which keeps the record side free of any shuffle.
Broadcasting is decided on a measured size: one aggregate over the dimension sums
the bytes of its columns. A dimension above the limit is joined by a shuffle on
the key instead. Record keys are skewed (one sensor can send a third of all
readings, and every invalid record has a NULL key), so in that case the heavy keys
are split: each heavy key is spread over several salt buckets on the record side
and its single dimension row is copied into each bucket. NULL keys match nothing
and are spread the same way.

Heavy keys are counted on a cheap stand-in for the record keys, such as the
producer key column of a topic, which needs no parsing; the count is partially
aggregated before its shuffle. The choice of heavy keys only decides how rows
are spread, never which rows match, so an approximate stand-in keeps results
exact. Keys it misses are left to adaptive execution's skew-join splitting.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default limit for broadcasting a dimension: every executor holds a copy.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Per-row overhead added to the measured column bytes when sizing a broadcast.
ROW_OVERHEAD_BYTES = 32
# In a micro-batch, a key with fewer rows than this among the counted ones fills no task.
STREAM_HEAVY_ROWS = 200


@dataclass(frozen=True)
class JoinPlan:
    """How a lookup is executed; decided once per dimension and reused per batch."""

    broadcast: bool
    dim_bytes: int
    hot_buckets: dict | None = None
    prepared_dim: DataFrame | None = None


def measured_bytes(dim: DataFrame) -> int:
    """Bytes of a dimension's data: column byte lengths plus a per-row overhead."""
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in dim.columns]
    total = sum(sizes[1:], sizes[0]) + F.lit(ROW_OVERHEAD_BYTES)
    row = dim.agg(F.sum(total).alias("bytes")).first()
    return int(row["bytes"] or 0)


def plan_lookup(
    dim: DataFrame,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES,
    key_counts_from: DataFrame | None = None,
    key: str = "sensor_id",
    tasks: int | None = None,
) -> JoinPlan:
    """Measure the dimension and choose broadcast or shuffle.

    For a shuffle, ``key_counts_from`` (a DataFrame with a ``key`` column standing
    in for the record keys) gives the heavy keys to split over ``tasks`` tasks.
    """
    size = measured_bytes(dim)
    if size <= broadcast_limit_bytes:
        return JoinPlan(broadcast=True, dim_bytes=size)
    hot = None
    if key_counts_from is not None:
        tasks = tasks or int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot = heavy_keys(key_counts_from, key, tasks)
    return JoinPlan(broadcast=False, dim_bytes=size, hot_buckets=hot)


def heavy_keys(facts: DataFrame, key: str, tasks: int, least_rows: int = 1) -> dict[str, int]:
    """Keys holding more than one task's share of rows, with the buckets each needs.

    A task's share is total_rows / tasks, or ``least_rows`` if that is more. At most ``tasks`` keys can exceed it, so
    the result collected to the driver is bounded by the task count, not by the
    data.
    """
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = facts.count()
    share = max(least_rows, total // max(1, int(tasks)))
    heavy = counts.where(F.col("n") > F.lit(share)).collect()
    return {r[key]: int(math.ceil(r["n"] / share)) for r in heavy}


def _salted_dim(dim: DataFrame, key: str, hot: dict) -> tuple[DataFrame, Column]:
    """The dimension with each row copied once per bucket of its key, and the bucket-count column."""
    buckets = F.lit(1)
    if hot:
        per_key = F.create_map(*[x for k, n in hot.items() for x in (F.lit(k), F.lit(n))])
        buckets = F.coalesce(per_key[F.col(key)], F.lit(1))
    return dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), buckets - F.lit(1)))), buckets


def prepare_lookup(dim: DataFrame, key: str, plan: JoinPlan) -> JoinPlan:
    """For a shuffled lookup used many times (every micro-batch of a stream), salt the
    dimension and hash-partition it by the join keys once, and keep it.

    Each batch then reads the kept copy instead of re-reading and re-salting the
    registry. The kept copy is recomputed from its source if an executor is lost.
    """
    if plan.broadcast:
        return plan
    parts = int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted, _ = _salted_dim(dim, key, plan.hot_buckets or {})
    kept = salted.repartition(parts, key, "__salt").persist(StorageLevel.MEMORY_AND_DISK)
    return replace(plan, prepared_dim=kept)


class StreamLookup:
    """The lookup of a stream, whose heavy keys show only batch by batch.

    The dimension is kept salted for the keys that have been heavy. It is salted anew only
    when a batch brings a heavy key that is new or has grown to twice its buckets.
    """

    def __init__(self, dim: DataFrame, key: str, plan: JoinPlan) -> None:
        self.dim = dim
        self.key = key
        self.plan = prepare_lookup(dim, key, plan)

    def for_batch(self, keys: DataFrame) -> JoinPlan:
        """The plan for a batch, given its record keys or a sample of them; a broadcast needs none."""
        if self.plan.broadcast:
            return self.plan
        tasks = int(self.dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        known = self.plan.hot_buckets or {}
        hot = heavy_keys(keys, self.key, tasks, STREAM_HEAVY_ROWS)
        if any(buckets >= 2 * known.get(k, 1) for k, buckets in hot.items()):
            # Old keys go once there are many, so that their number stays bounded.
            old = known if len(known) < tasks else {}
            hot = {k: max(old.get(k, 1), hot.get(k, 1)) for k in {**old, **hot}}
            self.plan.prepared_dim.unpersist()
            self.plan = prepare_lookup(self.dim, self.key, replace(self.plan, hot_buckets=hot, prepared_dim=None))
        return self.plan


def _salt(seed_cols: list[str], buckets: Column) -> Column:
    """Deterministic bucket in [0, buckets) from record identity, stable across retries."""
    return F.pmod(F.xxhash64(*seed_cols), buckets.cast("long")).cast("int")


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    plan: JoinPlan,
    *,
    how: str = "left",
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key`` with the strategy of ``plan``.

    ``how`` is ``left`` (dimension columns NULL on a miss) or ``left_anti``.
    ``salt_by`` names record-identity columns used to spread heavy and NULL keys
    when the join shuffles; NULL keys go to as many buckets as there are shuffle partitions.
    """
    if plan.broadcast:
        return facts.join(F.broadcast(dim), on=key, how=how)
    hot = plan.hot_buckets or {}
    if not salt_by:
        return facts.join(dim, on=key, how=how)
    # Buckets per record: heavy keys and NULL keys are spread, every other key stays whole.
    dim_side, buckets = _salted_dim(dim, key, hot)
    if plan.prepared_dim is not None:
        dim_side = plan.prepared_dim.select(*dim.columns, "__salt")
    record_buckets = F.when(F.col(key).isNull(), F.lit(int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")))).otherwise(buckets)
    salted = facts.withColumn("__salt", _salt(salt_by, record_buckets))
    return salted.join(dim_side, on=[key, "__salt"], how=how).drop("__salt")
