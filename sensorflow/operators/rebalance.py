"""Spread records evenly over tasks without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame


# A rebalance keeps every topic row unchanged, each as often as in the input; stated as SQL.
REBALANCED_TOPIC_SQL = "SELECT key, value, topic, partition, \"offset\", timestamp, timestampType FROM sensor_topic"


def rebalance(records: DataFrame, n: int) -> DataFrame:
    """Round-robin the records over ``n`` partitions, ignoring key and content.

    This splits a hot topic partition like any other. Spark sorts each input
    partition before distributing it, so a retried task sends every row to the
    same place and no row is lost or repeated. Rows are not changed.
    """
    if int(n) < 1:
        raise ValueError("n must be a positive number of partitions")
    return records.repartition(int(n))


def spread_if_narrow(records: DataFrame, cores: int) -> DataFrame:
    """Rebalance over ``cores`` partitions only when the input gives at most half as many.

    A scan of well-split files already keeps most cores busy and is left alone,
    with no shuffle: moving every byte to gain a few idle cores costs more than it
    saves. A source that cannot be split (one large row group, a single Kafka
    partition) would run its per-record stages in a handful of tasks; it is
    spread round-robin first. Streaming inputs are left alone: their batches are
    spread inside ``foreachBatch``.
    """
    if records.isStreaming or int(cores) <= 1:
        return records
    if records.rdd.getNumPartitions() * 2 > int(cores):
        return records
    return rebalance(records, int(cores))
