"""How Spark lists the files of a stream's folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark's setting for the most tasks that list files; 10,000 by default.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LEAST_TASKS = 32


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list files in a few tasks for each core.

    By default Spark starts a task for each file of a micro-batch, and each task's report to
    the driver is larger than what it found. The session keeps the setting, as a stream
    looks it up for every batch. A value that the user has set stays.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(max(LEAST_TASKS, 2 * spark.sparkContext.defaultParallelism)))
