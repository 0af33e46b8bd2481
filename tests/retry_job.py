"""Run the topic job, batch and stream, while the first attempt of some tasks fails.

Started as its own process by test_retries.py, because task retries need a
session whose master allows them (``local[N,F]``). Arguments: the tables folder
and a new output folder.
"""

from __future__ import annotations

import os
import sys

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def fail_first_attempt(value):
    """Pass the value through, but fail the first attempt of every task of partition 0.

    The failure is made up for the test; it stands for a lost executor.
    """
    ctx = TaskContext.get()
    if ctx is not None and ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
        raise RuntimeError("task attempt failed on purpose")
    return value


def failed_tasks(spark: SparkSession, stages: int = 2000) -> int:
    """Failed task attempts over the session's stages, as kept by the status tracker."""
    tracker = spark.sparkContext.statusTracker()
    infos = (tracker.getStageInfo(i) for i in range(stages))
    return sum(info.numFailedTasks for info in infos if info is not None)
