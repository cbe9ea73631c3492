"""SparkSession setup and helpers for partition sizing and concurrent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of rows that one task can aggregate or sort in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(df: DataFrame) -> int:
    """Return a partition count that uses every core, with at most ``ROWS_PER_TASK`` rows per task.

    This triggers a count of ``df``. Adaptive query execution never increases the shuffle partition
    count, and coalesces by compressed size, which greatly understates the memory narrow rows need.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / ROWS_PER_TASK))


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a new session with the same configuration, then apply ``overrides``."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-level settings cannot be set per session and do not need copying.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in overrides.items():
        new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so that the cluster does not idle between them."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
