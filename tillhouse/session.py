"""Session settings, the shared scratch folder and concurrent Spark jobs."""

from __future__ import annotations

import contextvars
import re
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the query plans rely on. `apply_session_defaults` also applies them to externally created sessions.
PLANNER_SETTINGS = {
    # Many jobs aggregate right after a join, reusing its partitioning. Spark splits the skewed
    # partitions of such a join only if it is allowed to add an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark 4.1 may skip the shuffle after a union of co-partitioned inputs, then misalign their
    # partitions when it reuses an upstream exchange. This splits groups and gives incorrect results.
    "spark.sql.unionOutputPartitioning": "false",
    # Spark coalesces shuffle partitions by compressed size, up to 64 MB. That is three million
    # order lines, which take about 25 times as much memory once they are sorted and grouped.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

SETTINGS = PLANNER_SETTINGS | {
    "spark.ui.enabled": "false",
    # A small shuffle that feeds a join should still be spread over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A daily run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_session_defaults(
    spark: SparkSession, settings: dict[str, str] = PLANNER_SETTINGS
) -> list[str]:
    """Apply any ``settings`` not already set on the session, and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def scratch_root(spark: SparkSession) -> str:
    """Return the library's scratch folder under ``spark.checkpoint.dir``, shared by all executors.

    If no checkpoint directory is set, local mode falls back to a temporary folder. On a cluster
    this raises an error, because a folder on one node is not accessible from the others.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tillhouse-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/tillhouse"


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small jobs use cores left idle by large ones.

    Results are returned in the order of ``items``. If a job fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job), i
            )
            for i in items
        ]
    return [future.result() for future in futures]
