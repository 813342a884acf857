"""Heuristics for choosing between equivalent plans: hot key detection, size estimates and partition counts."""

from __future__ import annotations

import math
import re
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting: the maximum number of rows per key that a single task should process.
HOT_KEY_ROWS_CONF = "spark.tillhouse.heavyGroupRows"
_DEFAULT_HOT_KEY_ROWS = "5000"
_SINGLE_TASK_MAX_BYTES = 16 << 20

# A hot key must hold more than 1 / MAX_HOT_KEYS of the rows, which keeps the number of hot keys below this limit.
MAX_HOT_KEYS = 4096
_NUM_HASH_BUCKETS = 4 * MAX_HOT_KEYS

_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_BYTES_PER_BROADCAST_KEY = 32

# Session setting: stored input size per shuffle partition. The default is about half a million sales lines.
INPUT_PER_PARTITION_CONF = "spark.tillhouse.inputPerPartition"
_DEFAULT_INPUT_PER_PARTITION = "4m"
# Above this count, partition tracking overhead dominates. A session can still be configured with more.
_MAX_PARTITIONS = 20_000

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Guards updates to the setting, because concurrent jobs open tables of different sizes.
_PARTITIONS_LOCK = threading.Lock()


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` that have too many rows for a single task.

    The first scan counts rows per hash bucket, which each task reduces to a bounded number of
    counters. A second scan counts individual keys only in buckets over the threshold, if any.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, _DEFAULT_HOT_KEY_ROWS)
    )
    keys = rows.select(key).dropna()
    bucket = F.pmod(F.xxhash64(key), F.lit(_NUM_HASH_BUCKETS))
    bucket_counts = dict(
        keys.groupBy(bucket).count().where(F.col("count") > threshold).collect()
    )
    threshold = max(threshold, sum(bucket_counts.values()) // MAX_HOT_KEYS)
    hot_buckets = [
        bucket_id
        for bucket_id, row_count in bucket_counts.items()
        if row_count > threshold
    ]
    if not hot_buckets:
        return []
    key_counts = keys.where(bucket.isin(hot_buckets)).groupBy(key).count()
    return sorted(
        row[key] for row in key_counts.where(F.col("count") > threshold).collect()
    )


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` is too small to have hot keys. Always false if the session sets `HOT_KEY_ROWS_CONF`."""
    return (
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, None) is None
        and _estimated_bytes(rows) <= _SINGLE_TASK_MAX_BYTES
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark will broadcast ``rows`` automatically."""
    return _estimated_bytes(rows) <= _get_conf_bytes(
        rows.sparkSession, _BROADCAST_THRESHOLD_CONF
    )


def can_broadcast_keys(spark: SparkSession, key_count: int) -> bool:
    """Return whether ``key_count`` keys fit within the broadcast threshold. Spark would estimate from the full rows."""
    return key_count * _BYTES_PER_BROADCAST_KEY <= _get_conf_bytes(
        spark, _BROADCAST_THRESHOLD_CONF
    )


def is_broadcast_disabled(spark: SparkSession) -> bool:
    return _get_conf_bytes(spark, _BROADCAST_THRESHOLD_CONF) < 0


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate the partition count that keeps the input size per task constant as ``dfs`` grow."""
    bytes_per_partition = _get_conf_bytes(
        dfs[0].sparkSession, INPUT_PER_PARTITION_CONF, _DEFAULT_INPUT_PER_PARTITION
    )
    return min(
        math.ceil(sum(map(_source_bytes, dfs)) / bytes_per_partition), _MAX_PARTITIONS
    )


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions before AQE coalesces the small ones."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get(_INITIAL_PARTITIONS_CONF, "1")),
    )


def scale_initial_partitions(df: DataFrame) -> DataFrame:
    """Raise the session's initial partition count to `estimate_partition_count` if needed, and return ``df``.

    An aggregation's parallelism can only be set on the session: repartitioning its input would shuffle
    a hot key's rows to one task before partial aggregation. AQE still coalesces small shuffles.
    """
    spark = df.sparkSession
    required_partitions = estimate_partition_count(df)
    with _PARTITIONS_LOCK:
        if required_partitions > get_initial_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS_CONF, required_partitions)
    return df


def _source_bytes(rows: DataFrame) -> int:
    """Return the total size of the sources of ``rows``, ignoring those of unknown size, such as databases."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    unknown_size = _get_conf_bytes(rows.sparkSession, "spark.sql.defaultSizeInBytes")
    return sum(size for size in sizes if size < unknown_size)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_conf_bytes(spark: SparkSession, conf_key: str, *default: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key, *default).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
