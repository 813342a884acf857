"""Assign global row numbers to wide rows with one shuffle and no single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import array_literal, literal_dataframe, content_hash
from tillhouse.llm.joins import get_shuffle_partitions
from tillhouse.operators.sizing import find_hot_keys
from tillhouse.operators.staging import stage
from tillhouse.session import apply_session_defaults

# Slices (key ranges) are hash-partitioned, so each shuffle partition needs several to keep the load balanced.
_SLICES_PER_PARTITION = 16
_INT64_RANGE = range(-(1 << 63), 1 << 63)


def compute_slice_bounds(df: DataFrame, key: str) -> list[int]:
    """Return boundaries that split the integer column ``key`` into slices with roughly equal row counts."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
    quantiles = array_literal([i / num_slices for i in range(1, num_slices)], "double")
    return sorted(
        set(
            df.agg(F.percentile_approx(key, quantiles, 4 * num_slices)).first()[0] or []
        )
    )


def slice_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = array_literal(bounds, "long")
    steps = array_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: (
            F.when(
                F.try_element_at(bounds_array, index + step) <= key, index + step
            ).otherwise(index)
        ),
    )


def assign_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` structs, each with its zero-based ``number``, and the total row count.

    ``df`` must be materialised. Rows are ordered by the integer column ``key``, nulls first, with ties broken by row
    hash. Slice sizes are computed from the key column alone, and each slice is then numbered from its own offset.
    """
    spark = df.sparkSession
    apply_session_defaults(spark)
    keyed = df.select(
        F.coalesce(F.col(key).cast("long"), F.lit(_INT64_RANGE.start)).alias("key"),
        content_hash(df).alias("content"),
        F.struct("*").alias("row"),
    )
    hot_keys = find_hot_keys(keyed, "key")
    is_hot_key = F.col("key").isin(hot_keys)
    parts = keyed.where(~is_hot_key).withColumn("part", F.lit(0))
    bounds = {
        *compute_slice_bounds(parts, "key"),
        *hot_keys,
        *(k + 1 for k in hot_keys if k + 1 in _INT64_RANGE),
    }
    if hot_keys:
        # Each hot key gets its own slice, split into parts. Identical rows have no deterministic tiebreaker, so
        # materialise the assignment to keep it stable.
        hot_rows = keyed.where(is_hot_key).withColumn(
            "part", F.monotonically_increasing_id()
        )
        repartitioned = hot_rows.repartitionByRange(
            "key", "content", "part"
        ).withColumn("part", F.spark_partition_id())
        parts = parts.unionByName(stage(repartitioned))
    sliced = parts.withColumn("slice", slice_index(F.col("key"), sorted(bounds)))

    # Safe to collect: only a few rows per shuffle partition, regardless of table size.
    part_sizes = sorted(sliced.groupBy("slice", "part").count().collect())
    *offsets, total_rows = accumulate((row["count"] for row in part_sizes), initial=0)
    offset_rows = [
        row.asDict() | {"start": offset}
        for row, offset in zip(part_sizes, offsets, strict=True)
    ]
    part_window = Window.partitionBy("slice", "part").orderBy("key", "content")
    ranked = sliced.withColumn("rank", F.row_number().over(part_window)).join(
        F.broadcast(
            literal_dataframe(spark, offset_rows, "slice int, part int, start long")
        ),
        ["slice", "part"],
    )
    return (
        ranked.select("row", (F.col("start") + F.col("rank") - 1).alias("number")),
        total_rows,
    )
