"""Exact quantiles for large groups, computed in two scans without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.staging import stage


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bands: int,
    bucket_width: int = 100,
) -> DataFrame:
    """Return a sorted ``cuts`` array per non-null group that splits its values into ``bands`` equal-frequency bands.

    Cut point k is the ceil(k * n / bands)-th smallest value. The first scan builds a histogram with
    buckets of ``bucket_width`` to locate each cut point, and the second counts values in those
    buckets only. Both benefit from partial aggregation, because a bucket has few distinct values
    when they are cents or integers.
    """
    bucketed = df.select(
        *group_cols, value_col, F.floor(F.col(value_col) / bucket_width).alias("range")
    )
    row_count = F.col("count")

    bucket_window = Window.partitionBy(*group_cols).orderBy("range")
    histogram = (
        bucketed.groupBy(*group_cols, "range")
        .count()
        .withColumns(
            {
                "below": F.sum(row_count).over(bucket_window) - row_count,
                "total": F.sum(row_count).over(Window.partitionBy(*group_cols)),
            }
        )
    )
    rank_in_bucket = F.call_function(
        "div", F.col("cut") * F.col("total") + (bands - 1), F.lit(bands)
    ) - F.col("below")
    candidates = histogram.withColumn(
        "cut", F.explode(F.lit(list(range(1, bands))))
    ).withColumn("place", rank_in_bucket)
    target_buckets = stage(
        candidates.where(F.col("place").between(1, row_count)).select(
            *group_cols, "range", "cut", "place"
        )
    )

    value_counts = (
        bucketed.join(target_buckets, [*group_cols, "range"])
        .groupBy(*group_cols, "cut", "place", value_col)
        .count()
    )
    running_count = F.sum(row_count).over(
        Window.partitionBy(*group_cols, "cut").orderBy(value_col)
    )
    cut_points = value_counts.withColumn(
        "is_cut", F.col("place").between(running_count - row_count + 1, running_count)
    ).where("is_cut")
    return cut_points.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(value_col)).alias("cuts")
    )
