"""Ranking by an integer measure in descending order, nulls first. Ties share a rank (1, 1, 3)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.relational import join_groups


def rank_distinct_values(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    rank_col: str,
    total: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct value of ``measure``, with that value's rank in the group.

    A rank is the number of preceding rows plus one, so row counts per value are sufficient.
    Whole numbers that sum to U have at most about sqrt(2U) distinct values, which keeps the window
    small for any group. ``total`` names an optional column for the group's sum of the measure.
    """
    value, tie_count = F.col(measure), F.col("count")
    rank_window = Window.partitionBy(*group_cols).orderBy(value.desc_nulls_first())
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = [
        (F.sum(tie_count).over(running_window) - tie_count + 1)
        .cast("int")
        .alias(rank_col)
    ]
    if total:
        group_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns.append(F.sum(value * tie_count).over(group_window).alias(total))
    return (
        df.groupBy(*group_cols, measure).count().select(*group_cols, measure, *columns)
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    rank_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add each row's rank without shuffling an entire group to a single task.

    ``df`` is evaluated twice. Stage it first, unless it aggregates only the measure, in which case
    Spark reuses the shuffle automatically.
    """
    return join_groups(
        df,
        rank_distinct_values(df, group_cols, measure, rank_col, total),
        [*group_cols, measure],
    )


def filter_top_ranked(
    df: DataFrame, group_cols: Sequence[str], measure: str, rank_col: str, max_rank: int
) -> DataFrame:
    """Return the rows ranked ``max_rank`` or better in each group, including ties.

    Up to the window group limit threshold, Spark applies the limit in each task before the shuffle,
    so only candidate rows are shuffled. Larger limits fall back to filtering the full ranking.
    """
    if max_rank > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_rank(df, group_cols, measure, rank_col)
    else:
        rank_window = Window.partitionBy(*group_cols).orderBy(
            F.desc_nulls_first(measure)
        )
        ranked = df.withColumn(rank_col, F.rank().over(rank_window))
    return ranked.where(F.col(rank_col) <= max_rank)
