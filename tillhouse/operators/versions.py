"""Slowly changing dimensions (SCD Type 2): versions from snapshots, stable surrogate keys and as-of joins.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the current version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import ceil_to_date, truncate_to_month
from tillhouse.operators.ordering import SkewAwareWindow, add_row_numbers
from tillhouse.operators.relational import build_salt_columns
from tillhouse.operators.sizing import find_hot_keys
from tillhouse.operators.staging import stage

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def build_scd2_versions(
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    heavy: list | None = None,
) -> DataFrame:
    """Build SCD2 versions from ``snapshots``, which must have at most one row per ``key`` and ``valid_from``.

    A version starts at a key's first snapshot and whenever one of ``tracked_cols`` changes, using
    null-safe comparison. Untracked columns come from the version's first snapshot.
    ``heavy`` lists the known hot keys; see `SkewAwareWindow.of`.
    """
    state = F.struct(key, *tracked_cols)
    return (
        SkewAwareWindow.of(snapshots, key, ["valid_from"], heavy)
        .with_previous("_before", state)
        .where(~state.eqNullSafe(F.col("_before")))
        .with_next("valid_to", "valid_from")
        .rows.drop("_before")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def preserve_surrogate_keys(
    versions: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Reuse the ``id`` from ``existing`` for matching ``versions``. Unmatched versions keep their own."""
    existing_ids = existing.select(key, "valid_from", F.col("id").alias("_known_id"))
    joined = versions.join(existing_ids, [key, "valid_from"], "left")
    return joined.withColumn("id", F.coalesce("_known_id", "id")).select(
        *versions.columns
    )


def merge_scd2(
    existing: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge ``snapshots`` into the ``existing`` SCD2 dimension, or build it if there is none.

    A snapshot replaces the version with the same key and ``valid_from``, so the merge is idempotent.
    Retained versions keep their ``id``; new ones get ids above the current maximum.
    ``snapshots`` is read several times, so stage it first.
    """
    history = snapshots.select(F.lit(None).cast("bigint").alias("id"), "*")
    max_id = 0
    if existing is not None:
        retained = existing.select(*history.columns).join(
            snapshots, [key, "valid_from"], "left_anti"
        )
        history = preserve_surrogate_keys(history, existing, key).unionByName(retained)
        max_id = existing.agg(F.max("id")).first()[0] or 0
    keys = (
        snapshots.select(key)
        if existing is None
        else snapshots.select(key).union(existing.select(key))
    )
    versions = stage(
        build_scd2_versions(history, key, tracked_cols, find_hot_keys(keys, key))
    )
    new_versions = add_row_numbers(
        versions.where(F.col("id").isNull()),
        [key, "valid_from"],
        "id",
        start=max_id + 1,
    )
    return (
        versions.where(F.col("id").isNotNull())
        .unionByName(new_versions)
        .select(*history.columns, *VALIDITY_COLUMNS[1:])
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    months: Sequence[date] | None = None,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Left-join each fact to the version of its ``key`` that was valid at the start of the day in ``date_col``.

    Each fact is compared with every version of its key that spans a midnight. For frequently changing
    keys, pass the ``months`` covered by the facts: versions are then exploded by month, so a fact is
    compared with at most one version per day of its month. If ``versions`` may be too large to
    broadcast, pass the hot keys as ``heavy``: facts with a hot or null key are then salted by ``id``.
    """
    start_date = F.col("_first_day")
    end_date = F.col("_end_day")
    if heavy is not None:
        fact_salt, version_salts = build_salt_columns(facts, key, heavy, "id")
        facts = facts.withColumn(
            "_own_salt", F.when(F.col(key).isNull(), F.hash("id")).otherwise(fact_salt)
        )
        versions = versions.withColumn("_salt", version_salts)
    intervals = versions.withColumns(
        {
            "_first_day": ceil_to_date(F.col("valid_from")),
            "_end_day": ceil_to_date(F.col("valid_to")),
        }
    )
    intervals = (
        intervals.where(end_date.isNull() | (start_date < end_date))
        .withColumnRenamed(key, "_key")
        .drop(*VALIDITY_COLUMNS)
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (start_date <= F.col(date_col))
        & (end_date.isNull() | (F.col(date_col) < end_date))
    )
    if months is not None:
        fact_months = F.lit(list(months)).cast("array<date>")
        valid_months = F.filter(
            fact_months,
            lambda month: (month >= truncate_to_month(start_date))
            & (end_date.isNull() | (month < end_date)),
        )
        intervals = intervals.withColumn("_month", F.explode(valid_months))
        join_condition &= truncate_to_month(date_col) == F.col("_month")
    if heavy is not None:
        join_condition &= F.col("_own_salt") == F.col("_salt")
    return facts.join(intervals, join_condition, "left").drop(
        "_key", "_first_day", "_end_day", "_month", "_own_salt", "_salt"
    )
