"""Join, union, deduplication and aggregation helpers that complement the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_of
from tillhouse.operators.sieve import sifted
from tillhouse.operators.sizing import get_initial_partitions, can_broadcast_keys

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_groups(
    rows: DataFrame, aggregates: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to per-group ``aggregates`` using null-safe equality, consistent with ``groupBy``.

    Null-safe keys also enable skew join optimization: Spark splits a skewed join only if both sides
    come directly from a shuffle, and with plain keys it would reuse the aggregate's partitioning instead.
    """
    key_aliases = {key: f"_group_{key}" for key in on}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(
        aggregates.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def build_salt_columns(
    rows: DataFrame, key: str, hot_keys: Sequence, row_id: str
) -> tuple[Column, Column]:
    """Build a join salt that spreads the ``rows`` whose ``key`` is in ``hot_keys`` across all shuffle partitions.

    Returns the salt expression for ``rows`` and a generator that replicates the other side once per salt value.
    """
    hot_key_salts = get_initial_partitions(rows.sparkSession) * _SALTS_PER_PARTITION
    num_salts = F.when(F.col(key).isin(list(hot_keys)), hot_key_salts).otherwise(1)
    return F.pmod(F.hash(row_id), num_salts), F.explode(
        F.sequence(F.lit(0), num_salts - 1)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, a staged single-column DataFrame.

    The key range is pushed down to the scan. Small key sets are broadcast to avoid a shuffle;
    for larger ones, a `BloomFilter` drops nearly all non-matching rows before the shuffle.
    """
    (key,) = keys.columns
    min_key, max_key, key_count = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    in_range = df.where(F.col(key).between(min_key, max_key))
    if can_broadcast_keys(keys.sparkSession, key_count):
        return in_range.join(F.broadcast(keys), key, "left_semi")
    return sifted(in_range, keys, key_count).join(keys.distinct(), key, "left_semi")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Partial aggregation reduces a hot key to one row per task."""
    value_cols = [column for column in rows.columns if column not in key]
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*rows.columns)


def sum_by(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum all other columns, preserving their data types."""
    measures = [field for field in rows.schema if field.name not in key]
    return rows.groupBy(*key).agg(
        *(F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures)
    )
