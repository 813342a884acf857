"""Skew-resistant joins that avoid shuffling document text where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import clean_text, temp_column_name
from tillhouse.operators.sieve import BloomFilter
from tillhouse.operators.staging import stage

# Session config: the maximum row count for broadcasting a narrow table of ids and numbers. Does not affect results.
BROADCAST_ROWS_KEY = "spark.tillhouse.llm.broadcastRows"
_DEFAULT_BROADCAST_ROWS = "500000"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> list[Column]:
    """Return ``doc_id`` and a ``digest`` of the text, which identify a document even if ids are null or duplicated."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(clean_text()).alias("digest"),
    ]


def join_by_id(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or semi join ``df`` on ``doc_id`` to a narrow ``lookup_df`` that covers a subset of its rows.

    A small lookup table is broadcast. Otherwise ``df`` is pre-filtered with a `BloomFilter` of the lookup ids to
    reduce the shuffle.
    """
    row_count = lookup_df.count()
    if row_count <= _get_broadcast_threshold(lookup_df):
        return df.join(F.broadcast(lookup_df), "doc_id", how)
    return (
        BloomFilter(lookup_df.select("doc_id"), row_count)
        .passed(df)
        .join(lookup_df, "doc_id", how)
    )


def filter_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Keep ("left_semi") or drop ("left_anti") the rows of materialised ``docs`` whose `document_key` is in ``doc_keys``.

    Rows are returned unchanged. A small key set is broadcast. Otherwise only the documents that pass a `BloomFilter`
    of the keys are shuffled for the exact join.
    """
    key_column = temp_column_name()
    staged_keys = stage(doc_keys.select(F.struct("doc_id", "digest").alias(key_column)))
    key_count = staged_keys.count()
    join_condition = F.struct(*document_key()) == F.col(key_column)
    if key_count <= _get_broadcast_threshold(staged_keys):
        return docs.join(F.broadcast(staged_keys), join_condition, how)
    bloom_filter = BloomFilter(staged_keys.select(f"{key_column}.*"), key_count)
    joined = bloom_filter.passed(docs, document_key()).join(
        staged_keys, join_condition, how
    )
    return (
        joined.union(bloom_filter.stopped(docs, document_key()))
        if how == "left_anti"
        else joined
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a materialised ``df``, whose join keys may be heavily skewed, to a narrow ``lookup_df``.

    A small lookup table is broadcast. Otherwise ``df`` is salted by ``salt_by``, and each lookup row is replicated
    only for the salt values that occur with its key.
    """
    lookup_df = stage(lookup_df)
    if lookup_df.count() <= _get_broadcast_threshold(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salted = _with_salt(df, salt_by)
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def with_group_minimum(
    df: DataFrame, key: str, value_column: str, output_column: str, salt_by: Column
) -> DataFrame:
    """Add the minimum of ``value_column`` per ``key`` as ``output_column``, using a salted join to avoid skew."""
    salted = _with_salt(df, salt_by)
    group_minimums = salted.groupBy(key).agg(
        F.min(value_column).alias(output_column), F.collect_set("_salt").alias("_salt")
    )
    return salted.join(
        group_minimums.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def _with_salt(df: DataFrame, salt_by: Column) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_KEY, _DEFAULT_BROADCAST_ROWS))
