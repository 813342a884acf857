"""Readers for a corpus stored as a directory of Parquet tables, and settings for the built-in queries and stages.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.mixing import Mix
from tillhouse.session import apply_session_defaults

MIX = Mix(weights=(3, 1, 2), budget=1.5, max_copies=2)
SHARDS = 16

_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    apply_session_defaults(spark)
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out from training for evaluation. Null ids are always held out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % _FOLDS == 0


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").where(~is_held_out())
