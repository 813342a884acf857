"""Predefined queries over a corpus directory. Each applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    languages,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    quality,
    sharding,
)
from tillhouse.llm.corpus import MIX, SHARDS, is_held_out, read_table, training_labels
from tillhouse.llm.expressions import clean_text, word_count
from tillhouse.llm.simhash import as_hex
from tillhouse.operators.staging import stage


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences detected in each document and the best match by text overlap."""
    scanned = licenses.with_licenses(read_table(spark, corpus_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "licenses")


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using prototypes learned from the training split."""
    docs = read_table(spark, corpus_dir, "documents")
    predictions = languages.with_language(
        docs, languages.train(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return decontamination.detect_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality using a classifier fitted on the training split's labels."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = quality.with_quality(
        docs, quality.train(docs, training_labels(spark, corpus_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's three-word shingle SimHash and its component's minimum id (Hamming distance <= 2)."""
    groups = near_duplicates.duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, corpus_dir, "pages")
    extracted = main_text.with_main_text(pages, main_text.train(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    docs = read_table(spark, corpus_dir, "documents")
    sizes = stage(
        docs.select("doc_id", "source", word_count(clean_text()).alias("size"))
    )
    mixed = mixing.with_copies(sizes, MIX, F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot, text checksum and size in bytes, including one separator byte.

    The balancing strategy (``law``) is ``rows``: shard row counts differ by at most one. Adding a shard would
    reassign all rows, so ``grown_shard`` is null.
    """
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digests = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(digests, SHARDS).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
