"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. It returns complete rows and
preserves every input column, regardless of its name. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_SHARD_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, mixing, near_duplicates, quality, sharding
from tillhouse.llm.corpus import MIX, SHARDS, read_table, training_labels
from tillhouse.operators.staging import staging_scope
from tillhouse.session import build_session, scratch_root
from tillhouse.sources.files import TemporaryFolder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and use it to filter ``docs``.

    If there are no labels, all rows are kept. Null text is treated as empty, and duplicates get the same prediction.
    """
    model = quality.train(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster (three-word shingles, linked at Hamming distance <= 2).

    Null and empty texts form a single cluster. Exact duplicate rows are also deduplicated.
    """
    return near_duplicates.deduplicate(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item at any position. Null and empty texts never match."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Upsampled rows keep their original id.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return mixing.resample(docs, MIX)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates and null ids, a unique (``shard``, ``slot``), replacing existing values."""
    return sharding.assign_shards(docs, SHARDS)


PIPELINE_STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialized in the shared scratch directory, so losing an executor only reruns its tasks.
    The output is deleted once the next one is written, so at most two copies of the corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage_fn in PIPELINE_STAGES:
        output_dir = TemporaryFolder(spark, scratch_root(spark))
        with staging_scope():
            output_df = stage_fn(spark, docs, sf_dir)
            output_df.write.mode("append").parquet(output_dir.path)
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(output_df.schema).parquet(output_dir.path)
        previous_dir = output_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shuffled training shards."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("shards", help="new folder to write the shards to")
    args = parser.parse_args()
    sharding.write_shards(
        run(SparkSession.getActiveSession() or build_session(), args.corpus),
        args.shards,
    )


if __name__ == "__main__":
    main()
