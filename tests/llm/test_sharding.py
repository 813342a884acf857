from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import get_executed_plan, is_jvm_only, xxh64
from tillhouse.llm.numbering import assign_row_numbers
from tillhouse.llm.queries import shard_assignment
from tillhouse.llm.sharding import (
    Permutation,
    assign_shards,
    row_number_at,
    write_shards,
)


def reference_permuted_index(index, size, seed):
    bits = max((size - 1).bit_length(), 2)
    high_modulus = 2 ** (bits // 2)
    low_modulus = 2 ** (bits - bits // 2)
    while True:
        for round_index in range(8):
            high, low = divmod(index, low_modulus)
            index = (
                low * high_modulus
                + (high ^ xxh64(seed, round_index, low)) % high_modulus
            )
        if index < size:
            return index


def assert_valid_sharding(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < num_shards for row in rows)


@pytest.mark.parametrize("size", [1, 2, 5, 256, 257, 3 * 10**12])
def test_permutation_matches_reference_feistel_network_and_is_invertible(spark, size):
    permutation = Permutation(size, seed=9)
    indices = range(max(size - 300, 0), size)
    permuted_df = spark.range(indices.start, size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(F.col("position"))
    ).collect()
    assert [tuple(row) for row in rows] == [
        (index, reference_permuted_index(index, size, 9), index) for index in indices
    ]
    assert len({row.position for row in rows}) == len(indices)


def test_sample_documents_are_shuffled_and_shard_and_slot_map_back_to_row_number(
    spark, samples
):
    sharded_df = shard_assignment(spark, samples("sf0.01"))
    row_count = sharded_df.count()
    rows = sharded_df.withColumn(
        "number", row_number_at(F.col("shard"), F.col("slot"), row_count, 16)
    ).collect()
    assert_valid_sharding(rows, 16)
    assert [row.number for row in sorted(rows)] == list(range(row_count))
    assert abs(sharded_df.corr("doc_id", "slot")) < 0.1
    assert (
        is_jvm_only(sharded_df)
        and get_executed_plan(sharded_df).count("Exchange hash") == 1
    )


def test_row_numbering_spreads_hot_key_across_partitions_and_is_deterministic(spark):
    is_hot_key = F.col("id") % 3 == 0
    docs_df = spark.range(30_000).select(
        F.when(is_hot_key, 777).otherwise(F.col("id")).alias("doc_id"),
        (F.col("id") % 30 == 0).cast("string").alias("text"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_rows = (
            assign_row_numbers(docs_df, "doc_id")[0]
            .select(F.spark_partition_id(), "number")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        max(Counter(partition_id for partition_id, _ in numbered_rows).values()) < 9000
    )
    first_run, second_run = (
        assign_shards(df, 7).collect() for df in (docs_df, docs_df.repartition(3))
    )
    assert_valid_sharding(first_run, 7)
    assert sorted(first_run) == sorted(second_run)


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    block_df = spark.read.parquet(str(tmp_path / "shards/shard=1/slot_block=2"))
    assert [row.slot for row in block_df.collect()] == [20, 21, 22, 23, 24]


def test_handles_edge_case_rows_and_empty_input(odd_documents, odd_rows, no_documents):
    sharded_df = assign_shards(
        odd_documents.withColumn("tags", F.create_map(F.lit("a"), F.lit(1))), 16
    )
    rows = sharded_df.collect()
    assert_valid_sharding(rows, 16)
    assert sharded_df.columns == [*odd_documents.columns, "tags", "slot"]
    assert Counter(row[:4] for row in rows) == Counter(odd_rows) and {
        row.row for row in rows
    } == {"own"}
    assert assign_shards(no_documents, 16).collect() == []
