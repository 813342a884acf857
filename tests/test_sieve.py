from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, settings
from tillhouse.ingest.queries import load_trusted_layer
from tillhouse.ingest.sql import LOAD_SUMMARY
from tillhouse.operators.relational import filter_by_keys
from tillhouse.operators.sieve import BloomFilter
from tillhouse.sources.literal import create_literal_df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    is_member = F.col("id") % 10 == 0
    bloom = BloomFilter(df.where(is_member), 20_000)
    passed, rejected = (
        dict(filter_fn(df).groupBy(is_member).count().collect())
        for filter_fn in (bloom.passed, bloom.stopped)
    )
    assert passed[True] == 20_000 and passed[False] < 1_800
    assert rejected == {False: 180_000 - passed[False]}


@pytest.mark.parametrize("count", [0, 10_000, 20_000])
def test_bloom_filter_loses_no_rows_from_empty_to_saturated(spark, count):
    df = spark.range(30_000)
    bloom = BloomFilter(spark.range(count), count, max_pages=1)
    passed, rejected = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom.passed, bloom.stopped)
    )
    assert sorted(passed + rejected) == list(range(30_000))
    assert set(passed) >= set(range(count)) and bool(passed) == bool(count)


def test_bloom_filter_handles_nulls_duplicates_wider_types_and_name_collisions(spark):
    keys_df = create_literal_df(
        spark,
        [(1, "a"), (1, "a"), (None, "b"), (-2, None)],
        "number int, letter string",
    )
    members = [(1, "a", 0, 0), (1, "a", 0, 0), (None, "b", 0, 0), (-2, None, 0, 0)]
    non_members = [(1, "b", 0, 0), (2**40, "a", 0, 0), (None, None, 0, 0)]
    df = create_literal_df(
        spark,
        members + non_members,
        "number long, letter string, page int, _sieve_page int",
    )
    bloom = BloomFilter(keys_df, 4)
    assert Counter(map(tuple, bloom.passed(df).collect())) == Counter(members)
    assert Counter(map(tuple, bloom.stopped(df).collect())) == Counter(non_members)


@pytest.mark.parametrize("threshold, is_sifted", [("1", True), ("-1", False)])
def test_large_key_set_uses_bloom_filter_unless_broadcast_is_disabled(
    spark, threshold, is_sifted
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        matched_df = filter_by_keys(spark.range(1000), spark.range(0, 1000, 7))
        assert (
            "Broadcast" in matched_df._jdf.queryExecution().executedPlan().toString()
        ) == is_sifted
        assert sorted(row.id for row in matched_df.collect()) == list(range(0, 1000, 7))


def test_load_with_bloom_filter_matches_reference_sql(spark, awkward_folder):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        summary = load_trusted_layer(spark, awkward_folder).toArrow()
    assert_same_rows(summary, run_sql(awkward_folder, LOAD_SUMMARY), [])
