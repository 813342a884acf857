"""Test the generic operators against pure Python reference implementations on skewed data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_SCALE_CONF, collect_as_lines, settings
from tillhouse.operators.hierarchy import ancestors
from tillhouse.operators.ordering import SkewAwareWindow, add_row_numbers
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.ranking import filter_top_ranked, with_rank
from tillhouse.operators.relational import latest_per_key
from tillhouse.operators.sizing import (
    HOT_KEY_ROWS_CONF,
    MAX_HOT_KEYS,
    find_hot_keys,
    can_broadcast_keys,
)
from tillhouse.operators.staging import stage, staging_scope
from tillhouse.operators.versions import build_scd2_versions, join_as_of, merge_scd2
from tillhouse.session import CHECKPOINT_DIR_CONF, run_concurrently, scratch_root
from tillhouse.sources.literal import create_literal_df

OBSERVATION_SCHEMA = "key int, value string, valid_from timestamp_ntz"


def random_rows():
    rng = random.Random(1)
    values = [None, 0, 0, 0, -101, 100, 10**9, *range(-3, 400, 41)]
    return [
        (step, rng.choice([0, 1, rng.randrange(60)]), rng.choice(values))
        for step in rng.sample(range(9000), 600)
    ]


ROWS = random_rows()


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append(row)
    return groups


@pytest.fixture
def rows(spark):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "11"}):
        yield create_literal_df(spark, ROWS, "step int, key int, value bigint")


def test_row_numbers_are_contiguous_across_partitions(rows):
    numbered_df = add_row_numbers(rows, ["step"], "number", start=2**40).select(
        "number", "step"
    )
    assert sorted(numbered_df.collect()) == list(
        enumerate(sorted(row[0] for row in ROWS), 2**40)
    )
    assert add_row_numbers(rows.limit(0), ["step"], "number").isEmpty()


def test_find_hot_keys_returns_only_outliers_when_all_keys_exceed_threshold(spark):
    uniform_df = spark.range(10 * MAX_HOT_KEYS).select(F.col("id") % (2 * MAX_HOT_KEYS))
    skewed_df = create_literal_df(
        spark, [(-1,)] * 11 + [(-2,)] * 10 + [(None,)] * 50, "key bigint"
    )
    with settings(spark, {HOT_KEY_ROWS_CONF: "1"}):
        assert find_hot_keys(skewed_df.union(uniform_df), "key") == [-1]
    assert find_hot_keys(skewed_df, "key") == []


@pytest.mark.parametrize(
    "threshold, expected",
    [("10MB", True), ("4k", True), ("3199b", False), ("-1", False)],
)
def test_can_broadcast_keys_respects_session_threshold(spark, threshold, expected):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert can_broadcast_keys(spark, 100) is expected


def test_skew_aware_window_splits_hot_keys_and_computes_lag_lead_and_totals(rows):
    window = SkewAwareWindow.of(rows, "key", ["step"])
    slice_counts = window.heavy.groupBy("key", "_slice").count().collect()
    assert {row.key for row in slice_counts} == {0, 1} and max(
        row["count"] for row in slice_counts
    ) < len(ROWS) / 10

    result_df = (
        window.with_previous("before", "value")
        .with_next("after", "value")
        .with_totals(size=F.count("*"))
        .rows
    )
    expected = []
    for group in group_by_key(ROWS).values():
        values = [None, *(row[2] for row in group), None]
        expected += [
            (row[0], values[i], values[i + 2], len(group))
            for i, row in enumerate(group)
        ]
    assert sorted(
        result_df.select("step", "before", "after", "size").collect()
    ) == sorted(expected)


def test_lag_skips_slices_emptied_by_filter(rows):
    window = (
        SkewAwareWindow.of(rows, "key", ["step"])
        .where(~F.col("step").between(200, 8800))
        .with_previous("before", "step")
    )
    groups = group_by_key(row for row in ROWS if not 200 <= row[0] <= 8800).values()
    expected = [
        (row[0], group[i - 1][0] if i else None)
        for group in groups
        for i, row in enumerate(group)
    ]
    assert sorted(window.rows.select("step", "before").collect()) == sorted(expected)


def test_ranks_put_nulls_first_and_leave_gaps_after_ties(rows):
    def sort_key(row):
        return math.inf if row[2] is None else row[2]

    groups = group_by_key(ROWS)
    expected = {
        row[0]: 1 + sum(sort_key(other) > sort_key(row) for other in groups[row[1]])
        for row in ROWS
    }
    nullable_key_df = rows.withColumn("key", F.nullif("key", F.lit(0)))
    assert (
        dict(
            with_rank(nullable_key_df, ["key"], "value", "rank")
            .select("step", "rank")
            .collect()
        )
        == expected
    )
    for max_rank in (3, 5000):
        top_df = filter_top_ranked(
            nullable_key_df, ["key"], "value", "rank", max_rank
        ).select("step", "rank")
        assert dict(top_df.collect()) == {
            step: rank for step, rank in expected.items() if rank <= max_rank
        }


def test_latest_per_key_keeps_latest_row_even_with_null_value(rows):
    assert sorted(latest_per_key(rows, ["key"], ["step"]).collect()) == sorted(
        g[-1] for g in group_by_key(ROWS).values()
    )


def test_quantiles_are_exact(rows):
    expected = {}
    for key, group in group_by_key(row for row in ROWS if row[2] is not None).items():
        values = sorted(row[2] for row in group)
        expected[key] = [
            values[math.ceil(quintile * len(values) / 5) - 1]
            for quintile in range(1, 5)
        ]
    assert (
        dict(
            compute_exact_quantiles(rows.dropna(), ["key"], "value", bands=5).collect()
        )
        == expected
    )


def test_ancestor_traversal_stops_at_missing_parents_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 12)} | {
        0: None,
        20: 21,
        21: 22,
        22: 20,
        23: 22,
        30: 30,
        40: 99,
    }
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents.keys() - set(path):
            path.append(parents[path[-1]])
        expected += [(node, ancestor, depth) for depth, ancestor in enumerate(path)]
    result_df = ancestors(
        create_literal_df(spark, parents.items(), "node int, parent int"),
        "node",
        "parent",
    )
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "months", [None, [date(2024, month, 1) for month in range(1, 5)]]
)
def test_join_as_of_matches_version_valid_at_midnight(spark, months):
    rng = random.Random(3)
    start = datetime(2024, 1, 1)
    timestamps = [
        start + timedelta(hours=8 * offset) for offset in rng.sample(range(10, 300), 80)
    ]
    observations = [
        (rng.choice([1] * 9 + [2]), rng.choice(["a", "b", None]), ts)
        for ts in sorted(timestamps)
    ]
    facts = [
        (key, start + timedelta(days)) for key in (1, 2, 3, None) for days in range(120)
    ]
    expected = [
        (
            key,
            day.date(),
            [None, *(value for k, value, ts in observations if k == key and ts <= day)][
                -1
            ],
        )
        for key, day in facts
    ]
    versions_df = build_scd2_versions(
        create_literal_df(spark, observations, OBSERVATION_SCHEMA), "key", ["value"]
    )
    fact_df = create_literal_df(
        spark, [fact[:2] for fact in expected], "key int, day date"
    )
    assert Counter(
        map(tuple, join_as_of(fact_df, versions_df, "key", "day", months).collect())
    ) == Counter(expected)


def test_merge_scd2_preserves_surrogate_keys(spark):
    def merge(existing_df, *observations):
        updates_df = create_literal_df(
            spark,
            [(key, value, datetime(year, 1, 1)) for key, value, year in observations],
            OBSERVATION_SCHEMA,
        )
        return stage(merge_scd2(existing_df, updates_df, "key", ["value"]))

    dim_df = merge(None, (5, "a", 2020), (7, None, 2020))
    for _ in range(2):
        dim_df = merge(dim_df, (1, "new", 2021), (5, "b", 2021), (7, None, 2021))
        assert collect_as_lines(
            dim_df,
            "id",
            "key",
            "value",
            F.year("valid_from"),
            F.year("valid_to"),
            "is_current",
        ) == [
            "1,5,a,2020,2021,False",
            "2,7,,2020,,True",
            "3,1,new,2021,,True",
            "4,5,b,2021,,True",
        ]


def test_staged_data_uses_shared_directory_and_is_deleted_on_scope_exit(spark):
    def stage_and_get_dir(num_rows):
        return Path(
            stage(spark.range(num_rows)).inputFiles()[0].removeprefix("file://")
        ).parent

    unscoped_dir = stage_and_get_dir(3)
    with staging_scope():
        scoped_dirs = run_concurrently(spark, stage_and_get_dir, [2, 0])
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)
    assert {str(path.parent) for path in [unscoped_dir, *scoped_dirs]} == {
        scratch_root(spark).removeprefix("file:")
    }
    assert scratch_root(spark).startswith(spark.conf.get(CHECKPOINT_DIR_CONF, ""))


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        scratch_root(spark)
