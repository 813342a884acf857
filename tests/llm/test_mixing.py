import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, get_executed_plan, is_jvm_only
from tillhouse.llm.mixing import Mix, resample, with_copies
from tillhouse.llm.queries import source_mix
from tillhouse.sources.literal import create_literal_df


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def solve_tilt_by_bisection(sizes, target, max_copies):
    low, high = -10.0, 10.0
    for _ in range(80):
        tilt = (low + high) / 2
        expected_size = sum(
            size * math.exp(min(tilt * size, math.log(max_copies))) for size in sizes
        )
        low, high = (tilt, high) if expected_size < target else (low, tilt)
    return tilt


def test_targets_are_capped_and_excess_is_redistributed_by_weight():
    sizes = {None: 1000, "b": 1000, "B": 100, "a": 300, "empty": 0}
    assert Mix((3, 1, 2), 1.5).targets(sizes) == {
        "B": 200,
        "a": 600,
        "b": 2800 * 2 / 3,
        "empty": 0,
        None: 2800 / 3,
    }
    assert Mix({"a": 1, "b": 0}, 1.0).targets(sizes) == {
        "B": 0,
        "a": 600,
        "b": 0,
        "empty": 0,
        None: 0,
    }
    with pytest.raises(ValueError):
        Mix((1, -1))


def test_sampling_rates_match_reference_tilt_and_rounded_copies_approximate_target(
    spark,
):
    rng = random.Random(8)
    rows = [
        (n, rng.choice(["hot"] * 4 + list("abcd")), int(rng.lognormvariate(5, 1.3)))
        for n in range(8000)
    ]
    docs_df = create_literal_df(spark, rows, "doc_id long, source string, tokens long")
    mix = Mix({"hot": 3, "a": 0.1, "b": 2.8, "c": 9, "d": 0}, budget=1.1, max_copies=3)
    mixed_df = with_copies(docs_df, mix, F.col("tokens"))
    rows_by_source = group_by_source(mixed_df.collect())

    assert {row.copies for row in rows_by_source.pop("d")} == {0}
    assert {row.copies for row in rows_by_source.pop("c") if row["size"]} == {3}
    for group in rows_by_source.values():
        tilt = solve_tilt_by_bisection(
            [row["size"] for row in group], group[0].target, 3
        )
        expected_rates = [
            math.exp(min(tilt * row["size"], math.log(3))) for row in group
        ]
        assert [row.rate for row in group] == pytest.approx(expected_rates, abs=1e-3)
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in group
        )
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, abs=300
        )
        assert sum(row.copies for row in group) == pytest.approx(
            sum(expected_rates), rel=0.1
        )

    repartitioned_df = with_copies(docs_df.repartition(5), mix, F.col("tokens"))
    assert collect_by_id(repartitioned_df, "copies") == collect_by_id(
        mixed_df, "copies"
    )
    assert is_jvm_only(mixed_df) and "Exchange hash" not in get_executed_plan(mixed_df)


def test_source_mix_approximates_targets_on_sample_data(spark, samples):
    groups = group_by_source(source_mix(spark, samples("sf0.01")).collect()).values()
    assert sum(group[0].target for group in groups) == pytest.approx(
        1.5 * sum(group[0].source_size for group in groups)
    )
    abs_errors = [
        abs(sum(row.taken for row in group) - group[0].target) for group in groups
    ]
    assert sum(abs_errors) < 0.005 * sum(group[0].target for group in groups)
    for group, abs_error in zip(groups, abs_errors):
        assert group[0].source_size == sum(row["size"] for row in group)
        assert abs_error <= max(row["size"] for row in group) / 2
        assert all(row.taken <= 2 * row["size"] for row in group)


def test_handles_edge_case_rows_and_empty_input(odd_documents, odd_rows, no_documents):
    mix = Mix((3, 1, 2), 1.5)
    mixed_rows = with_copies(odd_documents, mix).collect()
    assert len(mixed_rows) == len(odd_rows) and {row.plan for row in mixed_rows} == {
        "own"
    }
    assert {
        (row["size"], row.copies) for row in mixed_rows if row.doc_id in (1, 2, 3)
    } == {(0, 1)}
    for group in group_by_source(mixed_rows).values():
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row["size"] for row in group) / 2
        )

    resampled_df = resample(odd_documents, mix)
    assert resampled_df.schema == odd_documents.schema
    expected = Counter(
        (row.doc_id, row.text) for row in mixed_rows for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.text) for row in resampled_df.collect()) == expected
    assert resample(no_documents, mix).collect() == []
