"""Tests for exact rounding, using Python's fractions as the reference."""

import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import percentage, ratio, prorate_to_cents
from tillhouse.sources.literal import create_literal_df


def random_amount(rng, max_digits):
    return Decimal(
        f"{rng.choice('+-')}{rng.randrange(10 ** rng.randint(1, max_digits))}e-2"
    )


def round_half_up(quotient):
    return Fraction(
        math.floor(abs(quotient) * 100 + Fraction(1, 2)), 100 if quotient > 0 else -100
    )


def test_ratios_round_half_away_from_zero_at_any_magnitude(spark):
    rng = random.Random(1)
    pairs = [
        (random_amount(rng, 24), random_amount(rng, 24) or Decimal(1))
        for _ in range(3000)
    ]
    # Add exact ties and their nearest neighbours to catch double-rounding errors.
    for magnitude in (1, 10**6, 10**17):
        pairs += [
            (sign * (magnitude + Decimal(cent) / 100), Decimal(200 * magnitude))
            for sign in (1, -1)
            for cent in (-1, 0, 1)
        ]
    df = create_literal_df(spark, pairs, "a decimal(38,2), b decimal(38,2)")
    for a, b, quotient, percent in df.select(
        "a", "b", ratio("a", "b"), percentage("a", "b")
    ).collect():
        exact_ratio = Fraction(a) / Fraction(b)
        assert (quotient, percent) == (
            round_half_up(exact_ratio),
            round_half_up(100 * exact_ratio),
        )


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    df = create_literal_df(
        spark, [(1, 0), (0, 0), (1, None), (None, 1), (2**62, 0)], "a bigint, b bigint"
    )
    assert {row[0] for row in df.select(ratio("a", "b")).collect()} == {None}


def test_prorated_shares_truncate_toward_zero_at_any_magnitude(spark):
    rng = random.Random(2)
    weights = [abs(random_amount(rng, 19)) for _ in range(3000)]
    rows = [
        (random_amount(rng, 12), weight, weight + abs(random_amount(rng, 22)))
        for weight in weights
    ]
    df = create_literal_df(
        spark, rows, "total decimal(12,2), weight decimal(21,2), weights decimal(31,2)"
    )
    for total, weight, total_weight, share in df.select(
        "*", prorate_to_cents(*map(F.col, df.columns))
    ).collect():
        if total_weight:
            assert share * 100 == math.trunc(
                100 * Fraction(total) * Fraction(weight) / Fraction(total_weight)
            )
        else:
            assert share is None
