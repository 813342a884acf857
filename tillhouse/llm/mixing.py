"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, which is its expected number of copies. Subject to each source's token target and
the cap on copies, the rates that minimise relative entropy to one copy per document are given by the exponential tilt

    rate = min(cap, exp(source tilt * document size)).

The tilts minimise a convex dual whose gradient is the expected token count minus the target. They are solved with
Newton's method, using one Spark aggregation per iteration. The same rate change moves more tokens for a long document,
so its rate ends up further from 1. Rates are then rounded to integer copy counts that preserve each source's total.
Only built-in Spark functions are used, and the text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    array_literal,
    clean_text,
    hash_uniform,
    temp_column_name,
    word_count,
)
from tillhouse.operators.staging import stage

# One small row per source is collected to the driver and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6
# Large enough to push the rate of any non-empty document to the cap, or to 0 when negated.
_MAX_TILT = 1000.0


@dataclass(frozen=True)
class Mix:
    """Mixture config: sample ``budget`` times the corpus token count, with at most ``max_copies`` per document.

    ``weights`` maps sources to relative weights; unlisted sources are excluded. A sequence of weights is assigned
    cyclically to the sources in code point order, nulls last. Each source's target is capped at ``max_copies`` times
    its size, and the excess is redistributed to the others by weight. ``seed`` controls which documents round up.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a budget that aren't negative, and room for one copy"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, float]:
        """Return the target token count for each source, given its current token count."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = self.weights
        if not isinstance(raw_weights, Mapping):
            raw_weights = dict(
                zip(sources, islice(cycle(raw_weights), len(sources)), strict=True)
            )
        weights = {
            source: Fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source)
        }
        tokens_left = Fraction(self.budget) * sum(sizes.values())
        weight_left = sum(weights.values())
        targets = dict.fromkeys(sources, 0.0)
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            quota = min(
                tokens_left * weights[source] / weight_left,
                self.max_copies * sizes[source],
            )
            targets[source], tokens_left, weight_left = (
                float(quota),
                tokens_left - quota,
                weight_left - weights[source],
            )
        return targets


def with_copies(docs: DataFrame, mix: Mix, size: Column | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` (sampled tokens) to ``docs``.

    ``docs`` must be materialised. ``size`` is a document's token count and defaults to the word count of its full
    ``text``. ``copies`` is the rate rounded up or down so that each source is within half a document of its target.
    The result is deterministic regardless of input partitioning.

    A null ``source`` is treated as its own source. A null text or size counts as 0 tokens, and such a document keeps
    one copy unless its source's target is 0. Rows with the same id, source and size are all counted but are rounded
    together. Existing columns with the output names are overwritten; all others are preserved.
    """
    temp_col = temp_column_name()
    df = _with_sampling_decision(docs, mix, size, temp_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def resample(docs: DataFrame, mix: Mix, size: Column | None = None) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the copy count that `with_copies` assigns it."""
    temp_col = temp_column_name()
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col(temp_col)["copies"]))
    return (
        _with_sampling_decision(docs, mix, size, temp_col)
        .withColumn(temp_col, exploded_copies)
        .drop(temp_col)
    )


@dataclass(frozen=True)
class _SamplingPlan:
    """Sampling parameters for one source. See `_should_round_up` for the last four fields."""

    source: str | None
    source_size: int
    target: float
    max_copies: int
    bins: int
    tilt: float
    last_bin: int = -1
    bar: float | None = None
    top_size: int = 0
    top_priority: float = 0.0


_PLAN_TYPE = """struct<
    source string, source_size long, target double, max_copies int, bins int, tilt double,
    last_bin long, bar double, top_size long, top_priority double
>"""


def _with_sampling_decision(
    docs: DataFrame, mix: Mix, size: Column | None, out_col: str
) -> DataFrame:
    """Add a struct column ``out_col`` holding each document's sampling rate, copy count and token counts."""
    size = (
        word_count(clean_text())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    draw = hash_uniform(F.lit(mix.seed), F.col("doc_id"))
    sizes = stage(
        docs.select(_source().alias("source"), size.alias("size"), draw.alias("draw"))
    )
    plans = _compute_rounding_cutoffs(
        sizes,
        _solve_sampling_plans(stage(sizes.groupBy("source", "size").count()), mix),
    )

    size_col = temp_column_name()
    tokens, plan = F.col(size_col), F.col(out_col)
    rate = _sampling_rate(plan, tokens)
    copies = F.floor(rate).cast("int") + _should_round_up(
        plan, tokens, _priority(rate, draw)
    ).cast("int")
    decision = F.struct(
        tokens.alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        rate.alias("rate"),
        copies.alias("copies"),
        (copies * tokens).alias("taken"),
    )
    return (
        _join_plans(docs.withColumn(size_col, size), plans, out_col)
        .withColumn(out_col, decision)
        .drop(size_col)
    )


def _source() -> Column:
    return F.make_valid_utf8(F.col("source").cast("string"))


def _join_plans(
    df: DataFrame, plans: Sequence[_SamplingPlan], plan_col: str = "plan"
) -> DataFrame:
    plan_array = array_literal([asdict(plan) for plan in plans], _PLAN_TYPE)
    plans_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(plan_array).alias(plan_col)
    )
    return df.join(
        F.broadcast(plans_df), F.col(plan_col)["source"].eqNullSafe(_source())
    )


def _sampling_rate(plan: Column, size: Column) -> Column:
    return F.when(
        plan["target"] > 0, F.least(F.exp(plan["tilt"] * size), plan["max_copies"])
    ).otherwise(0.0)


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,6)")).cast("double")


def _solve_sampling_plans(size_counts: DataFrame, mix: Mix) -> list[_SamplingPlan]:
    """Compute each source's target and tilt from the document ``count`` per source and size.

    Each document belongs to one source, so the dual's Hessian is diagonal and sources take independent Newton steps.
    If a step would leave the interval bracketing the tilt, which the cap can cause, fall back to bisection.
    """
    size = F.col("size")
    tokens = F.col("size") * F.col("count")
    source_stats = (
        size_counts.groupBy("source")
        .agg(
            F.sum("count").alias("documents"),
            F.sum(tokens).alias("tokens"),
            F.max(size).alias("longest"),
            _exact_sum(tokens.cast("double") * size).alias("squares"),
        )
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values")

    targets = mix.targets({row.source: row.tokens for row in source_stats})
    plans = {}
    brackets = {}
    for row in source_stats:
        target = targets[row.source]
        tilt = _MAX_TILT if target else -_MAX_TILT
        if 0 < target < mix.max_copies * row.tokens:
            log_rate = math.log(target / row.tokens)
            tilt, brackets[row.source] = log_rate * row.tokens / row.squares, sorted(
                [log_rate / row.longest, log_rate]
            )
        num_bins = math.isqrt(row.documents) // 8 + 1
        plans[row.source] = _SamplingPlan(
            row.source, row.tokens, target, mix.max_copies, num_bins, tilt
        )

    rate = _sampling_rate(F.col("plan"), size)
    for _ in range(_MAX_NEWTON_STEPS):
        if not brackets:
            return list(plans.values())
        moments = (
            _join_plans(size_counts, [plans[source] for source in brackets])
            .groupBy("source")
            .agg(
                _exact_sum(rate * tokens),
                _exact_sum(
                    F.when(rate < mix.max_copies, rate * tokens * size).otherwise(0.0)
                ),
            )
        )
        for source, expected_tokens, curvature in moments.collect():
            plan, (low, high) = plans[source], brackets.pop(source)
            gradient = expected_tokens - plan.target
            if abs(gradient) > max(_TOLERANCE * plan.target, 0.01):
                low, high = brackets[source] = (
                    (low, plan.tilt) if gradient > 0 else (plan.tilt, high)
                )
                tilt = plan.tilt - gradient / curvature if curvature else math.inf
                midpoint = math.copysign(math.sqrt(low * high), high)
                plans[source] = replace(
                    plan, tilt=tilt if low < tilt < high else midpoint
                )
    raise ArithmeticError(f"the rates of {len(brackets)} sources did not converge")


def _priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority (Rosen, 1997), between 0 and 1, or null for an integer rate.

    Lower values are selected first. The selection probability is approximately the fractional part of the rate.
    """
    fraction = rate - F.floor(rate)
    return F.when(
        fraction > 0,
        draw * (1 - fraction) / (draw * (1 - fraction) + (1 - draw) * fraction),
    )


def _priority_bin(plan: Column, priority: Column) -> Column:
    return F.floor(priority * plan["bins"])


def _should_round_up(plan: Column, size: Column, priority: Column) -> Column:
    """Return whether a document's rate should be rounded up.

    Documents round up in priority order until one would exceed the target, at priority ``bar`` in ``last_bin``.
    That bin's smallest remaining documents, up to ``top_size`` and ``top_priority``, then cover the shortfall.
    """
    fills_shortfall = (size < plan["top_size"]) | (size == plan["top_size"]) & (
        priority <= plan["top_priority"]
    )
    within_cutoff = plan["bar"].isNull() | (priority < plan["bar"]) | fills_shortfall
    bin_index = _priority_bin(plan, priority)
    return F.coalesce(
        (bin_index < plan["last_bin"])
        | (bin_index == plan["last_bin"]) & within_cutoff,
        F.lit(False),
    )


def _compute_rounding_cutoffs(
    sizes: DataFrame, plans: Sequence[_SamplingPlan]
) -> list[_SamplingPlan]:
    """Return ``plans`` updated with the cutoffs at which each source stops rounding up.

    To avoid sorting a whole source in one task, documents are aggregated into priority bins and only the bin that
    reaches the target is sorted. The number of bins and that bin's size are both O(sqrt(n)) for n source documents.
    """
    plan, size, priority, tokens = (
        F.col(name) for name in ("plan", "size", "priority", "tokens")
    )
    rate = _sampling_rate(plan, size)
    binned_docs = (
        _join_plans(sizes, plans)
        .withColumn("priority", _priority(rate, F.col("draw")))
        .select(
            F.struct("source").alias("key"),
            plan["target"].alias("target"),
            _priority_bin(plan, priority).alias("bin"),
            "size",
            "priority",
            (F.floor(rate) * size).alias("certain"),
        )
    )
    source_window = Window.partitionBy("key")
    bin_totals = binned_docs.groupBy("key", "target", "bin").agg(
        F.sum("certain").alias("certain"),
        F.sum(F.when(priority.isNotNull(), size)).alias("tokens"),
    )
    tokens_before_bin = (
        F.sum("certain").over(source_window)
        + F.sum(tokens).over(source_window.orderBy("bin"))
        - tokens
    )
    eligible_bins = bin_totals.withColumn(
        "need", F.col("target") - tokens_before_bin
    ).where(F.col("need") > 0)
    last_bins = eligible_bins.groupBy("key").agg(
        F.max("bin").alias("bin"), F.min("need").alias("need")
    )

    # Safe to broadcast: one row per source, and the source count was already checked against MAX_SOURCES.
    candidates = binned_docs.join(F.broadcast(last_bins), ["key", "bin"])
    grouped = candidates.groupBy("key", "bin", "need", "priority", "size").agg(
        F.sum(size).alias("tokens")
    )
    grouped = grouped.withColumn(
        "fits", F.sum(tokens).over(source_window.orderBy(priority)) <= F.col("need")
    )
    fits = F.col("fits")
    shortfall = F.col("need") - F.sum(F.when(fits, tokens).otherwise(0)).over(
        source_window
    )
    reduces_error = (
        F.sum(F.when(~fits, tokens)).over(source_window.orderBy(size, priority))
        - tokens / 2
        < shortfall
    )
    fill_key = F.when(~fits & F.col("nearer"), F.struct(size, priority))
    cutoffs = (
        grouped.withColumn("nearer", reduces_error)
        .groupBy("key")
        .agg(
            F.struct(
                F.max("bin").alias("last_bin"),
                F.min(F.when(~fits, priority)).alias("bar"),
                F.coalesce(F.max(fill_key)["size"], F.lit(0)).alias("top_size"),
                F.coalesce(F.max(fill_key)["priority"], F.lit(0.0)).alias(
                    "top_priority"
                ),
            )
        )
    )
    cutoffs_by_source = {
        key.source: cutoff.asDict() for key, cutoff in cutoffs.collect()
    }
    return [
        replace(source_plan, **cutoffs_by_source.get(source_plan.source, {}))
        for source_plan in plans
    ]
