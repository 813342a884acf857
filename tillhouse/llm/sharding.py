"""Deterministically shuffle rows into shards with a Feistel permutation of row numbers (Black and Rogaway, 2002).

A row's position is computed from its row number, the row count and the seed. The mapping is invertible and needs no
lookup table. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import array_literal
from tillhouse.llm.numbering import assign_row_numbers

_FEISTEL_STEPS = 8
# Each cycle-walking iteration terminates with probability at least 1/2. Exceeding this limit raises an error.
_MAX_WALK = 128


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers in ``[0, size)``.

    A Feistel network permutes all integers of the bit width needed for ``size``. Cycle walking reapplies it until
    the result is less than ``size``.
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        high_width, low_width = self._widths

        def apply_round(value: Column, key: Column) -> Column:
            low = _low_bits(value, low_width)
            high = F.shiftrightunsigned(value, low_width).bitwiseXOR(
                self._noise(low, key)
            )
            return F.shiftleft(low, high_width).bitwiseOR(_low_bits(high, high_width))

        return self._walk(index, range(_FEISTEL_STEPS), apply_round)

    def backward(self, position: Column) -> Column:
        high_width, low_width = self._widths

        def invert_round(value: Column, key: Column) -> Column:
            low = F.shiftrightunsigned(value, high_width)
            return F.shiftleft(
                _low_bits(value.bitwiseXOR(self._noise(low, key)), high_width),
                low_width,
            ).bitwiseOR(low)

        return self._walk(position, range(_FEISTEL_STEPS)[::-1], invert_round)

    @property
    def _widths(self) -> tuple[int, int]:
        num_bits = max((self.size - 1).bit_length(), 2)
        return num_bits // 2, num_bits - num_bits // 2

    def _noise(self, half_block: Column, key: Column) -> Column:
        return F.xxhash64(F.lit(self.seed).cast("long"), key, half_block)

    def _walk(
        self,
        start: Column,
        round_keys: range,
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        def apply_network(value: Column) -> Column:
            return F.aggregate(array_literal(round_keys, "long"), value, round_fn)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_WALK)),
            apply_network(start.cast("long")),
            lambda value, _: F.when(value < self.size, value).otherwise(
                apply_network(value)
            ),
            lambda value: F.when(value < self.size, value).otherwise(
                F.raise_error("the cycle walk did not end")
            ),
        )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, to the materialised ``docs``.

    Rows are numbered by ``doc_id``, permuted and assigned round-robin, so shard row counts differ by at most one.
    The result is deterministic for the same rows and seed, regardless of input partitioning.

    Null ids sort first, and ties on id are broken by content hash; the text is not otherwise used. Duplicate rows
    each get their own slot. Existing columns with these two names are overwritten; all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, num_rows = assign_row_numbers(docs, "doc_id")
    permuted = numbered.select(
        "row", Permutation(num_rows, seed).forward(F.col("number")).alias("position")
    )
    shard = (F.col("position") % num_shards).cast("int")
    slot = F.expr(f"position div {num_shards}")
    return permuted.select(
        F.col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the zero-based row number, in ``doc_id`` order, that `assign_shards` maps to ``shard`` and ``slot``."""
    return Permutation(num_rows, seed).backward(slot.cast("long") * num_shards + shard)


def write_shards(df: DataFrame, output_dir: str, rows_per_file: int = 100_000) -> None:
    """Write sharded rows to a new ``output_dir``, partitioned as ``shard=S/slot_block=B`` and sorted by slot.

    A shard's blocks can be written by separate tasks, so parallelism is not limited by the number of shards.
    """
    with_blocks = df.withColumn("slot_block", F.expr(f"slot div {rows_per_file}"))
    sorted_df = with_blocks.repartition("shard", "slot_block").sortWithinPartitions(
        "shard", "slot_block", "slot"
    )
    sorted_df.write.partitionBy("shard", "slot_block").parquet(output_dir)


def _low_bits(value: Column, num_bits: int) -> Column:
    return value.bitwiseAND((1 << num_bits) - 1)
