"""A Bloom filter that prunes rows before a shuffle join when the key set is too large to broadcast.

Spark injects a runtime Bloom filter only if the small side has a selective predicate, and never for an anti join.
This one is a bitmap table, built by an aggregation and probed with a broadcast join, using only built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import is_broadcast_disabled

# The bitmap stores one page of 64-bit words per row and is capped at 32 MB regardless of the key count.
_WORDS_PER_PAGE = 512
MAX_PAGES = 8192

# Each key sets a few bits in a single word. At four keys per word, the false positive rate is about 0.5%.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
# Above this load the filter is saturated: most keys pass, so it isn't worth broadcasting.
_MAX_KEYS_PER_WORD = 32


def sifted(df: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Prefilter ``df`` with a `BloomFilter` of ``count`` ``keys``, or return it unchanged if broadcasts are disabled."""
    return (
        df
        if is_broadcast_disabled(df.sparkSession)
        else BloomFilter(keys, count).passed(df)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches, as returned by `sifted`, and definite non-matches."""
    if is_broadcast_disabled(df.sparkSession):
        return df, df.where(F.lit(False))
    bloom_filter = BloomFilter(keys, count)
    return bloom_filter.passed(df), bloom_filter.stopped(df)


class BloomFilter:
    """Tests rows for possible membership in a set of ``count`` ``keys``, without shuffling the rows.

    The columns of ``keys`` form a composite key, and null is treated as a value. The false positive rate rises above
    16 million keys, and above 134 million every row passes. There are no false negatives.
    """

    def __init__(self, keys: DataFrame, count: int, max_pages: int = MAX_PAGES) -> None:
        self._keys = keys
        self._pages = min(count // (_KEYS_PER_WORD * _WORDS_PER_PAGE) + 1, max_pages)
        self._is_full = count > _MAX_KEYS_PER_WORD * _WORDS_PER_PAGE * self._pages

    def passed(self, df: DataFrame, key: Sequence[Column] | None = None) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter. ``key`` defaults to the filter's key column names."""
        return df if self._is_full else self._probe(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: Sequence[Column] | None = None) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter, the complement of `passed`."""
        return (
            df.where(F.lit(False))
            if self._is_full
            else self._probe(df, key, "left_anti")
        )

    def _probe(
        self, df: DataFrame, key: Sequence[Column] | None, how: str
    ) -> DataFrame:
        bitmap, (page_index, word_index, mask) = self._table(), self._place(key)
        all_bits_set = (
            F.get(bitmap["_sieve_words"], word_index).bitwiseAND(mask) == mask
        )
        return df.join(
            F.broadcast(bitmap),
            (page_index == bitmap["_sieve_page"]) & all_bits_set,
            how,
        )

    def _table(self) -> DataFrame:
        key_masks = self._keys.select(*self._place(None))
        zero_words = key_masks.sparkSession.range(self._pages).select(
            "id", F.posexplode(F.array_repeat(F.lit(0), _WORDS_PER_PAGE))
        )
        words = (
            key_masks.union(zero_words)
            .toDF("page", "word", "bits")
            .groupBy("page", "word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        return words.groupBy(F.col("page").alias("_sieve_page")).agg(
            ordered_words.alias("_sieve_words")
        )

    def _place(self, key: Sequence[Column] | None) -> tuple[Column, Column, Column]:
        """Hash ``key`` to a page index, a word index within that page, and a bit mask."""
        key_fields = zip(
            key or map(F.col, self._keys.columns), self._keys.schema, strict=True
        )
        key_hash = F.xxhash64(
            *(column.try_cast(field.dataType) for column, field in key_fields)
        )
        shifts = (
            F.shiftrightunsigned(key_hash, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(_BITS_PER_KEY)
        )
        mask = reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", F.lit(1).cast("long"), shift)
                for shift in shifts
            ),
        )
        word_index = (
            F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _WORDS_PER_PAGE
        ).cast("int")
        return F.shiftrightunsigned(key_hash, 36) % self._pages, word_index, mask
