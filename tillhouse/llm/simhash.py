"""64-bit SimHash fingerprints (Charikar, 2002), where each bit is a weighted majority over a text's term hashes.

Texts that share most of their terms get fingerprints with a small Hamming distance. Only built-in Spark functions
are used, and the per-bit weights are aggregated map-side, in the task that reads the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, clean_text
from tillhouse.llm.joins import document_key

BITS = 64

# Each 64-bit sum packs the counters for two fingerprint bits, one in each 32-bit half.
_HALF_BITS = 32
_LANE_MASK = 1 << _HALF_BITS | 1


def fingerprints(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` with the ``digest`` and ``fingerprint`` of its full ``text``.

    Terms are lowercased word bigrams with punctuation removed, plus the first and last words as unigrams. Each term
    is weighted by the square root of its frequency, so a heavily repeated phrase does not dominate the fingerprint.
    Weights use no corpus statistics, so identical texts get the same fingerprint in every run.

    Ties resolve to 0, so a text that is null or has no words has fingerprint 0. Duplicate rows produce one row, while
    different texts with the same id or a null id produce one each. Other columns are ignored.
    """
    words = F.regexp_extract_all(F.lower(clean_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    term_hashes = docs.select(*document_key(), words.alias("words")).select(
        "doc_id",
        "digest",
        F.inline_outer(
            let(F.sort_array(_bigram_hashes(F.col("words"))), _weighted_hashes)
        ),
    )
    return aggregate_fingerprints(term_hashes, ["doc_id", "digest"])


def aggregate_fingerprints(
    term_hashes: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``fingerprint`` as the bitwise strict majority of ``hash``, weighted by ``weight``.

    A group's total weight must be less than 2**31. Null hashes set no bits.
    """
    weight = F.col("weight")
    bit_sums = [
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(_LANE_MASK) * weight)
        for bit in range(_HALF_BITS)
    ]
    agg_exprs = {"tallies": F.array(*bit_sums), "total": F.sum(weight)} | extra_aggs
    aggregated = term_hashes.groupBy(*keys).agg(
        *(column.alias(name) for name, column in agg_exprs.items())
    )

    def compute_bit_pair(packed_sum: Column, bit: Column) -> Column:
        low_sum = packed_sum.bitwiseAND((1 << _HALF_BITS) - 1)
        high_sum = F.shiftrightunsigned(packed_sum, _HALF_BITS)
        low_bit, high_bit = (
            (2 * bit_weight > F.col("total")).cast("long")
            for bit_weight in (low_sum, high_sum)
        )
        return F.call_function(
            "shiftleft", F.shiftleft(high_bit, _HALF_BITS).bitwiseOR(low_bit), bit
        )

    zero = F.lit(0).cast("long")
    fingerprint = F.aggregate(
        F.transform("tallies", compute_bit_pair),
        zero,
        lambda acc, bits: acc.bitwiseOR(bits),
    )
    return aggregated.select(
        *keys, F.coalesce(fingerprint, zero).alias("fingerprint"), *extra_aggs
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1.0 - distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def _bigram_hashes(words: Column) -> Column:
    hashes = F.zip_with(
        F.array_prepend(words, ""),
        F.array_append(words, ""),
        lambda x, y: F.xxhash64(x, y),
    )
    return F.when(F.size(words) > 0, hashes)


def _weighted_hashes(hashes: Column) -> Column:
    """Return each distinct value in the sorted ``hashes`` with a weight derived from its run length."""
    indices = F.sequence(F.lit(0), F.array_size(hashes) - 1)
    run_starts = F.filter(
        indices, lambda i: ~hashes[i].eqNullSafe(F.get(hashes, i - 1))
    )

    def encode_run(start: Column, next_start: Column) -> Column:
        run_length = F.coalesce(next_start, F.array_size(hashes)) - start
        return F.struct(
            hashes[start].alias("hash"), F.floor(8 * F.sqrt(run_length)).alias("weight")
        )

    return let(
        run_starts,
        lambda starts: F.transform(
            starts, lambda start, i: encode_run(start, F.get(starts, i + 1))
        ),
    )
