"""Hamming-radius search over fingerprints using permuted block tables (Manku, Jain and Das Sarma, 2007).

Each 64-bit fingerprint is split into blocks. Fingerprints at most ``radius`` bits apart differ in at most ``radius``
blocks. Each table uses a different combination of all but ``radius`` blocks as its prefix, so every such pair shares
a prefix in at least one table and can be found with an equi-join. Only built-in Spark functions are used.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.joins import lookup
from tillhouse.llm.simhash import BITS, distance
from tillhouse.operators.staging import stage

RADIUS = 3

# Extra prefix bits beyond log2 of the fingerprint count, to keep random collisions rare.
_SPARE_BITS = 4
_MAX_TABLES = 64


def with_neighbours(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``class_id`` and ``links`` to a materialised DataFrame with ``doc_id`` and ``fingerprint`` columns.

    ``class_id`` is the minimum id with the same fingerprint and ``links`` is the number of other rows within
    ``radius`` bits. Fingerprints are deduplicated before the search. Rows with a null fingerprint have no links.
    Existing ``class_id`` and ``links`` columns are overwritten, and all other columns are preserved.
    """
    rows = fingerprints.select("doc_id", "fingerprint", F.struct("*").alias("row"))
    classes = stage(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("members")
        )
    )
    directed_edges = (
        F.struct(F.col(src).alias("own"), F.col(dst).alias("fingerprint"))
        for src, dst in ("ab", "ba")
    )
    neighbours = (
        find_near_pairs(classes, radius)
        .select(F.inline(F.array(*directed_edges)))
        .join(classes, "fingerprint")
    )
    neighbour_counts = neighbours.select(
        F.col("own").alias("fingerprint"), F.col("members").alias("links")
    )
    duplicate_counts = classes.where(F.col("members") > 1).withColumn(
        "links", F.col("members") - 1
    )
    link_counts = (
        duplicate_counts.unionByName(neighbour_counts, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(F.min("class_id").alias("class_id"), F.sum("links").alias("links"))
    )
    joined = lookup(rows, link_counts, ["fingerprint"], F.col("doc_id"), "left")
    row = F.col("row").withField("class_id", F.coalesce("class_id", "doc_id"))
    return joined.select(
        row.withField("links", F.coalesce("links", F.lit(0))).alias("row")
    ).select("row.*")


def find_near_pairs(
    distinct_fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = 128
) -> DataFrame:
    """Return all fingerprint pairs ``a`` < ``b`` whose Hamming ``distance`` is at most ``radius``.

    The input must be materialised and unique on ``fingerprint``. To avoid skew, buckets with more than ``tile_size``
    fingerprints are split into tiles and each pair of tiles gets its own join key, which spreads a large cluster of
    near-duplicates across many tasks.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    fingerprints = distinct_fingerprints.select("fingerprint").dropna()
    tables = table_layout(fingerprints.count(), radius)
    keys = F.array(*(_leading_bits(F.col("fingerprint"), blocks) for blocks in tables))
    entries = fingerprints.select(
        "fingerprint", F.posexplode(keys).alias("table", "key")
    )

    colliding_keys = entries.groupBy("table", "key").count().where(F.col("count") > 1)
    buckets = colliding_keys.select(
        "table", "key", F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    tiled = stage(lookup(entries, buckets, ["table", "key"], F.col("fingerprint")))
    tile_id = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    left = tiled.select(
        "table",
        "key",
        F.col("fingerprint").alias("a"),
        tile_id.alias("low"),
        F.explode(F.sequence(tile_id, F.col("tiles") - 1)).alias("high"),
    )
    right = tiled.select(
        "table",
        "key",
        F.col("fingerprint").alias("b"),
        tile_id.alias("high"),
        F.explode(F.sequence(F.lit(0), tile_id)).alias("low"),
    )

    a, b = F.col("a"), F.col("b")
    first_matching_table = F.coalesce(
        *(
            F.when(_leading_bits(a.bitwiseXOR(b), blocks) == 0, table_index)
            for table_index, blocks in enumerate(tables)
        )
    )
    is_first_occurrence = ((F.col("low") < F.col("high")) | (a < b)) & (
        F.col("table") == first_matching_table
    )
    pairs = left.join(right, ["table", "key", "low", "high"]).where(
        F.when(distance(a, b) <= radius, is_first_occurrence)
    )
    return pairs.select(
        F.least(a, b).alias("a"),
        F.greatest(a, b).alias("b"),
        distance(a, b).alias("distance"),
    )


def table_layout(num_fingerprints: int, radius: int) -> list[tuple[range, ...]]:
    """Return the bit ranges that form each table's prefix. Larger inputs use longer prefixes and more tables."""
    num_blocks = max(radius + 1, 2)
    target_prefix_bits = num_fingerprints.bit_length() + _SPARE_BITS
    while (
        BITS * (num_blocks - radius) < target_prefix_bits * num_blocks
        and comb(num_blocks + 1, radius) <= _MAX_TABLES
    ):
        num_blocks += 1
    blocks = [
        range(BITS * i // num_blocks, BITS * (i + 1) // num_blocks)
        for i in range(num_blocks)
    ]
    return list(combinations(blocks, num_blocks - radius))


def _leading_bits(fingerprint: Column, blocks: tuple[range, ...]) -> Column:
    """Concatenate the given ``blocks`` of ``fingerprint`` into a prefix key."""
    key = F.lit(0).cast("long")
    for block in blocks:
        bits = F.shiftrightunsigned(fingerprint, block.start).bitwiseAND(
            (1 << len(block)) - 1
        )
        key = F.shiftleft(key, len(block)).bitwiseOR(bits)
    return key
