"""Near-duplicate detection using SimHash over word shingles, a trie self-join and connected components."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.expressions import WORD, content_hash, clean_text
from tillhouse.llm.joins import (
    filter_documents,
    document_key,
    lookup,
    with_group_minimum,
)
from tillhouse.llm.simhash import aggregate_fingerprints
from tillhouse.llm.trie_join import spanning_links
from tillhouse.operators.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is
    the minimum id in the connected component. Fingerprints are deduplicated before the self-join.

    Texts that are null or have no words get fingerprint 0 and are therefore grouped together. Duplicate rows produce
    one row, while different texts with the same id produce one each. ``component_id`` is null only if every id in the
    group is null. Other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each group found by `duplicate_groups`.

    Ties on id are broken by content hash.
    """
    is_canonical = F.col("first") == _dedup_sort_key()
    is_repeated = F.col("rows") > 1
    duplicates = stage(
        _assign_groups(docs, shingle_words, max_distance).where(
            ~is_canonical | is_repeated
        )
    )
    unique_docs = filter_documents(docs, duplicates, "left_anti")
    repeated_canonicals = duplicates.where(is_canonical)
    if repeated_canonicals.isEmpty():
        return unique_docs
    deduplicated = (
        filter_documents(docs, repeated_canonicals, "left_semi")
        .groupBy(*document_key())
        .agg(F.min_by(F.struct("*"), content_hash(docs)).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def shingle_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `document_key`, row count (``rows``) and full-text ``fingerprint``.

    Only ASCII letters are lowercased. Each shingle is hashed with XXH64 and weighted by its frequency. A text with
    fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    lowercased = F.translate(
        clean_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        *document_key(), F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("words")
    )
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    slices = [
        F.slice("words", offset + 1, num_shingles).alias(f"word_{offset}")
        for offset in range(shingle_words)
    ]
    shingles = tokenized.select(
        "doc_id",
        "digest",
        F.posexplode_outer(F.arrays_zip(*slices)).alias("start", "shingle"),
    )
    shingle_text = F.concat_ws(
        " ", *(f"shingle.word_{offset}" for offset in range(shingle_words))
    )
    hashes = shingles.withColumns(
        {
            "hash": F.when(F.isnotnull("start"), F.xxhash64(shingle_text)),
            "weight": F.lit(1),
        }
    )
    return aggregate_fingerprints(
        hashes, ["doc_id", "digest"], rows=F.count_if(F.ifnull("start", F.lit(0)) == 0)
    )


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("anonymous"), "doc_id", "digest")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return `shingle_fingerprints` with a ``first`` column identifying each group's canonical document."""
    fingerprints = stage(shingle_fingerprints(docs, shingle_words))
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("own"), F.count("*").alias("members")
        )
    )
    components = connected_components(spanning_links(nodes, max_distance))
    duplicates = stage(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).where(F.col("root").isNotNull() | (F.col("members") > 1))
    )
    groups = duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    canonicals = with_group_minimum(
        groups, "root", "own", "first", F.col("fingerprint")
    ).select("fingerprint", "first")
    joined = lookup(
        fingerprints, canonicals, ["fingerprint"], F.struct("doc_id", "digest"), "left"
    )
    return joined.withColumn("first", F.coalesce("first", _dedup_sort_key()))
