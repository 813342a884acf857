"""Detect benchmark items in documents, either verbatim or with different numbers, names and units.

Items and documents are split into sliding word windows (n-grams), both as literal text and as templates with typed
placeholders. A hash join matches equal windows. Matches at the same offset between an item and a document form an
alignment, which counts only if its slots are substituted consistently: a value repeated in the item is also repeated
in the document, and distinct names map to distinct names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import clean_text
from tillhouse.llm.joins import filter_documents, document_key, lookup
from tillhouse.llm.question_templates import NAME, NUMBER, PRONOUN, Canonicaliser, Words
from tillhouse.llm.text_blocks import blocks, hash_windows
from tillhouse.operators.staging import stage

_WINDOW_COLUMNS = "window long, position long, fills array<long>"
_DOCUMENT = ("doc_id", "digest")
_ITEM = ("item_id", "item_digest", "item_copies", "item_words")

# Each task holds a Bloom filter of 2^6 to 2^22 64-bit words, so at most 32 MB regardless of benchmark size.
_FILTER_ADDRESS_BITS = range(6, 23)
# Windows that occur more often than this in the benchmark are treated as stock phrases. Does not affect results.
_STOCK_PHRASE_USES = 16


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated.

    A document is contaminated when consistent windows of ``window`` words cover at least ``enough_words`` of an
    item's words, or at least the fraction ``enough_share``. Items shorter than a window must match in full. Items with
    fewer than ``min_item_words`` words, such as bare answers, are ignored. With ``free_numbers``, repeated numbers in
    an item are treated as coincidental and may be replaced by different values.
    """

    window: int = 8
    enough_words: int = 13
    enough_share: float = 0.7
    min_item_words: int = 5
    free_numbers: bool = False


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check the full ``text`` of each row in ``docs`` for ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, the number of ``leaked_items``, and for the item with the highest coverage,
    its ``item_id``, ``coverage`` and whether it is ``reparameterised`` (template coverage exceeds verbatim coverage).
    Ties are broken by the lowest item id. For clean rows, the last four columns are 0, null, 0 and false.

    Matching ignores case, punctuation and whitespace. Null and empty documents are clean, and null and empty items
    never match. Rows are evaluated by their text, even if their ids are null or duplicated. An item's text counts once
    per distinct id. Other columns are ignored.
    """
    doc_keys, leaks = _scan(docs, benchmark, overlap)
    sort_key = F.struct(
        (-F.col("coverage")).alias("lack"), "item_id", "coverage", "reparameterised"
    )
    leak_summary = leaks.groupBy(*_DOCUMENT).agg(
        F.sum("item_copies").alias("items"), F.min(sort_key).alias("worst")
    )
    doc_key = F.struct(*_DOCUMENT).alias("document")
    leaks_by_doc = leak_summary.select(doc_key, "items", "worst")
    return lookup(
        doc_keys.select("*", doc_key),
        leaks_by_doc,
        ["document"],
        F.col("position"),
        "left",
    ).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("leaked_items"),
        "worst.item_id",
        F.coalesce("worst.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("worst.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `detect_contamination` reports as clean, unchanged."""
    _, leaks = _scan(docs, benchmark, overlap)
    return filter_documents(docs, leaks.select(*_DOCUMENT).distinct(), "left_anti")


@dataclass(frozen=True)
class _WindowBloomFilter:
    """Bloom filter of benchmark window hashes. Discards nearly all corpus windows map-side."""

    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        word = self.words.take((hashes >> 12 & len(self.words) - 1).view(np.int64))
        return (word >> (hashes & 63) & word >> (hashes >> 6 & 63) & 1).astype(bool)


def _build_bloom_filter(item_windows: DataFrame, count: int) -> _WindowBloomFilter:
    address_bits = int(
        np.clip(
            count.bit_length() + 3, _FILTER_ADDRESS_BITS[0], _FILTER_ADDRESS_BITS[-1]
        )
    )
    words = np.zeros(1 << address_bits, np.int64)
    address = (
        F.shiftrightunsigned("window", 12).bitwiseAND(len(words) - 1).alias("address")
    )
    bit_mask = F.expr(
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftrightunsigned(window, 6) & 63))"
    )
    nonzero_words = (
        item_windows.groupBy(address).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    words[nonzero_words["address"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return _WindowBloomFilter(words.view(np.uint64))


def _scan(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Scan the corpus once and return the key of every document and the contaminated (document, item) pairs."""
    canonicalise = Canonicaliser()
    items = _deduplicate_items(benchmark)
    item_windows = stage(
        items.mapInArrow(
            partial(_item_windows, canonicalise, overlap),
            f"{items.drop('text').schema.toNullable().toDDL()}, item_words long, roles array<byte>, {_WINDOW_COLUMNS}",
        )
    )
    counts_by_length = dict(item_windows.groupBy(F.size("fills")).count().collect())
    scanned = stage(
        docs.select(*document_key(), clean_text().alias("text")).mapInArrow(
            partial(
                _candidate_windows,
                canonicalise,
                sorted(counts_by_length),
                _build_bloom_filter(item_windows, sum(counts_by_length.values())),
            ),
            f"doc_id long, digest long, {_WINDOW_COLUMNS}",
        )
    )
    distinct_item_windows = item_windows.withColumnsRenamed(
        {"position": "item_position", "fills": "item_fills"}
    ).distinct()
    is_window = F.col("window").isNotNull()
    return scanned.where(~is_window), _leaks(
        _match_windows(scanned.where(is_window), distinct_item_windows, overlap),
        overlap,
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by text, keeping the lowest id, so that documents aren't joined to every copy of an item."""
    distinct_items = benchmark.select("item_id", clean_text().alias("text")).distinct()
    return distinct_items.groupBy("text").agg(
        F.min(F.struct("item_id"))["item_id"].alias("item_id"),
        F.xxhash64("text").alias("item_digest"),
        F.count("*").alias("item_copies"),
    )


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the matching windows of every (document, item) pair that could meet the overlap threshold.

    A stock phrase, such as "which of the following is the most likely", would cause a many-to-many join of all
    documents and items that contain it. If an item's stock phrases cannot meet the threshold on their own, they are
    deferred and matched only against documents that already match another of the item's windows.
    """
    doc_key = F.struct(*_DOCUMENT).alias("document")
    item_key = F.struct(*_ITEM).alias("item")
    salt_by = F.struct(*_DOCUMENT, "position")
    stock_phrases = (
        item_windows.groupBy("window")
        .count()
        .where(F.col("count") > _STOCK_PHRASE_USES)
        .drop("count")
    )
    if stock_phrases.isEmpty():
        return lookup(doc_windows, item_windows, ["window"], salt_by)

    stock_phrase_coverage = (
        lookup(item_windows, stock_phrases, ["window"], item_key)
        .groupBy(item_key)
        .agg(
            F.size(_union_arrays(_covered_positions())).alias("words"),
            F.collect_set("window").alias("deferred"),
        )
    )
    below_threshold = stock_phrase_coverage.where(
        ~_meets_overlap_threshold(F.col("words"), F.col("item.item_words"), overlap)
    ).drop("words")
    flagged_windows = stage(
        item_windows.select("*", item_key)
        .join(below_threshold, "item", "left")
        .withColumn(
            "deferred",
            F.coalesce(F.array_contains("deferred", F.col("window")), F.lit(False)),
        )
    )
    initial_matches = stage(
        lookup(
            doc_windows, flagged_windows.where(~F.col("deferred")), ["window"], salt_by
        )
    )
    candidate_pairs = initial_matches.select(doc_key, "item").distinct()
    deferred_windows = lookup(
        candidate_pairs, flagged_windows.where("deferred"), ["item"], F.col("document")
    )
    return initial_matches.unionByName(
        doc_windows.select("*", doc_key)
        .join(deferred_windows, ["document", "window"])
        .drop("document")
    )


def _leaks(matches: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the (document, item) pairs whose consistent alignments meet the overlap threshold.

    Each aggregation group is limited to a single document and item.
    """
    max_unchecked_role = NUMBER if overlap.free_numbers else PRONOUN
    slots = F.filter(
        F.arrays_zip("roles", "item_fills", "fills"),
        lambda word: word["roles"] > max_unchecked_role,
    )
    offset = F.col("position") - F.col("item_position")
    is_literal = F.array_max("roles") == 0
    alignments = matches.groupBy(
        *_DOCUMENT, *_ITEM, offset, is_literal.alias("literal")
    ).agg(
        _union_arrays(slots).alias("slots"),
        _union_arrays(_covered_positions()).alias("covered"),
    )
    pairs = (
        alignments.where(_has_consistent_slots(F.col("slots")))
        .groupBy(*_DOCUMENT, *_ITEM)
        .agg(
            F.size(_union_arrays(F.col("covered"))).alias("words"),
            F.size(_union_arrays(F.when(F.col("literal"), F.col("covered")))).alias(
                "literal_words"
            ),
        )
    )
    words = F.col("words")
    item_words = F.col("item_words")
    leaks = pairs.where(_meets_overlap_threshold(words, item_words, overlap))
    return leaks.withColumns(
        {
            "coverage": words / item_words,
            "reparameterised": words > F.col("literal_words"),
        }
    )


def _covered_positions() -> Column:
    """Return the word positions that a window covers in its item."""
    return F.sequence(
        "item_position", F.col("item_position") + F.size("item_fills") - 1
    )


def _meets_overlap_threshold(
    words: Column, item_words: Column, overlap: OverlapConfig
) -> Column:
    return (words >= overlap.enough_words) | (
        words / item_words >= overlap.enough_share
    )


def _union_arrays(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _has_consistent_slots(slots: Column) -> Column:
    """Check that the deduplicated ``slots`` map each item value to one replacement, and no two names to the same one."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    item_values = F.transform(
        slots, lambda slot: F.struct(slot["roles"], slot["item_fills"])
    )
    return all_distinct(item_values) & all_distinct(
        F.filter(slots, lambda slot: slot["roles"] == NAME)["fills"]
    )


def _item_windows(
    canonicalise: Canonicaliser,
    overlap: OverlapConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each item window in literal form, and in template form if at most half of its words are slots."""
    for batch in batches:
        for rows, texts in blocks(batch["text"]):
            typed_words = canonicalise(texts)
            word_counts = np.bincount(typed_words.text, minlength=len(texts))
            lengths = np.where(
                word_counts >= overlap.min_item_words,
                np.minimum(word_counts, overlap.window),
                0,
            )
            for length in set(lengths.tolist()) - {0}:
                for words in (
                    typed_words._replace(role=np.zeros_like(typed_words.role)),
                    typed_words.without_names(),
                    typed_words,
                ):
                    starts, hashes = hash_windows(words.template, words.text, length)
                    slot_counts = (
                        words.role[starts[:, None] + np.arange(length)] > PRONOUN
                    ).sum(axis=1)
                    is_eligible = (lengths[words.text[starts]] == length) & (
                        2 * slot_counts <= length
                    )
                    starts = starts[is_eligible]
                    hashes = hashes[is_eligible]
                    yield _build_window_batch(
                        batch[rows],
                        words,
                        starts,
                        hashes,
                        length,
                        item_words=word_counts[words.text[starts]],
                        roles=_to_window_lists(
                            words.role.view(np.int8), starts, length
                        ),
                    )


def _candidate_windows(
    canonicalise: Canonicaliser,
    lengths: Sequence[int],
    known: _WindowBloomFilter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row with a null window per document, plus the windows that pass the Bloom filter."""
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "window": pa.nulls(len(batch), pa.int64()),
                "position": np.arange(len(batch)),
                "fills": pa.nulls(len(batch), pa.list_(pa.int64())),
            }
        )
        for rows, texts in blocks(batch["text"]):
            words = canonicalise(texts)
            template = words.template
            for length in lengths:
                starts, literal_hashes = hash_windows(words.value, words.text, length)
                _, template_hashes = hash_windows(template, words.text, length)
                for hashes, is_new in (
                    (literal_hashes, True),
                    (template_hashes, template_hashes != literal_hashes),
                ):
                    if (is_candidate := known.may_hold(hashes) & is_new).any():
                        yield _build_window_batch(
                            batch[rows],
                            words,
                            starts[is_candidate],
                            hashes[is_candidate],
                            length,
                        )


def _build_window_batch(
    source_batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    hashes: np.ndarray,
    length: int,
    **extra_columns: Sequence,
) -> pa.RecordBatch:
    row_indices = words.text[starts]
    return pa.record_batch(
        {
            **{
                name: source_batch[name].take(row_indices)
                for name in source_batch.schema.names
                if name != "text"
            },
            **extra_columns,
            "window": hashes.view(np.int64),
            "position": starts - np.searchsorted(words.text, row_indices),
            "fills": _to_window_lists(words.value.view(np.int64), starts, length),
        }
    )


def _to_window_lists(
    values: np.ndarray, starts: np.ndarray, length: int
) -> pa.ListArray:
    offsets = np.arange(len(starts) + 1) * length
    return pa.ListArray.from_arrays(
        offsets, values[starts[:, None] + np.arange(length)].ravel()
    )
