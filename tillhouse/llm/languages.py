"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1/-1 values. A trigram is encoded by rotating each letter vector by its
position and multiplying the results (binding). A text or language is encoded by summing its trigram vectors
(bundling), and each text is assigned the language with the highest cosine similarity. Trigrams are weighted by the
square root of their count, so that repeated words and duplicated documents don't dominate a profile.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import clean_text, temp_column_name
from tillhouse.llm.text_blocks import (
    blocks,
    map_character_properties,
    code_points,
    folded,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Each trigram is packed into one integer, using this many bits per letter.
_GRAM, _LETTER_BITS = 3, 21
_WORD_SEPARATOR = ord(" ")
# Chunk sizes that limit the count and vector matrices each task holds in memory.
_TEXTS_AT_ONCE = 32
_TEXTS_COUNTED_AT_ONCE = 128
_GRAMS_AT_ONCE = 128


def trigram_counts(
    texts: Sequence[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams in ``texts`` and a count matrix with one row per group in ``group_ids``.

    Counting is case-insensitive, and consecutive non-letter characters collapse into a single separator.
    """
    points, text_ids = code_points(texts)
    (letters,) = map_character_properties(points, _normalise_character)
    keep_mask = np.r_[
        True,
        (letters[1:] != _WORD_SEPARATOR)
        | (letters[:-1] != _WORD_SEPARATOR)
        | (text_ids[1:] != text_ids[:-1]),
    ]
    letters = letters[keep_mask].astype(np.int64)
    text_ids = text_ids[keep_mask]
    in_same_text = text_ids[:-2] == text_ids[2:]
    packed = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    encoded = pa.array(packed[in_same_text]).dictionary_encode()
    shape = (int(group_ids.max()) + 1, len(encoded.dictionary))
    flat_idx = (
        group_ids.astype(np.int64).take(text_ids[2:][in_same_text]) * shape[1]
        + encoded.indices.to_numpy()
    )
    return encoded.dictionary.to_numpy(), np.bincount(
        flat_idx, minlength=shape[0] * shape[1]
    ).reshape(shape)


@dataclass(frozen=True)
class Hyperspace:
    """Random letter vectors stored as bits: 0 encodes +1 and 1 encodes -1, so binding is an XOR."""

    dimensions: int = 2048
    seed: int = 0

    def letter_bits(self, letter: int) -> np.ndarray:
        random_bytes = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            -(-self.dimensions // 8)
        )
        return np.unpackbits(
            np.frombuffer(random_bytes, np.uint8), count=self.dimensions
        )

    def bundle(
        self, trigrams: np.ndarray, counts: np.ndarray, dtype: type = np.float32
    ) -> np.ndarray:
        """Return one vector per row of ``counts``. Integer weights make the result independent of summation order."""
        weights = np.rint(4 * np.sqrt(counts, dtype=dtype))
        letter_ids = (
            trigrams >> _LETTER_BITS * np.arange(_GRAM)[:, None]
            & (1 << _LETTER_BITS) - 1
        )
        alphabet, letter_ids = np.unique(letter_ids, return_inverse=True)
        letter_vectors = np.array(
            [self.letter_bits(letter) for letter in alphabet.tolist()], np.uint8
        )
        letter_vectors = letter_vectors.reshape(-1, self.dimensions)
        rotated = [
            np.packbits(np.roll(letter_vectors, pos, axis=1), axis=1)
            for pos in range(_GRAM)
        ]

        negative_sums = np.zeros((len(counts), self.dimensions), dtype)
        for start in range(0, len(trigrams), _GRAMS_AT_ONCE):
            chunk = slice(start, start + _GRAMS_AT_ONCE)
            bound = np.bitwise_xor.reduce(
                [rotated[pos][letter_ids[pos, chunk]] for pos in range(_GRAM)]
            )
            negative_sums += weights[:, chunk] @ np.unpackbits(
                bound, axis=1, count=self.dimensions
            ).astype(dtype)
        return (
            weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2.0 * negative_sums
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, each with a unit-length prototype vector."""

    space: Hyperspace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str]) -> list[dict]:
        vectors = self.space.bundle(*trigram_counts(texts, np.arange(len(texts))))
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
        return [
            (
                {
                    "lang_pred": self.languages[similarities.argmax()],
                    "score": max(float(similarities.max()), 0.0),
                }
                if self.languages and any(map(str.isalpha, text))
                else {"lang_pred": UNDETERMINED, "score": 0.0}
            )
            for text, similarities in zip(
                texts, np.round(vectors @ self.prototypes.T / norms, 9), strict=True
            )
        ]


def train(docs: DataFrame, space: Hyperspace = Hyperspace()) -> LanguageModel:
    """Build a prototype vector for each ``lang`` from the full ``text`` of its documents.

    Trigram counts are pre-aggregated in each task and then shuffled by trigram, so a dominant language causes no
    skew. Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Raises
    ``ValueError`` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        clean_text("lang").alias("lang"), clean_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    partial_sums = counts.mapInArrow(
        partial(_bundle_counts, space), "lang string, vector array<double>"
    )
    sums = (
        partial_sums.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "value")))["value"]
    )
    vectors_by_lang = dict(vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(vectors_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array(list(vectors_by_lang.values())).reshape(-1, space.dimensions)
    return LanguageModel(
        space,
        tuple(vectors_by_lang),
        prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the nearest language to the full ``text``, and ``score``, its cosine similarity floored at 0.

    Rows are classified independently, without a shuffle. Ties go to the first language in sort order. Null texts and
    texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Existing columns with these two names are overwritten; all other columns are preserved.
    """
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for _, block in blocks(texts, _TEXTS_AT_ONCE)
                for row in model.predict(block)
            ],
            result_type,
        )

    pred_col = temp_column_name()
    predicted = docs.withColumn(pred_col, predict_language(clean_text()))
    return predicted.withColumns(
        {name: F.col(pred_col)[name] for name in result_type.names}
    ).drop(pred_col)


def _normalise_character(character: str) -> int:
    return (
        folded(character)
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in blocks(batch["text"], _TEXTS_COUNTED_AT_ONCE):
            langs = batch["lang"][rows].dictionary_encode()
            trigrams, counts = trigram_counts(texts, langs.indices.to_numpy())
            lang_idx, gram_idx = nonzero = np.nonzero(counts)
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(lang_idx),
                    "gram": trigrams[gram_idx],
                    "count": counts[nonzero],
                }
            )


def _bundle_counts(
    space: Hyperspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, group in batch.to_pandas().groupby("lang"):
            vectors = space.bundle(
                group["gram"].to_numpy(), group["count"].to_numpy()[None], np.float64
            )
            yield pa.record_batch({"lang": [lang], "vector": list(vectors)})
