"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Spark computes per-class document frequencies over all labelled
texts. The binary features are scaled by the resulting log-count ratios and used to fit a hinge-loss model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import clean_text, hash_uniform
from tillhouse.llm.joins import join_by_id
from tillhouse.llm.linear_models import fit_hinge, fit_logistic, sigmoid
from tillhouse.llm.text_blocks import DIGITS, blocks, mix64, tokenize, hash_windows

THRESHOLD = 0.3

_FEATURE_BITS = 18
FEATURES = 1 << _FEATURE_BITS
_TOKEN_GRAMS = (1, 2)
_SHAPE_GRAMS = (2, 3, 4)
_CALIBRATION_STRIDE = 5


def ngram_indicators(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays.

    Features are n-grams of tokens and of word shapes. A shape encodes a word's casing and whether it repeats the
    previous word, so the model can detect all-caps text or keyword stuffing even in unseen words.
    """
    text_ids, token_hashes, forms = tokenize(texts)
    is_repeat = np.r_[False, token_hashes[1:] == token_hashes[:-1]]
    shape_hashes = np.where(
        forms >= DIGITS, mix64((2 * forms + is_repeat).astype(np.uint64)), token_hashes
    )
    pairs = []
    for sequence, ngram_sizes in (
        (token_hashes, _TOKEN_GRAMS),
        (shape_hashes, _SHAPE_GRAMS),
    ):
        for ngram_size in ngram_sizes:
            starts, hashes = hash_windows(sequence, text_ids, ngram_size)
            pairs.append(
                text_ids[starts].astype(np.int64) << _FEATURE_BITS
                | hashes.view(np.int64) & (FEATURES - 1)
            )
    sorted_pairs = np.sort(
        np.concatenate(pairs).astype(np.min_scalar_type(len(texts) << _FEATURE_BITS))
    )
    unique_pairs = sorted_pairs[np.r_[True, sorted_pairs[1:] != sorted_pairs[:-1]]]
    return (unique_pairs >> _FEATURE_BITS).astype(np.int32), (
        unique_pairs & (FEATURES - 1)
    ).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, a bias, and a linear calibration from margin to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 2.0
    intercept: float = 0.0

    def margins(
        self, text_ids: np.ndarray, features: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Compute the margin of each of ``num_texts`` texts from (text index, feature index) pairs."""
        values = self.ratios.take(features)
        norms = np.sqrt(np.bincount(text_ids, values * values, num_texts))
        dot_products = np.bincount(
            text_ids, values * self.weights.take(features), num_texts
        )
        return dot_products / np.where(norms > 0, norms, 1.0) + self.bias

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return sigmoid(
            self.slope * self.margins(*ngram_indicators(texts), len(texts))
            + self.intercept
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 15_000,
    max_entries: int = 15_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Log-count ratios are computed over all labelled texts. The SVM is fitted in a single task on a sample of at most
    ``max_examples`` distinct texts, downsampled further if the expected total feature count exceeds ``max_entries``.
    Sampling is based on a hash of the text, so the model does not depend on ids or partitioning.

    Null ids and other label values are ignored, and null text is treated as empty. Duplicate documents each count
    towards the ratios, and a document with both labels counts in both classes. Without labels, every text scores 0.5.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    examples = join_by_id(
        docs.select("doc_id", clean_text().alias("text")), valid_labels
    ).drop("doc_id")

    partial_counts = examples.mapInArrow(
        _count_features, "feature int, bad long, good long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, FEATURES + 1), np.int64)
    counts[:, totals["feature"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    counts, num_texts = counts[:, :FEATURES], counts[:, FEATURES].sum()
    if not num_texts:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0)

    sample_fraction = float(min(max_examples / num_texts, max_entries / counts.sum()))
    sampled = examples.withColumn("draw", hash_uniform(F.col("text"))).where(
        F.col("draw") <= sample_fraction
    )
    features_df = sampled.mapInArrow(
        _list_features, "draw double, quality int, features array<int>"
    ).distinct()
    fitted = (
        features_df.orderBy("draw", "quality")
        .limit(max_examples)
        .coalesce(1)
        .mapInArrow(
            partial(_fit_sample, counts, cost),
            "weights array<double>, bias double, slope double, intercept double",
        )
        .first()
    )
    return QualityModel(
        log_count_ratios(counts),
        np.array(fitted.weights),
        fitted.bias,
        fitted.slope,
        fitted.intercept,
    )


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and a binary ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``. Rows are scored independently, without a shuffle, and
    null text is treated as empty. Existing columns with these two names are overwritten; all others are preserved.
    """
    scored = docs.withColumn("score", _score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which `with_quality` would predict 1."""
    return docs.where(_score(model) >= threshold)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's smoothed good-to-bad log-count ratio. Row 0 of ``counts`` is bad and row 1 is good."""
    probabilities = (counts + 1.0) / (counts + 1.0).sum(axis=1, keepdims=True)
    return np.where(
        counts.any(axis=0), np.log(probabilities[1] / probabilities[0]), 0.0
    )


def _score(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(block) for _, block in blocks(texts)])
        )

    return quality_score(clean_text())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count texts per class and feature in one partition. The extra index ``FEATURES`` holds each class's total."""
    counts = np.zeros((2, FEATURES + 1), np.int64)
    for batch in batches:
        labels = batch["quality"].to_numpy()
        counts[:, FEATURES] += np.bincount(labels, minlength=2)
        for rows, texts in blocks(batch["text"]):
            text_ids, features = ngram_indicators(texts)
            np.add.at(
                counts.reshape(-1),
                labels[rows][text_ids] * (FEATURES + 1) + features,
                1,
            )
    nonzero = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"feature": nonzero, "bad": counts[0, nonzero], "good": counts[1, nonzero]}
    )


def _list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in blocks(batch["text"]):
            text_ids, features = ngram_indicators(texts)
            lists = pa.ListArray.from_arrays(
                np.searchsorted(text_ids, np.arange(len(texts) + 1)), features
            )
            yield pa.record_batch(
                {
                    "draw": batch["draw"][rows],
                    "quality": batch["quality"][rows],
                    "features": lists,
                }
            )


def _fit_sample(
    counts: np.ndarray, cost: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit on the full sample, then calibrate using a second model's margins on held-out examples."""
    examples, labels = [], np.zeros(0, int)
    for batch in batches:
        examples += [features.values.to_numpy() for features in batch["features"]]
        labels = np.append(labels, batch["quality"])

    def fit(indices: np.ndarray, class_counts: np.ndarray) -> QualityModel:
        ratios = log_count_ratios(class_counts)
        return QualityModel(
            ratios,
            *fit_hinge(
                [examples[index] for index in indices], labels[indices], ratios, cost
            ),
        )

    all_indices = np.arange(len(examples))
    model, holdout = (
        fit(all_indices, counts),
        all_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE],
    )
    if len(holdout):
        text_ids = np.repeat(
            np.arange(len(holdout)), [len(examples[index]) for index in holdout]
        )
        features = np.concatenate([examples[index] for index in holdout])
        train_counts = counts.copy()
        np.subtract.at(train_counts, (labels[holdout][text_ids], features), 1)
        margins = fit(np.setdiff1d(all_indices, holdout), train_counts).margins(
            text_ids, features, len(holdout)
        )
        ones = np.ones(len(holdout))
        slope, intercept = fit_logistic(
            np.c_[margins, ones],
            labels[holdout],
            ones,
            np.r_[model.slope, model.intercept],
        )
        model = replace(model, slope=slope, intercept=intercept)
    yield pa.record_batch(
        {
            name: [getattr(model, name)]
            for name in ("weights", "bias", "slope", "intercept")
        }
    )
