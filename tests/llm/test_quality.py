import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    without_broadcasts,
)
from tillhouse.llm import quality
from tillhouse.llm.corpus import is_held_out, read_table
from tillhouse.llm.linear_models import fit_hinge
from tillhouse.llm.queries import quality_scores
from tillhouse.sources.literal import create_literal_df


def labels(spark, rows):
    return create_literal_df(spark, list(rows), "doc_id long, quality int")


def corpus(seeds):
    """Generate synthetic texts and quality labels. Every third text is all-caps spam or a single repeated word."""
    corruptions = (
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text.split()[0]} " * 40,
    )
    texts = [
        (
            generate_text(40, seed)
            if seed % 3
            else corruptions[seed % 2](generate_text(40, seed))
        )
        for seed in seeds
    ]
    return texts, [int(seed % 3 > 0) for seed in seeds]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    indicators = rng.random((60, 12)) < 0.4
    scales = rng.normal(size=12)
    classes = rng.integers(0, 2, 60)
    weights, bias = fit_hinge(
        [np.flatnonzero(row) for row in indicators], classes, scales, 0.5, 1e-7, 5000
    )
    features = indicators * scales
    features = np.c_[
        features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-12),
        np.ones(60),
    ]

    def loss(params):
        return (
            params @ params / 2
            + 0.5 * np.maximum(1 - (2 * classes - 1) * (features @ params), 0).sum()
        )

    fitted_params = np.r_[weights, bias]
    assert all(
        loss(fitted_params)
        <= loss(fitted_params + rng.normal(scale=0.01, size=13)) + 1e-6
        for _ in range(500)
    )


def test_log_count_ratios_use_all_labels_when_training_sample_is_capped(spark):
    texts, classes = corpus(range(150))
    model = quality.train(
        documents(spark, texts), labels(spark, enumerate(classes)), max_examples=60
    )
    counts = np.zeros((2, quality.FEATURES))
    for text, label in zip(texts, classes):
        counts[label, quality.ngram_indicators([text])[1]] += 1
    np.testing.assert_allclose(model.ratios, quality.log_count_ratios(counts))

    test_texts, expected = corpus(range(1000, 1060))
    assert collect_by_id(
        quality.with_quality(documents(spark, test_texts), model), "predicted"
    ) == dict(enumerate(expected))
    with without_broadcasts(spark):
        reversed_df = documents(spark, texts[::-1], partitions=1)
        retrained_model = quality.train(
            reversed_df, labels(spark, enumerate(classes[::-1])), max_examples=60
        )
    np.testing.assert_array_equal(retrained_model.weights, model.weights)


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, samples, tmp_path
):
    data_dir = samples("sf0.01")
    labels_df = read_table(spark, data_dir, "labels")
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scores_df = quality_scores(spark, data_dir)
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    assert (
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        > 0.95
    )
    assert collect_by_id(
        quality_scores(spark, str(tmp_path)), "score"
    ) == collect_by_id(scores_df, "score")


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, odd_rows, no_documents
):
    edge_case_labels_df = labels(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, 0),
            (4, 1),
            (5, 1),
            (5, 1),
            (6, None),
            (7, 1),
            (None, 1),
            (3, 9),
        ],
    )
    model = quality.train(odd_documents, edge_case_labels_df)
    scored_rows = quality.with_quality(odd_documents, model).drop("text").collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(odd_rows) and all(
        0 <= row.score <= 1 and row.quality == "own" for row in scored_rows
    )
    assert scores[1] == scores[2] < quality.THRESHOLD < scores[5] == scores[6]
    filtered_df = quality.filter_by_quality(odd_documents, model)
    assert filtered_df.schema == odd_documents.schema and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )

    untrained_model = quality.train(no_documents, edge_case_labels_df)
    assert list(
        set(
            collect_by_id(
                quality.with_quality(odd_documents, untrained_model), "score"
            ).values()
        )
    ) == pytest.approx([0.5])
    assert quality.with_quality(no_documents, model).collect() == []
    positive_only_model = quality.train(odd_documents, labels(spark, [(5, 1)]))
    assert quality.filter_by_quality(odd_documents, positive_only_model).count() == len(
        odd_rows
    )
