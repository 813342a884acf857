import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, documents, get_executed_plan, generate_text
from tillhouse.llm import languages
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import language_predictions


def reference_profile(texts, space):
    """Compute a normalized reference hypervector by binding and bundling one trigram at a time."""
    trigram_counts = Counter()
    for text in texts:
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        trigram_counts.update(
            normalized[start : start + 3] for start in range(len(normalized) - 2)
        )
    profile = np.zeros(space.dimensions)
    for trigram, count in trigram_counts.items():
        rotated = [
            np.roll(1.0 - 2 * space.letter_bits(ord(letter)), 2 - pos)
            for pos, letter in enumerate(trigram)
        ]
        profile += round(4 * count**0.5) * np.prod(rotated, axis=0)
    return profile / np.linalg.norm(profile)


def test_prototypes_and_scores_match_reference_implementation(spark):
    rows = [
        (i, f"{generate_text(30, i, lang).title()}, 42!", lang)
        for i, lang in enumerate(["aa", "bb", "cc"] * 4)
    ]
    space = languages.Hyperspace(dimensions=500, seed=7)
    model = languages.train(documents(spark, rows), space)
    assert model.languages == ("aa", "bb", "cc")
    for lang, prototype in zip(model.languages, model.prototypes):
        assert prototype == pytest.approx(
            reference_profile([text for _, text, label in rows if label == lang], space)
        )

    unseen_texts = [generate_text(8, 99, lang) for lang in model.languages]
    predictions_df = languages.with_language(documents(spark, unseen_texts), model)
    assert collect_by_id(predictions_df, "lang_pred") == dict(
        enumerate(model.languages)
    )
    similarities = [
        reference_profile([text], space) @ prototype
        for text, prototype in zip(unseen_texts, model.prototypes)
    ]
    assert collect_by_id(predictions_df, "score") == pytest.approx(
        dict(enumerate(similarities))
    )
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_held_out_accuracy_exceeds_threshold(spark, samples):
    sf_dir = samples("sf0.01")
    predictions_df = language_predictions(spark, sf_dir).join(
        read_table(spark, sf_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert predictions_df.where("held_out").agg(F.avg(is_correct)).first()[0] > 0.98


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    rows = [
        (0, generate_text(200, 0), "zz"),
        (1, generate_text(200, 0), "aa"),
        (2, generate_text(200, 0, "cc"), "cc"),
        (3, "123", "digits"),
    ]
    model = languages.train(documents(spark, rows))
    assert model.languages == ("aa", "cc", "zz")
    texts = [
        generate_text(20, 1),
        f"{generate_text(3000, 2)} {generate_text(9000, 3, 'cc')}",
    ]
    assert collect_by_id(
        languages.with_language(documents(spark, texts), model), "lang_pred"
    ) == {0: "aa", 1: "cc"}


def test_handles_edge_cases_and_empty_input(odd_documents, odd_rows, no_documents):
    rows = (
        languages.with_language(odd_documents, languages.train(odd_documents))
        .drop("text")
        .collect()
    )
    assert len(rows) == len(odd_rows)
    for row in rows:
        has_no_letters = row.doc_id in (1, 2, 3, 4)
        assert (row.lang_pred, row.score > 0, row["size"]) == (
            "und" if has_no_letters else row.lang,
            not has_no_letters,
            "own",
        )
    empty_model = languages.train(no_documents)
    assert set(
        collect_by_id(
            languages.with_language(odd_documents, empty_model), "lang_pred"
        ).values()
    ) == {"und"}
    assert languages.with_language(no_documents, empty_model).collect() == []
