import random

import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    without_broadcasts,
)
from tillhouse.llm import decontamination
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    remove_contaminated,
)
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.sources.literal import create_literal_df

# A synthetic question with placeholders for names, quantities and units.
QUESTION_TEMPLATE = "{} bought {} {} of rice and gave {} {} of it to {}. How much rice does {} have left in her bag now?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Maria", 12, "kg", 5, "kg", "Tom", "Maria")


def benchmark(spark, texts):
    return create_literal_df(
        spark, list(enumerate(texts, 100)), "item_id long, text string"
    )


@pytest.fixture
def joined(monkeypatch):
    """Record the number of n-gram pairs joined by each contamination scan in the test."""
    original_leaks = decontamination._leaks
    counts = []

    def leaks_spy(matches, overlap):
        counts.append(matches.count())
        return original_leaks(matches, overlap)

    monkeypatch.setattr(decontamination, "_leaks", leaks_spy)
    return counts


def test_flags_reparameterised_questions_only_with_consistent_substitutions(spark):
    verbatim = (True, False)
    reparameterised = (True, True)
    clean = (False, False)
    cases = [
        (ORIGINAL_QUESTION, verbatim),
        (ORIGINAL_QUESTION.upper().replace(" ", "\n "), verbatim),
        (ORIGINAL_QUESTION.title(), verbatim),
        (
            QUESTION_TEMPLATE.format(
                "Omar", "1,250.5", "pounds", "nine", "pounds", "Li", "Omar"
            ).replace("her", "his"),
            reparameterised,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Maria", 7, "cups", 2, "cups", "Tom", "Maria"
            ).lower(),
            reparameterised,
        ),
        (
            QUESTION_TEMPLATE.format("Omar", 3, "feet", 1, "foot", "Li", "Omar"),
            reparameterised,
        ),
        (QUESTION_TEMPLATE.format("Omar", 7, "kg", 2, "kg", "Li", "Zoe"), clean),
        (QUESTION_TEMPLATE.format("Omar", 7, "kg", 2, "kg", "Omar", "Omar"), clean),
        (QUESTION_TEMPLATE.format("Omar", 7, "kg", 2, "hours", "Li", "Omar"), clean),
        ("How much rice does Maria have left in the store?", clean),
    ]
    docs = documents(
        spark,
        [f"{generate_text(50, 1)}. {text} {generate_text(50, 2)}" for text, _ in cases],
    )
    rows = (
        detect_contamination(
            docs, benchmark(spark, [generate_text(30, 3), ORIGINAL_QUESTION])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.contaminated, row.reparameterised) for row in rows] == [
        expected for _, expected in cases
    ]
    assert {(row.item_id, row.coverage, row.leaked_items) for row in rows} == {
        (101, 1.0, 1),
        (None, 0.0, 0),
    }


def test_requires_consistent_number_substitutions_unless_free_numbers_is_set(spark):
    benchmark_df = benchmark(
        spark, [QUESTION_TEMPLATE.format("Maria", 5, "kg", 5, "kg", "Tom", "Maria")]
    )
    docs = documents(
        spark,
        [
            QUESTION_TEMPLATE.format("Omar", 7, "kg", quantity, "kg", "Li", "Omar")
            for quantity in (7, 2)
        ],
    )
    assert collect_by_id(detect_contamination(docs, benchmark_df), "contaminated") == {
        0: True,
        1: False,
    }
    assert remove_contaminated(
        docs, benchmark_df, OverlapConfig(free_numbers=True)
    ).isEmpty()


def test_handles_multiple_variants_per_document_and_short_items(spark):
    first = QUESTION_TEMPLATE.format("Omar", 7, "kg", 2, "kg", "Li", "Omar")
    second = QUESTION_TEMPLATE.format("Ann", 9, "oz", 3, "oz", "Bo", "Ann")
    docs = documents(
        spark,
        [
            f"{first} {second}",
            "Q: what is 17 times 3 squared?",
            "Yes, it is.",
            "what is 17 times",
        ],
    )
    benchmark_df = benchmark(
        spark,
        [
            ORIGINAL_QUESTION,
            ORIGINAL_QUESTION,
            "What is 6 times 7 squared?",
            "Yes, it is.",
        ],
    )
    assert collect_by_id(detect_contamination(docs, benchmark_df), "item_id") == {
        0: 100,
        1: 102,
        2: None,
        3: None,
    }


def test_partial_overlaps_match_brute_force_without_broadcasts(spark):
    rng = random.Random(2)
    items = [generate_text(length, length) for length in (9, 15, 30, 60)]
    texts = []
    for doc_id in range(120):
        words = rng.choice(items).split()
        excerpts = [
            " ".join(words[start : start + rng.randint(4, 14)])
            for start in rng.sample(range(len(words)), 2)
        ]
        texts.append(f" {generate_text(5, -doc_id)} ".join(["", *excerpts, ""]))

    def is_contaminated(text, item):
        words = item.split()
        starts = [
            start
            for start in range(len(words) - 7)
            if f" {' '.join(words[start:start + 8])} " in text
        ]
        covered_positions = {start + offset for start in starts for offset in range(8)}
        return len(covered_positions) >= min(13, 0.7 * len(words))

    expected = [
        doc_id
        for doc_id, text in enumerate(texts)
        if not any(is_contaminated(text, item) for item in items)
    ]
    with without_broadcasts(spark):
        assert (
            sorted(
                collect_by_id(
                    remove_contaminated(
                        documents(spark, texts), benchmark(spark, items)
                    ),
                    "lang",
                )
            )
            == expected
        )
    assert 60 < len(expected) < 115


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, samples):
    sf_dir = samples("sf0.01")
    items = [
        " ".join(row.text.lower().split())
        for row in read_table(spark, sf_dir, "benchmark").collect()
    ]
    texts = collect_by_id(read_table(spark, sf_dir, "documents"), "text")
    expected = {
        doc_id: any(map(" ".join(text.lower().split()).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(benchmark_contamination(spark, sf_dir), "contaminated")
        == expected
    )
    assert any(expected.values())


def test_handles_edge_cases_and_empty_input(
    spark, odd_documents, odd_rows, no_documents
):
    leaked_texts = [
        odd_rows[7][1],
        odd_rows[9][1],
        " ".join(odd_rows[-1][1].split()[-20:]),
    ]
    benchmark_df = create_literal_df(
        spark,
        [(None, text) for text in [None, "", *leaked_texts]],
        "item_id long, text string",
    )
    rows = detect_contamination(odd_documents, benchmark_df).collect()
    assert len(rows) == len(odd_rows)
    assert sorted((row.doc_id for row in rows if row.contaminated), key=str) == [
        7,
        2**63 - 1,
        None,
    ]
    clean_df = remove_contaminated(odd_documents, benchmark_df)
    assert (
        clean_df.schema == odd_documents.schema
        and clean_df.count() == len(odd_rows) - 3
    )
    assert remove_contaminated(odd_documents, benchmark(spark, [])).count() == len(
        odd_rows
    )
    assert detect_contamination(no_documents, benchmark_df).collect() == []


def test_common_phrases_count_towards_coverage_without_join_explosion(
    spark, monkeypatch, joined
):
    # Synthetic exam questions: 40 share a ten-word stem, and 20 share a preamble long enough to count as contamination.
    stem = "which of the following is the most likely cause of"
    preamble = generate_text(14, 99)
    questions = [(i or None, f"{stem} {generate_text(20, i)}") for i in range(40)]
    questions += [(i, f"{preamble} {generate_text(20, i)}") for i in range(40, 60)]
    benchmark_df = create_literal_df(spark, questions, "item_id long, text string")
    docs = documents(
        spark,
        [
            (None, questions[0][1]),
            (1, f"{stem} {generate_text(3, 1)}"),
            (2, f"{stem} {generate_text(2, 2)}"),
            (3, f"{stem} {generate_text(9, 3, 'bb')} {generate_text(8, 3)}"),
            (4, preamble),
            *((i, f"{stem} {generate_text(20, i, 'bb')}") for i in range(5, 205)),
        ],
    )
    with without_broadcasts(spark):
        results = set(detect_contamination(docs, benchmark_df).collect())
    monkeypatch.setattr(decontamination, "_STOCK_PHRASE_USES", len(questions))
    assert results == set(detect_contamination(docs, benchmark_df).collect())
    assert {
        row.doc_id: (row.leaked_items, row.coverage)
        for row in results
        if row.contaminated
    } == {
        None: (1, 1.0),
        1: (1, 13 / 30),
        3: (1, 18 / 30),
        4: (20, 14 / 34),
    }
    assert joined[0] < 200 and joined[1] > 24_000


def test_duplicate_items_are_all_counted_but_joined_once(spark, joined):
    docs = documents(spark, [generate_text(20, 1)] * 100 + [generate_text(20, 2)])
    results = detect_contamination(
        docs, benchmark(spark, [generate_text(20, 3)] + [generate_text(20, 1)] * 300)
    ).collect()
    assert {row.doc_id: (row.item_id, row.leaked_items) for row in results} == {
        **dict.fromkeys(range(100), (101, 300)),
        100: (None, 0),
    }
    assert joined == [100 * 13]
