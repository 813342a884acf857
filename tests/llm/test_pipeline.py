from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, generate_text
from tillhouse.operators.staging import stage
from tillhouse.sources.literal import create_literal_df

BENCHMARK_ITEM = generate_text(25, "item")
CLEAN_DOCS = [
    (doc_id, generate_text(80, doc_id), "aa", "abc"[doc_id % 3]) for doc_id in range(90)
]
# Synthetic cases: all-caps spam, an exact duplicate, a case and whitespace variant, and a leaked benchmark item.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(80, doc_id).upper().replace(" ", "!! "), "aa", "a")
    for doc_id in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "aa", "b"),
    (201, CLEAN_DOCS[1][1].capitalize().replace(" ", "  "), "aa", "c"),
]
CONTAMINATED_DOC = (
    300,
    f"{generate_text(60, 300)} {BENCHMARK_ITEM} {generate_text(60, 301)}",
    "aa",
    "a",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS[:60]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:20]
    ]
    documents(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    ).write.parquet(str(root / "documents.parquet"))
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(root / "labels.parquet")
    )
    create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def test_each_stage_outputs_expected_rows_and_full_run_matches(spark, folder):
    docs_df, id_counts_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    input_columns = docs_df.columns
    for _, apply in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(apply(spark, docs_df, folder))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))

    clean_ids = [row[0] for row in CLEAN_DOCS]
    assert [sorted(counts.elements()) for counts in id_counts_by_stage[:3]] == [
        [*clean_ids, 200, 201, 300],
        [*clean_ids, 300],
        clean_ids,
    ]
    # 135 equal-length documents are sampled with source weights 3:1:2, with the first source capped at 60.
    assert Counter(
        "abc"[doc_id % 3] for doc_id in id_counts_by_stage[3].elements()
    ) == {"a": 60, "b": 25, "c": 50}
    assert id_counts_by_stage[4] == id_counts_by_stage[3]
    rows = sorted(docs_df.collect())
    assert sorted(row.slot * 16 + row.shard for row in rows) == list(range(135))
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == rows


@pytest.mark.parametrize("name, apply", corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_documents, odd_rows, name, apply
):
    result_df = apply(spark, odd_documents, folder)
    assert result_df.columns[: len(odd_documents.columns)] == odd_documents.columns
    assert set() < {row[:4] for row in result_df.collect()} <= set(odd_rows)
    assert apply(spark, odd_documents.limit(0), folder).collect() == []
