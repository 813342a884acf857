from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import is_jvm_only, without_broadcasts
from tillhouse.llm.joins import filter_documents, document_key, join_by_id
from tillhouse.operators.staging import stage


def count_shuffled_text_rows(node):
    """Count the rows written by all shuffles in an executed plan that include the ``text`` column."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_text_rows(node.plan())
    shuffles_text = node.nodeName() == "Exchange" and "text" in list(
        node.schema().fieldNames()
    )
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )
    return rows_written + sum(
        count_shuffled_text_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.mark.parametrize(
    "how, expected", [("left_anti", 19_000), ("left_semi", 1_000), ("inner", 1_000)]
)
def test_non_broadcast_join_shuffles_few_unmatched_text_rows(spark, how, expected):
    docs = stage(
        spark.range(20_000).select(
            F.col("id").alias("doc_id"), F.hex("id").alias("text")
        )
    )
    keys_df = docs.where(F.col("doc_id") % 20 == 0).select(*document_key())
    with without_broadcasts(spark):
        joined_df = (
            join_by_id(docs, keys_df)
            if how == "inner"
            else filter_documents(docs, keys_df, how)
        )
        assert len(joined_df.collect()) == expected
    assert (
        1_000
        <= count_shuffled_text_rows(joined_df._jdf.queryExecution().executedPlan())
        < 1_200
    )
    assert is_jvm_only(joined_df)


@pytest.mark.parametrize("chosen", ["doc_id in (1, 5) or lang = 'cc'", "true", "false"])
def test_non_broadcast_semi_and_anti_joins_split_edge_case_rows_exactly(
    spark, odd_documents, no_documents, chosen
):
    is_selected = F.coalesce(F.expr(chosen), F.lit(False))
    keys_df = odd_documents.where(is_selected).select(*document_key())
    with without_broadcasts(spark):
        for how, predicate in (("left_semi", is_selected), ("left_anti", ~is_selected)):
            filtered_df = filter_documents(odd_documents, keys_df, how)
            assert filtered_df.dtypes == odd_documents.dtypes
            assert Counter(filtered_df.collect()) == Counter(
                odd_documents.where(predicate).collect()
            )
        assert filter_documents(no_documents, keys_df, "left_anti").collect() == []
