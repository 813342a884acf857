import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, documents, generate_text
from tillhouse.llm.token_counting import WORDS, Tokenizer
from tillhouse.llm.token_totals import TokenTotals
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.warehouse import StoredTable

CHANGE_COLUMNS = "doc_id long, text string, lang string, source string, deleted boolean, revision int"


def figures(totals):
    rows = totals.read().collect()
    assert all(
        row.tokens == row.inserted_tokens + row.revised_tokens + row.deleted_tokens
        for row in rows
    )
    return {
        (row.source, row.lang): (row.documents, row.tokens)
        for row in rows
        if row.documents or row.tokens
    }


def compute_expected_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source, *_ in rows:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len((text or "").split())
    return {
        group_key: (count, token_counts[group_key])
        for group_key, count in doc_counts.items()
    }


def test_incremental_totals_match_full_recount_after_each_batch_and_replay(
    spark, tmp_path
):
    rng, latest_by_id = random.Random(3), {}
    for batch_id in range(3):
        changes = [
            (
                rng.randrange(40),
                generate_text(rng.randint(0, 9), revision),
                rng.choice(["aa", None]),
                rng.choice("xyz"),
                rng.random() < 0.3,
                revision,
            )
            for revision in range(50)
        ]
        latest_by_id |= {change[0]: change for change in changes}
        totals = TokenTotals(spark, str(tmp_path), [WORDS])
        for commit_batch_id in (batch_id, batch_id, 0):
            totals.commit(
                create_literal_df(spark, changes[::-1], CHANGE_COLUMNS), commit_batch_id
            )
        assert figures(totals) == compute_expected_totals(
            change for change in latest_by_id.values() if not change[4]
        )


def test_deltas_are_tracked_by_change_type_and_interrupted_batch_is_applied_once(
    spark, tmp_path, monkeypatch
):
    totals = TokenTotals(spark, str(tmp_path), [WORDS])
    totals.commit(documents(spark, ["a b c", "d e", "f"]), 0)
    changes_df = create_literal_df(
        spark,
        [
            (0, "a", "aa", "web", False, 1),
            (1, "tied with its deletion", "aa", "web", False, 1),
            (1, None, None, None, True, 1),
            (9, None, None, None, True, 1),
        ],
        CHANGE_COLUMNS,
    )
    original_append = StoredTable.append

    def fail_on_totals_append(table, *args, **kwargs):
        if table.folder.endswith("totals"):
            raise InterruptedError
        return original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", fail_on_totals_append)
        totals.commit(changes_df, 1)
    assert figures(totals) == {("web", "aa"): (3, 6)}
    with pytest.raises(ValueError, match="batch 1 must be committed"):
        totals.commit(changes_df, 2)
    totals.commit(changes_df, totals.next_batch)
    assert tuple(totals.read().first()) == ("web", "aa", "words", 2, 2, 2, 6, -2, -2)


def test_all_vocabulary_formats_count_tokens_in_full_texts(spark):
    texts = [
        "",
        "Hello world",
        "<|endoftext|> größer 😀\n\n  x",
        generate_text(70_000, 1),
        " " * 1_100_000 + "x",
    ]
    docs_df = documents(spark, texts, partitions=1)
    tiktoken_counts, json_counts, sentencepiece_counts = (
        collect_by_id(
            docs_df.withColumn(
                "tokens", Tokenizer.from_file(filename).count(F.col("text"))
            ),
            "tokens",
        )
        for filename in (
            "byte_bpe_50k.tiktoken",
            "byte_bpe_50k.json",
            "piece_bpe_32k.model",
        )
    )
    assert tiktoken_counts == json_counts
    assert (
        tiktoken_counts[0],
        tiktoken_counts[1],
        sentencepiece_counts[0],
        sentencepiece_counts[1],
    ) == (0, 2, 0, 2)


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, odd_rows, no_documents
):
    totals = TokenTotals(
        spark,
        None,
        [WORDS, Tokenizer("characters", lambda text: F.length(text).cast("long"))],
    )
    totals.commit(no_documents, 0)
    assert totals.read().isEmpty()
    totals.commit(odd_documents, 1)
    longest_by_id = {
        row[0]: row
        for row in sorted(odd_rows, key=lambda row: len((row[1] or "").encode()))
        if row[0]
    }
    texts = [
        row[1] or ""
        for row in [
            *longest_by_id.values(),
            *(row for row in odd_rows if row[0] is None),
        ]
    ]
    assert dict(totals.read().groupBy("tokenizer").sum("tokens").collect()) == {
        "words": sum(len(text.split()) for text in texts),
        "characters": sum(map(len, texts)),
    }
