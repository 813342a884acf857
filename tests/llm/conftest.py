"""Fixtures for edge-case documents and an empty corpus."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, documents, generate_text


@pytest.fixture(scope="session")
def odd_rows():
    return [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, " \t\n", "aa", None),
        (4, "?! 12 😀", None, "web"),
        (5, generate_text(60, 5), "aa", "web"),
        (5, generate_text(60, 5), "aa", "web"),
        (6, generate_text(60, 5), "aa", "books"),
        (7, generate_text(50, 7, "bb"), "bb", "books"),
        (7, generate_text(50, 8, "bb"), "bb", "books"),
        (None, generate_text(40, 9), "aa", "web"),
        (None, generate_text(40, 10, "cc"), "cc", None),
        (-(2**63), "ka", "aa", "web"),
        (2**63 - 1, generate_text(70_000, 11), "aa", "books"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    documents(spark, odd_rows).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
