"""Materialization of intermediate results, so they are computed once and reused."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import scratch_root
from tillhouse.sources.files import TemporaryFolder

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("staging scope")


def stage(
    rows: DataFrame, under: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to the shared scratch folder as Parquet and return a DataFrame that reads them back.

    Unlike a cache, the staged copy survives executor loss. It also allows column pruning and gives
    Spark an accurate size for broadcast decisions.

    ``under`` overrides the parent folder, for data that must stay in a restricted location.
    ``reader`` is the session used to read the result, and defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    folder = TemporaryFolder(spark, under or scratch_root(spark))
    _SCOPE.get([]).append(folder)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged in a block or decorated function on exit, rather than at application shutdown."""
    folders: list[TemporaryFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()
