"""Read the retail tables from a folder of Parquet datasets."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import OPTIONAL_TABLES, SPECS
from tillhouse.operators.sizing import scale_initial_partitions
from tillhouse.session import apply_session_defaults
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.literal import create_literal_df


class TableSource(Protocol):
    """A source of retail tables indexed by name, such as a `ParquetFolder`, a warehouse, a database or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class ParquetFolder:
    """A read-only source backed by a folder with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_session_defaults(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        spec = SPECS[name]
        if spec in OPTIONAL_TABLES and not self.find(name):
            return create_literal_df(self.spark, [], spec.schema)
        return scale_initial_partitions(
            self.spark.read.schema(spec.schema).parquet(f"{self.folder}/{name}.parquet")
        )

    def find(self, name: str) -> str | None:
        """Return the fully qualified path of a table's data, or None if it doesn't exist."""
        fs = HadoopFileSystem(self.spark, self.folder)
        path = f"{self.folder}/{name}.parquet"
        return fs.absolute(path) if fs.exists(path) else None

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        reader = self.spark.readStream.schema(SPECS[name].schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file source rejects a plain path to a single file, but accepts a glob pattern that matches one.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
