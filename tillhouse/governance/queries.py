"""Entry points for running the governance jobs on a folder of Parquet tables.

Each job writes its result to the warehouse at ``output``, which defaults to a new temporary warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_TIME
from tillhouse.governance import audit, deliveries, dictionary, pseudonyms
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse


def pseudonymize_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the mapping from each customer id to the pseudonym used in their orders."""
    return pseudonyms.publish_pseudonyms(
        Warehouse.at(spark, output), ParquetFolder(spark, folder)["cliente_pii"]
    )


def data_dictionary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each stored column's description, non-null count and an example value that exposes no PII."""
    entries = dictionary.data_dictionary(ParquetFolder(spark, folder))
    return (
        Warehouse.at(spark, output)
        .trusted(dictionary.DICTIONARY)
        .replace(entries)
        .read()
    )


def load_metrics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute and upsert the delivery volume and error rate per table and day."""
    metrics = deliveries.delivery_metrics(ParquetFolder(spark, folder)["carga_csv"])
    return deliveries.upsert_metrics(Warehouse.at(spark, output), metrics)
