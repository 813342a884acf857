"""Built-in queries that produce dimension, history and fact tables from a folder of Parquet tables.

Jobs that write tables use the warehouse at ``output``, which defaults to a new scratch warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import QUARTER_ENDS, RUN_TIME, SNAPSHOT
from tillhouse.dimensions import calendar, categories, customers, fact, histories, star
from tillhouse.functions.dates import (
    ENGLISH,
    PORTUGUESE,
    format_long_date,
    timestamp_ntz_literal,
)
from tillhouse.ingest.records import parse_latest_rows
from tillhouse.model import HOLIDAYS
from tillhouse.operators.versions import VALIDITY_COLUMNS
from tillhouse.sales import Sales
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse


def label_calendar(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the stored calendar's missing labels in Portuguese and return its labels alongside English ones."""
    warehouse = Warehouse.at(spark, output).create_layers(ParquetFolder(spark, folder))
    calendar_df = calendar.label_stored_calendar(warehouse, PORTUGUESE)
    return calendar_df.select(
        "data", "descricao", format_long_date("data", ENGLISH).alias("descricao_en")
    )


def build_calendar(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    language: str = PORTUGUESE,
) -> DataFrame:
    """Write and return a calendar without gaps that covers every order date."""
    calendar_df = calendar.build_covering_calendar(
        ParquetFolder(spark, folder)["pedido"], language
    )
    return (
        Warehouse.at(spark, output)
        .refined("calendario_completo")
        .replace(calendar_df)
        .read()
    )


def sync_holidays(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the source holidays, including corrections, and flag them in the trusted calendar."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output).create_layers(source)
    calendar_df = calendar.upsert_holidays(
        warehouse, parse_latest_rows(source["carga_csv"], HOLIDAYS)
    )
    return calendar_df.select("data", *calendar.HOLIDAY_COLUMNS)


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's root, level and full path, and whether its position in the hierarchy is valid."""
    return categories.category_paths(ParquetFolder(spark, folder)["categoria"])


def category_tree_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales rolled up the category hierarchy."""
    return categories.category_tree_sales(Sales.in_folder(spark, folder))


def order_status_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the log of order status changes."""
    history = histories.order_status_history(
        ParquetFolder(spark, folder)["pedido_alteracao"]
    )
    return (
        Warehouse.at(spark, output)
        .trusted(histories.STATUS_HISTORY)
        .replace(history)
        .read()
    )


def product_price_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each product's list-price periods."""
    history = histories.product_price_history(
        ParquetFolder(spark, folder)["produto_alteracao"]
    )
    return (
        Warehouse.at(spark, output)
        .trusted(histories.PRICE_HISTORY)
        .replace(history)
        .read()
    )


def product_dimension_scd2(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Merge updates received at or after ``since`` into the product dimension, initializing it from earlier ones if absent."""
    warehouse = Warehouse.at(spark, output)
    updates = ParquetFolder(spark, folder)["produto_alteracao"]
    is_new = F.col("recebido_em") >= timestamp_ntz_literal(since)
    if not warehouse.refined(histories.PRODUCT_DIMENSION).exists():
        histories.merge_product_updates(warehouse, updates.where(~is_new))
    return histories.merge_product_updates(warehouse, updates.where(is_new))


def customer_rfm(
    spark: SparkSession, folder: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Score and segment customers by quintiles of recency, frequency and monetary value."""
    return customers.customer_rfm(Sales.in_folder(spark, folder), [snapshot])


def customer_dimension_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    snapshots: Sequence[date] = QUARTER_ENDS,
) -> DataFrame:
    """Write and return the history of each customer's score across ``snapshots``."""
    warehouse = Warehouse.at(spark, output)
    sales = Sales.in_folder(spark, folder)
    versions = customers.merge_customer_snapshots(warehouse, sales, snapshots)
    return versions.select(
        customers.CUSTOMER_KEY, *customers.SCORE_COLUMNS, *VALIDITY_COLUMNS
    )


def sales_fact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the line-level sales fact table with its natural keys, partitioned by month."""
    sales = Sales.in_folder(spark, folder)
    fact_df = fact.sales_fact(sales, sales.tables["produto_alteracao"])
    return fact.store_fact(Warehouse.at(spark, output), fact_df).read()


def publish_star_schema(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the six dimensions and the fact table, and return a summary of table sizes and foreign key references."""
    warehouse = Warehouse.at(spark, output)
    star.publish_star(warehouse, Sales.in_folder(spark, folder), run_time)
    return star.summarize_star_schema(warehouse)
