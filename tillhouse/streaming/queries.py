"""Entry points that run the streaming jobs on a folder of Parquet tables until all available data is processed.

Each job stores its tables and checkpoint in the warehouse at ``output``, which defaults to a new
scratch warehouse. Rerunning a job with the same ``output`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sales import Sales
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import order_files, orders, totals


def load_new_order_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load new order files and return a per-file report of records read, loaded and rejected."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output).create_layers(source)
    order_files.load_order_files(
        warehouse, source.stream("carga_csv")
    ).awaitTermination()
    return order_files.build_file_report(warehouse)


def stream_order_upserts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the stream of updates and return the current state of each order."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output)
    orders.upsert_current_orders(
        warehouse, source.stream("pedido_alteracao")
    ).awaitTermination()
    return orders.read_current_orders(warehouse)


def stream_daily_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return daily order counts, cancellations, late arrivals and revenue per state."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output)
    totals.maintain_daily_sales(warehouse, source.stream("pedido")).awaitTermination()
    return warehouse.refined(totals.DAILY_SALES_TABLE).read()


def stream_best_sellers(
    spark: SparkSession, folder: str, output: str | None = None, places: int = 10
) -> DataFrame:
    """Return the current top products by non-cancelled units for each month and state."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output)
    totals.maintain_best_sellers(
        warehouse, source.stream("pedido_item"), Sales(source), places
    ).awaitTermination()
    return warehouse.refined(totals.CURRENT_BEST_SELLERS_TABLE).read()


def stream_order_line_matching(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return daily order counts by reconciliation outcome: matched, total mismatch, no lines or orphaned lines."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output)
    orders.match_orders_and_lines(
        warehouse, source.stream("pedido"), source.stream("pedido_item")
    ).awaitTermination()
    return orders.build_matching_report(warehouse)


def stream_status_transitions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return monthly counts and wait times for order status transitions."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output)
    orders.track_status_transitions(
        warehouse, source.stream("pedido_alteracao")
    ).awaitTermination()
    return orders.build_transition_report(warehouse)


def stream_quality_monitor(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the status and error rate of five order quality checks for each load date."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output)
    totals.monitor_orders(warehouse, source.stream("pedido"), source).awaitTermination()
    return totals.read_monitor_results(warehouse)
