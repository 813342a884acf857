"""Entry points for running data quality checks on a folder of Parquet tables.

Jobs that persist data write to the warehouse at ``output``, which defaults to a new temporary warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_TIME
from tillhouse.dimensions.star import publish_star
from tillhouse.marts import regions
from tillhouse.marts.publish import BEST_SELLERS, BRAND_PERFORMANCE, KPIS, publish_marts
from tillhouse.operators.relational import union_all
from tillhouse.operators.staging import staging_scope
from tillhouse.quality import findings, profiles, refined, report, star, trusted
from tillhouse.sales import Sales
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse


def validate_trusted_layer(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the 33 trusted layer checks, append the results to the history and return them, including failures."""
    return trusted.validate_trusted(
        Warehouse.at(spark, output), ParquetFolder(spark, folder), run_time
    ).rows


@staging_scope()
def validate_refined_layer(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the best sellers and brand performance marts, then validate the stored tables."""
    warehouse = Warehouse.at(spark, output)
    sales = Sales.in_folder(spark, folder).shared(
        "sgl_uf_entrega", "vlr_total", "qtd_produto"
    )
    publish_marts(warehouse, sales, [BEST_SELLERS, BRAND_PERFORMANCE])
    return refined.validate_refined(warehouse, sales, run_time).rows


def validate_star_schema(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the star schema, then validate its stored keys, SCD2 histories, dimension references and totals."""
    warehouse = Warehouse.at(spark, output)
    sales = Sales.in_folder(spark, folder)
    publish_star(warehouse, sales, run_time)
    return star.validate_star(warehouse, sales, run_time).rows


def quality_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Validate the trusted and refined layers, then return status counts and overall status for every run so far."""
    warehouse = Warehouse.at(spark, output)
    validate_trusted_layer(spark, folder, warehouse.root, run_time)
    validate_refined_layer(spark, folder, warehouse.root, run_time)
    return report.summarize_check_runs(warehouse.trusted(report.HISTORY_TABLE).read())


def post_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five row count metrics computed after each load."""
    return trusted.compute_post_load_profile(ParquetFolder(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values with no parent record, and the number of rows referencing each."""
    return findings.find_all_orphan_keys(ParquetFolder(spark, folder))


def field_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that fail the null, range, format or calendar checks."""
    return findings.find_field_violations(ParquetFolder(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate order and order line IDs."""
    return union_all(
        findings.find_duplicate_keys(ParquetFolder(spark, folder), table)
        for table in ("pedido", "pedido_item")
    )


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose total does not match the sum of their non-cancelled lines."""
    return findings.order_total_mismatches(Sales.in_folder(spark, folder))


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that have no order lines."""
    return findings.find_orders_without_lines(
        Sales.in_folder(spark, folder), "status", "vlr_total"
    )


def rank_integrity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the best sellers mart, then validate its stored ranks per month and state."""
    warehouse = Warehouse.at(spark, output)
    mart_table = warehouse.refined(BEST_SELLERS.table).replace(
        BEST_SELLERS.build(Sales.in_folder(spark, folder))
    )
    return refined.check_rank_integrity(mart_table.read())


def reconcile_marts_by_month(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the best sellers and KPI marts, then reconcile their monthly totals with the trusted layer."""
    warehouse = Warehouse.at(spark, output)
    sales = Sales.in_folder(spark, folder).shared(
        "sgl_uf_entrega", "vlr_total", "qtd_produto"
    )
    publish_marts(warehouse, sales, [BEST_SELLERS, KPIS])
    best_sellers, kpis = (
        warehouse.refined(mart.table).read() for mart in (BEST_SELLERS, KPIS)
    )
    return refined.reconcile_by_month(best_sellers, kpis, sales)


def ranking_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and coverage of the region ranking."""
    return profiles.ranking_profile(
        regions.region_entries(Sales.in_folder(spark, folder))
    )


def ranking_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum rank and product count per month and region."""
    return profiles.ranking_depth(
        regions.regional_share(Sales.in_folder(spark, folder))
    )


def sales_anomalies(
    spark: SparkSession, folder: str, threshold: float = 3.0
) -> DataFrame:
    """Return monthly sales per brand and state, flagged where the absolute rolling z-score exceeds ``threshold``."""
    return profiles.detect_sales_anomalies(Sales.in_folder(spark, folder), threshold)
