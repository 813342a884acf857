"""Entry points that run the marts and reports on a folder of Parquet tables.

Jobs that persist results write to the warehouse at ``output``, which defaults to a new temporary warehouse.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import REPORT_MONTH
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.marts import monthly, publish, regions, reports
from tillhouse.operators.staging import staging_scope
from tillhouse.sales import Sales
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.warehouse import Warehouse


def best_sellers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by units sold per month and delivery state."""
    return monthly.best_sellers_by_state(Sales.in_folder(spark, folder))


def brand_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each brand's monthly sales with its target."""
    return monthly.brand_performance(Sales.in_folder(spark, folder))


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly orders, revenue, average order value, cancellation rate, distinct products and units."""
    return monthly.sales_kpis(Sales.in_folder(spark, folder))


def cancellation_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cancelled orders, lines and value by month, state and brand."""
    return monthly.cancellation_analysis(Sales.in_folder(spark, folder))


def category_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute units and revenue per category and month, with period-over-period change."""
    return monthly.category_variation(Sales.in_folder(spark, folder))


def regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, revenue and distinct product and brand counts by month and state."""
    return monthly.regional_sales(Sales.in_folder(spark, folder))


def order_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue at state and national level, counting each order once."""
    return monthly.order_revenue_by_state(Sales.in_folder(spark, folder))


def brand_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each brand's revenue from its active order lines with its target."""
    return monthly.brand_line_revenue(Sales.in_folder(spark, folder))


def top_products_by_region(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """Return the top products per month and region, with their overall rank for the month."""
    return regions.top_products_by_region(Sales.in_folder(spark, folder), places)


def top_products_states_merged(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """Return the top products per month and region, aggregated across states, with their national rank."""
    return regions.top_products_states_merged(Sales.in_folder(spark, folder), places)


def regional_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return every region ranking entry with its share of the region's monthly units."""
    shares = regions.regional_share(Sales.in_folder(spark, folder))
    return shares.select(
        *regions.REGION_MONTH_KEYS,
        "uf",
        "id_produto",
        "ranking",
        regions.UNITS,
        "participacao_pct",
    )


def top_with_state(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Return the top-ranked entries per month and region, including each entry's state."""
    return reports.top_with_state(
        regions.region_ranking(Sales.in_folder(spark, folder), places), places
    )


def region_month_top(
    spark: SparkSession,
    folder: str,
    month: date = REPORT_MONTH,
    region: str = "Sudeste",
    places: int = 10,
) -> DataFrame:
    """Return the top-ranked entries for the given region and month."""
    ranking = regions.region_ranking(
        Sales.in_folder(spark, folder).in_months(month), places
    )
    return reports.region_month_top(ranking, month, region, places)


def product_trajectory(
    spark: SparkSession, folder: str, name_substring: str = "Zuvaxi"
) -> DataFrame:
    """Return monthly rank, units and regional share for products whose name contains ``name_substring``."""
    return reports.product_trajectory(
        regions.regional_share(Sales.in_folder(spark, folder)), name_substring
    )


def compare_regions(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH, places: int = 5
) -> DataFrame:
    """Return each region's top-ranked entries for the given month."""
    ranking = regions.region_ranking(
        Sales.in_folder(spark, folder).in_months(month), places
    )
    return reports.compare_regions(ranking, month, places)


def national_best_sellers(
    spark: SparkSession, folder: str, places: int = 10, region_count: int = 5
) -> DataFrame:
    """Return product names ranked in the top ``places`` in exactly ``region_count`` regions in a month."""
    ranking = regions.region_ranking(Sales.in_folder(spark, folder), places)
    return reports.national_best_sellers(ranking, places, region_count)


def state_month_top(
    spark: SparkSession,
    folder: str,
    month: date = REPORT_MONTH,
    state: str = "SP",
    places: int = 5,
) -> DataFrame:
    """Return the best sellers for the given state and month."""
    sales = (
        Sales.in_folder(spark, folder)
        .in_months(month)
        .of_orders(F.col("sgl_uf_entrega") == state)
    )
    return reports.state_month_top(
        monthly.best_sellers_by_state(sales, places), month, state, places
    )


def yearly_top_products(
    spark: SparkSession, folder: str, year: int = REPORT_MONTH.year, limit: int = 10
) -> DataFrame:
    """Return the year's best-selling product names and the number of states each sold in."""
    sales = Sales.in_folder(spark, folder).in_months(date(year, 1, 1), 12)
    return reports.yearly_top_products(monthly.units_by_state(sales), year, limit)


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly time series of revenue, average order value and cancellation rate."""
    return reports.kpi_trend(sales_kpis(spark, folder))


def brands_on_target(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the brands that met their target in the given month, highest attainment first."""
    sales = Sales.in_folder(spark, folder)
    # The calendar table defines which dates belong to the month. It has one row per day, so the collect is small.
    month_calendar = sales.tables["calendario"].where(
        (F.col("ano") == month.year) & (F.col("mes") == month.month)
    )
    dates = [row.data for row in month_calendar.select("data").collect()]
    performance = monthly.brand_performance(sales.of_orders(F.col("data").isin(dates)))
    return reports.brands_on_target(performance, month.year, month.month)


def brands_below_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return every brand and month with sales below target, lowest attainment first."""
    return reports.brands_below_target(brand_performance(spark, folder))


@staging_scope()
def publish_refined_marts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the six marts, returning each one's status, row count and control total."""
    sales = publish.prepare_shared_sales(Sales.in_folder(spark, folder))
    return create_literal_df(
        spark,
        publish.publish_marts(Warehouse.at(spark, output), sales),
        publish.PUBLISH_RESULT_SCHEMA,
    )


def refresh_region_ranking(
    spark: SparkSession, folder: str, output: str | None = None, refresh: bool = True
) -> DataFrame:
    """Return the stored region ranking, computing it first if it is missing or ``refresh`` is set."""
    load_ranking = (
        publish.refresh_region_ranking if refresh else publish.stored_region_ranking
    )
    return load_ranking(
        Warehouse.at(spark, output), Sales.in_folder(spark, folder)
    ).select(*regions.RANKING_COLUMNS)


def publish_ranking_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    month: date = REPORT_MONTH,
    region: str = "Sudeste",
    name_substring: str = "Zuvaxi",
) -> DataFrame:
    """Write the region ranking by month, publish reports from it, and return their row counts and control totals."""
    warehouse = Warehouse.at(spark, output)
    publish.refresh_region_ranking(warehouse, Sales.in_folder(spark, folder))
    report_summaries = publish.publish_ranking_reports(
        warehouse, month, region, name_substring
    )
    return create_literal_df(spark, report_summaries, publish.REPORT_SCHEMA)


def refresh_changed_months(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Return the cancellation mart after refreshing months with order updates received at or after ``since``."""
    warehouse = Warehouse.at(spark, output)
    sales = Sales.in_folder(spark, folder)
    mart = publish.CANCELLATIONS
    updates = sales.tables["pedido_alteracao"].where(
        F.col("recebido_em") >= timestamp_ntz_literal(since)
    )
    refreshed_months = publish.refresh_mart_incrementally(
        warehouse, mart, sales, updates
    )
    return (
        warehouse.refined(mart.table)
        .read()
        .withColumn("reprocessado", F.col("mes_ano").isin(refreshed_months))
    )
