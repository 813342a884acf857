"""Entry points for running the analytics queries on a folder of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    breakdowns,
    campaigns,
    estimates,
    forecasts,
    risk,
    segments,
    targets,
)
from tillhouse.defaults import HOLDOUT_START, SNAPSHOT
from tillhouse.ingest.records import parse_latest_rows
from tillhouse.model import PERIOD_TARGETS
from tillhouse.sales import Sales
from tillhouse.sources.parquet import ParquetFolder


def channel_campaign_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by quarter, channel and campaign, with subtotals."""
    return breakdowns.channel_campaign_sales(Sales.in_folder(spark, folder))


def campaign_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's investment with the sales and new customers attributed to it during its period."""
    return campaigns.campaign_return(Sales.in_folder(spark, folder))


def product_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales seasonality per product and region."""
    return breakdowns.product_seasonality(Sales.in_folder(spark, folder))


def brand_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's share of orders and customers per month and state."""
    return breakdowns.brand_penetration(Sales.in_folder(spark, folder))


def cancellation_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of revenue lost to cancellations per brand and state."""
    return breakdowns.cancellation_losses(Sales.in_folder(spark, folder))


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual sales with each ingested period target."""
    sales = Sales.in_folder(spark, folder)
    return targets.target_attainment(
        sales, parse_latest_rows(sales.tables["carga_csv"], PERIOD_TARGETS)
    )


def approx_regional_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders, customers and products per month and state, including totals."""
    return estimates.estimate_regional_distinct_counts(Sales.in_folder(spark, folder))


def approx_best_sellers(
    spark: SparkSession, folder: str, share: float = 0.005
) -> DataFrame:
    """Return products with at least ``share`` of all units sold, with their unit counts."""
    return estimates.find_heavy_hitter_products(
        ParquetFolder(spark, folder)["pedido_item"], share
    )


def approx_ticket_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and state."""
    return estimates.estimate_order_value_percentiles(Sales.in_folder(spark, folder))


def approx_rfm_cut_points(
    spark: SparkSession, folder: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Estimate the quintile boundaries of customer recency, frequency and monetary value."""
    return estimates.estimate_rfm_cut_points(Sales.in_folder(spark, folder), snapshot)


def customer_clusters(
    spark: SparkSession, folder: str, snapshot: date = SNAPSHOT, clusters: int = 5
) -> DataFrame:
    """Segment customers using k-means clustering."""
    return segments.customer_clusters(
        Sales.in_folder(spark, folder), snapshot, clusters
    )


def brand_sales_trend(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2023, 1, 1),
    months: int = 24,
) -> DataFrame:
    """Fit the monthly sales trend per brand and state, and forecast one month ahead."""
    return forecasts.brand_sales_trend(
        Sales.in_folder(spark, folder), first_month, months
    )


def category_demand_forecast(
    spark: SparkSession, folder: str, start: date = HOLDOUT_START, horizon: int = 3
) -> DataFrame:
    """Forecast demand per category from ``start`` onward, alongside a naive baseline and the actuals."""
    return forecasts.category_demand_forecast(
        Sales.in_folder(spark, folder), start, horizon
    )


def cancellation_risk(
    spark: SparkSession, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Predict cancellation probability for orders from ``start`` onward, using a model trained on earlier orders."""
    return risk.cancellation_risk(Sales.in_folder(spark, folder), start)
