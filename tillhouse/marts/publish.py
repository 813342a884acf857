"""Publish the marts and the region ranking, as a full refresh or incrementally by month."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, sum_or_zero
from tillhouse.functions.dates import truncate_to_month
from tillhouse.ingest.updates import ORDER_UPDATE_COLUMNS, updated_orders
from tillhouse.marts import monthly, regions, reports
from tillhouse.operators.relational import filter_by_keys
from tillhouse.operators.staging import staging_scope
from tillhouse.quality.profiles import ranking_depth, ranking_profile
from tillhouse.sales import Sales
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import (
    DEFAULT_PARTITION,
    StoredTable,
    Warehouse,
    collect_partitions,
)
from tillhouse.status import ERROR, SUCCESS
from tillhouse.timing import Stopwatch

log = logging.getLogger(__name__)


class Mart(NamedTuple):
    """A mart definition: its refined table, its build function and the column summed for its control total."""

    table: str
    build: Callable[[Sales], DataFrame]
    control_column: str


class PublishResult(NamedTuple):
    """The outcome of publishing a mart. Metrics are read back from storage, and are None on failure."""

    table: str
    status: str
    rows: int | None = None
    control_total: Decimal | None = None


PUBLISH_RESULT_SCHEMA = (
    "tabela string, status string, qtd_registros bigint, total_controle decimal(38,2)"
)

BEST_SELLERS = Mart(
    "mais_vendidos_mensal_estado", monthly.best_sellers_by_state, "total_qtd"
)
BRAND_PERFORMANCE = Mart(
    "performance_mensal_marca", monthly.brand_performance, "vlr_total_vendido"
)
KPIS = Mart("kpis_vendas", monthly.sales_kpis, "receita_bruta")
CANCELLATIONS = Mart(
    "analise_cancelamentos", monthly.cancellation_analysis, "vlr_total_cancelado"
)
CATEGORY_VARIATION = Mart(
    "vendas_categoria_variacao", monthly.category_variation, "total_valor"
)
REGIONAL_SALES = Mart("analise_regional", monthly.regional_sales, "receita_total")
MARTS = (
    BEST_SELLERS,
    BRAND_PERFORMANCE,
    KPIS,
    CANCELLATIONS,
    CATEGORY_VARIATION,
    REGIONAL_SALES,
)

REGION_RANKING = "top10_best_sellers_regiao"
APPLIED_UPDATES = "pedido_alteracao_absorvida"

REPORT_SCHEMA = "relatorio string, qtd_registros bigint, total_controle decimal(38,2)"


def prepare_shared_sales(sales: Sales) -> Sales:
    """Pre-join ``sales`` once for all marts and the ranking, which would otherwise each shuffle every line."""
    return sales.shared(
        "sgl_uf_entrega",
        "id_geografia_entrega",
        "vlr_total",
        "qtd_produto",
        "vlr_unitario",
    )


def publish_marts(
    warehouse: Warehouse,
    sales: Sales,
    marts: Sequence[Mart] = MARTS,
    stopwatch: Stopwatch | None = None,
) -> list[PublishResult]:
    """Rebuild and overwrite ``marts`` concurrently. A failed mart keeps its previous version and doesn't stop the others."""
    stopwatch = stopwatch or Stopwatch()

    def publish(mart: Mart) -> PublishResult:
        try:
            with stopwatch.measure("mart", mart.table):
                row_count, control_total = _store(
                    warehouse.refined(mart.table),
                    mart.build(sales),
                    F.col(mart.control_column),
                )
        except Exception:
            log.exception("could not publish %s", mart.table)
            return PublishResult(mart.table, ERROR)
        return PublishResult(mart.table, SUCCESS, row_count, control_total)

    return run_concurrently(warehouse.spark, publish, marts)


@staging_scope()
def refresh_region_ranking(warehouse: Warehouse, sales: Sales) -> DataFrame:
    """Fully refresh the stored region ranking and return it. A failure leaves the previous version in place.

    The table is partitioned by month and sorted by region and rank, so `read_monthly_ranking`
    scans a single partition and can use Parquet statistics to find the top ranks.
    """
    ranking = regions.region_ranking(sales).select(
        *regions.RANKING_COLUMNS, "uf", "id_produto", "participacao_pct"
    )
    return (
        warehouse.refined(REGION_RANKING)
        .replace(ranking, F.col(regions.MONTH), ["regiao", "ranking"])
        .read()
    )


def stored_region_ranking(warehouse: Warehouse, sales: Sales) -> DataFrame:
    """Return the stored region ranking, even if stale. It is computed only if the table doesn't exist."""
    table = warehouse.refined(REGION_RANKING)
    return table.read() if table.exists() else refresh_region_ranking(warehouse, sales)


def read_monthly_ranking(warehouse: Warehouse, month: date) -> DataFrame:
    """Read one month's partition of the stored region ranking."""
    return warehouse.refined(REGION_RANKING).read([month.replace(day=1).isoformat()])


def publish_ranking_reports(
    warehouse: Warehouse, month: date, region: str, name_substring: str
) -> list[tuple]:
    """Write the seven reports on the stored ranking as tables, and return each one's name, row count and control total.

    Two reports are filtered to ``month``, one of them also to ``region``. Another tracks the products whose name
    contains ``name_substring``.
    """
    full_ranking = warehouse.refined(REGION_RANKING).read()
    month_ranking = read_monthly_ranking(warehouse, month)
    report_specs = {
        "top_with_state": (reports.top_with_state(full_ranking), F.col(regions.UNITS)),
        "region_month_top": (
            reports.region_month_top(month_ranking, month, region),
            F.col("receita_total"),
        ),
        "product_trajectory": (
            reports.product_trajectory(full_ranking, name_substring),
            F.col("participacao_pct"),
        ),
        "compare_regions": (
            reports.compare_regions(month_ranking, month),
            F.col(regions.UNITS),
        ),
        "national_best_sellers": (
            reports.national_best_sellers(full_ranking),
            F.lit(0),
        ),
        "ranking_profile": (ranking_profile(full_ranking), F.col("total_linhas")),
        "ranking_depth": (ranking_depth(full_ranking), F.col("max_ranking")),
    }
    return run_concurrently(
        warehouse.spark,
        lambda name: (name, *_store(warehouse.refined(name), *report_specs[name])),
        report_specs,
    )


def refresh_mart_incrementally(
    warehouse: Warehouse, mart: Mart, sales: Sales, updates: DataFrame
) -> list[date]:
    """Recompute the monthly partitions of a published ``mart`` affected by order ``updates``, and return those months.

    Updates are persisted, and each affected month is rebuilt with the full update history. Other
    partitions are untouched, and their orders are filtered out before any shuffle. Suitable for any
    mart with no dependencies between months.
    """
    table = warehouse.refined(mart.table)
    month_column = F.col("mes_ano")
    if not table.exists() or DEFAULT_PARTITION in table.parts:
        table.replace(
            table.read() if table.exists() else mart.build(sales), month_column
        )
    applied_updates = warehouse.trusted(APPLIED_UPDATES).create(updates.schema)
    applied_updates.append_new(updates, "id")

    changed_orders = filter_by_keys(
        sales.tables["pedido"], updates.select(F.col("id_pedido").alias("id"))
    )
    partitions = collect_partitions(changed_orders, truncate_to_month("data"))
    months = [date.fromisoformat(partition) for partition in partitions]
    if months:
        affected_sales = sales.of_orders(
            (F.col("data") >= months[0]) & truncate_to_month("data").isin(months)
        )
        orders = affected_sales.tables["pedido"].select(
            "id", "data", *ORDER_UPDATE_COLUMNS
        )
        updated_sales = affected_sales.with_orders(
            updated_orders(orders, applied_updates.read(), datetime.now())
        )
        table.replace_partitions(mart.build(updated_sales), month_column, partitions)
    return months


def _store(
    table: StoredTable, df: DataFrame, control_column: Column
) -> tuple[int, Decimal]:
    """Overwrite ``table`` with ``df``, then read back its row count and the sum of ``control_column``."""
    return tuple(
        table.replace(df)
        .read()
        .agg(F.count("*"), cast_amount(sum_or_zero(control_column)))
        .first()
    )
