"""Quality checks for the published marts: existence, ranks, percentages, source reconciliation and completeness.

In check names, ``a`` refers to the best sellers mart and ``b`` to the brand performance mart.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, or_zero, percentage, sum_or_zero
from tillhouse.marts.publish import BEST_SELLERS, BRAND_PERFORMANCE
from tillhouse.model import REFINED
from tillhouse.operators.relational import union_all
from tillhouse.operators.staging import stage, staging_scope
from tillhouse.quality.report import Report, save_check_results, status_if
from tillhouse.sales import Sales, order_month
from tillhouse.session import run_concurrently
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.warehouse import StoredTable, Warehouse
from tillhouse.status import ERROR, SUCCESS, WARNING
from tillhouse.timing import Stopwatch

# Maximum difference between mart and source totals, and minimum column completeness, both in percent.
MAX_DIFFERENCE_PCT = 1
MIN_COMPLETENESS_PCT = 95

# Maximum difference between stored and recomputed target attainment, in percentage points.
ATTAINMENT_TOLERANCE = Decimal("0.01")

_RESULT_SCHEMA = "check_name string, status string, observed decimal(38,2)"

# Number of best sellers mart rows represented by each pre-aggregated row.
_ROW_COUNT_COLUMN = "qtd_linhas"

log = logging.getLogger(__name__)


def check_rank_integrity(
    best_sellers: DataFrame, weight_column: str | None = None
) -> DataFrame:
    """Check that ranks start at 1 and count rank gaps, per month and state.

    ``qtd_gaps`` counts every rank that isn't the previous rank plus 1, including ties.
    ``qtd_gaps_reais`` counts only gaps not caused by ties. Tied rows are aggregated first, so the window
    processes each distinct rank once. For pre-aggregated input, ``weight_column`` holds the original row count.
    """
    group_keys = ["mes_ano", "sgl_uf_entrega"]
    rank = F.col("posicao")
    tie_count = F.col("count")
    rank_window = Window.partitionBy(*group_keys).orderBy("posicao")
    row_count = F.sum(weight_column) if weight_column else F.count("*")
    ranks = (
        best_sellers.groupBy(*group_keys, "posicao")
        .agg(row_count.alias("count"))
        .withColumns(
            {
                "jumps": or_zero(
                    (rank != F.lag(rank).over(rank_window) + 1).cast("int")
                ),
                "ahead": F.sum(tie_count).over(rank_window) - tie_count,
            }
        )
    )
    rank_metrics = ranks.groupBy(*group_keys).agg(
        F.sum(tie_count).alias("qtd_produtos"),
        F.min(rank).alias("min_posicao"),
        F.sum(tie_count - 1 + F.col("jumps")).alias("qtd_gaps"),
        sum_or_zero(F.when(rank != F.col("ahead") + 1, tie_count)).alias(
            "qtd_gaps_reais"
        ),
    )
    status = F.when(F.col("min_posicao") != 1, ERROR).otherwise(
        status_if(F.col("qtd_gaps") > 0, WARNING)
    )
    return rank_metrics.withColumn("status", status)


def reconcile(refined: DataFrame, trusted: DataFrame, *keys: str) -> DataFrame:
    """Sum ``total`` by ``keys`` in both layers and return the sums, their percentage difference and a status.

    The difference is relative to the trusted sum. Difference and status are null if either sum is null or 0.
    A negative trusted sum passes.
    """
    layers = {"total_refined": refined, "total_trusted": trusted}
    combined = union_all(
        df.select(*keys, F.col("total").alias(name)) for name, df in layers.items()
    )
    totals = combined.groupBy(*keys).agg(
        *(cast_amount(F.sum(name)).alias(name) for name in layers)
    )
    mart_total = F.col("total_refined")
    source_total = F.col("total_trusted")
    is_comparable = (mart_total != 0) & (source_total != 0)
    abs_diff = F.when(source_total > 0, F.abs(mart_total - source_total)).otherwise(0)
    return totals.withColumns(
        {
            "pct_diferenca": F.when(is_comparable, percentage(abs_diff, source_total)),
            "status": F.when(
                is_comparable,
                status_if(
                    abs_diff * 100 > F.abs(source_total) * MAX_DIFFERENCE_PCT, WARNING
                ),
            ),
        }
    )


def reconcile_by_month(
    best_sellers: DataFrame, kpis: DataFrame, sales: Sales
) -> DataFrame:
    """Reconcile monthly units and revenue between the marts and the trusted layer to locate discrepancies."""

    def sum_by_month(
        df: DataFrame, month: Column | str, measure_name: str, value: Column
    ) -> DataFrame:
        monthly_totals = df.groupBy(month).agg(cast_amount(F.sum(value)).alias("total"))
        return monthly_totals.withColumn("medida", F.lit(measure_name))

    refined_totals = [
        sum_by_month(best_sellers, "mes_ano", "units", F.col("total_qtd")),
        sum_by_month(kpis, "mes_ano", "value", F.col("receita_bruta")),
    ]
    revenue = sum_by_month(
        sales.orders("vlr_total"), order_month(), "value", F.col("vlr_total")
    )
    # Emit a units row for every month with orders, even if none of those orders has lines.
    monthly_measures = revenue.withColumn(
        "medida", F.explode(F.lit(["units", "value"]))
    )
    trusted_totals = [
        sum_by_month(
            sales.live_lines("qtd_produto"),
            order_month(),
            "units",
            F.col("qtd_produto"),
        ),
        monthly_measures.withColumn(
            "total", F.when(F.col("medida") == "value", F.col("total"))
        ),
    ]
    return reconcile(
        union_all(refined_totals), union_all(trusted_totals), "mes_ano", "medida"
    )


@staging_scope()
def refined_checks(
    warehouse: Warehouse, sales: Sales, today: date, stopwatch: Stopwatch | None = None
) -> DataFrame:
    """Return one row per check of the stored marts. Checks that fail to run report ERROR without stopping the rest."""
    stopwatch = stopwatch or Stopwatch()
    best_sellers_table = warehouse.refined(BEST_SELLERS.table)
    performance_table = warehouse.refined(BRAND_PERFORMANCE.table)
    read_best_sellers = _best_sellers_reader(best_sellers_table)
    check_groups: dict[tuple[str, ...], Callable[[], DataFrame]] = {
        ("rows_a", "filled_uf", "filled_name", "date_range"): lambda: _check_coverage(
            read_best_sellers(), today
        ),
        ("rank_start", "rank_gaps"): lambda: _check_ranks(read_best_sellers()),
        ("units",): lambda: _check_reconciliation(
            "units",
            read_best_sellers(),
            "total_qtd",
            sales.live_lines("qtd_produto"),
            "qtd_produto",
        ),
        ("rows_b", "attainment", "negatives"): lambda: _check_percentages(
            performance_table.read()
        ),
        ("idle_brands",): lambda: _check_idle_brands(
            performance_table.read(), sales.tables["marca"]
        ),
        ("value",): lambda: _check_reconciliation(
            "value",
            performance_table.read(),
            "vlr_total_vendido",
            sales.orders("vlr_total"),
            "vlr_total",
        ),
    }

    def run_check_group(check_names: tuple[str, ...]) -> list[tuple]:
        try:
            with stopwatch.measure("check", ", ".join(check_names)):
                return check_groups[check_names]().collect()
        except Exception:
            log.exception("could not run the checks %s", check_names)
            return [(name, ERROR, None) for name in check_names]

    existence_checks = {
        "exists_a": best_sellers_table.exists(),
        "exists_b": performance_table.exists(),
    }
    results = [
        (name, SUCCESS if exists else ERROR, Decimal(exists))
        for name, exists in existence_checks.items()
    ]
    for rows in run_concurrently(warehouse.spark, run_check_group, check_groups):
        results.extend(rows)
    return create_literal_df(warehouse.spark, results, _RESULT_SCHEMA)


def validate_refined(
    warehouse: Warehouse,
    sales: Sales,
    run_time: datetime,
    stopwatch: Stopwatch | None = None,
) -> Report:
    """Validate the warehouse's marts against their source, ``sales``, and save the results."""
    return save_check_results(
        warehouse,
        REFINED,
        refined_checks(warehouse, sales, run_time.date(), stopwatch),
        run_time,
    )


def _best_sellers_reader(mart: StoredTable) -> Callable[[], DataFrame]:
    """Return a reader for the best sellers mart, with tied rows pre-aggregated in a single scan.

    If that scan fails, each check reads the mart directly, so a corrupt column only fails the checks that use it.
    """
    has_name = F.when(F.col("nome_produto").isNotNull(), True).alias("nome_produto")
    try:
        rank_groups = mart.read().groupBy(
            "mes_ano", "sgl_uf_entrega", "posicao", has_name
        )
        aggregated = stage(
            rank_groups.agg(
                F.count("*").alias(_ROW_COUNT_COLUMN),
                F.sum("total_qtd").alias("total_qtd"),
            )
        )
    except Exception:
        log.warning("could not read all of %s; its checks run separately", mart.folder)
        return lambda: mart.read().withColumn(_ROW_COUNT_COLUMN, F.lit(1))
    return lambda: aggregated


def _build_result(
    check_name: str, status: Column, observed: Column | None = None
) -> Column:
    """Build a check result struct. ``_evaluate_checks`` drops results with a null status."""
    value = F.lit(None) if observed is None else observed
    return F.struct(
        F.lit(check_name).alias("check_name"),
        status.alias("status"),
        cast_amount(value).alias("observed"),
    )


def _build_count_result(
    check_name: str, violation_count: Column, severity: str
) -> Column:
    return _build_result(
        check_name, status_if(violation_count > 0, severity), violation_count
    )


def _evaluate_checks(df: DataFrame, *results: Column) -> DataFrame:
    """Evaluate the aggregate expressions in ``results`` in a single pass over ``df``."""
    return (
        df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .where(F.col("status").isNotNull())
    )


def _check_coverage(best_sellers: DataFrame, today: date) -> DataFrame:
    def count_non_null(column: str) -> Column:
        return sum_or_zero(F.when(F.col(column).isNotNull(), F.col(_ROW_COUNT_COLUMN)))

    row_count = sum_or_zero(_ROW_COUNT_COLUMN)
    rows_with_state = count_non_null("sgl_uf_entrega")
    rows_with_name = count_non_null("nome_produto")
    is_incomplete = (row_count == 0) | (
        F.least(rows_with_state, rows_with_name) * 100
        < row_count * MIN_COMPLETENESS_PCT
    )
    return _evaluate_checks(
        best_sellers,
        _build_result("rows_a", status_if(row_count == 0, WARNING), row_count),
        _build_result(
            "filled_uf", F.lit(SUCCESS), or_zero(percentage(rows_with_state, row_count))
        ),
        _build_result(
            "filled_name",
            F.lit(SUCCESS),
            or_zero(percentage(rows_with_name, row_count)),
        ),
        _build_result("low_fill", F.when(is_incomplete, WARNING)),
        _build_result("date_range", status_if(F.max("mes_ano").isNull(), WARNING)),
        _build_result("future_month", F.when(F.max("mes_ano") > today, WARNING)),
    )


def _check_ranks(best_sellers: DataFrame) -> DataFrame:
    return _evaluate_checks(
        check_rank_integrity(best_sellers, _ROW_COUNT_COLUMN),
        _build_count_result("rank_start", F.count_if(F.col("min_posicao") != 1), ERROR),
        _build_count_result("rank_gaps", sum_or_zero("qtd_gaps"), WARNING),
    )


def _check_percentages(performance: DataFrame) -> DataFrame:
    revenue = F.col("vlr_total_vendido")
    target = F.col("vlr_meta")
    # Multiply both sides by the target to avoid rounding before the comparison.
    is_miscalculated = F.abs(
        F.col("perc_atingimento_meta") * target - revenue * 100
    ) > target * F.lit(ATTAINMENT_TOLERANCE)
    return _evaluate_checks(
        performance,
        _build_result("rows_b", status_if(F.count("*") == 0, WARNING), F.count("*")),
        _build_count_result(
            "attainment", F.count_if((target > 0) & is_miscalculated), ERROR
        ),
        _build_count_result(
            "negatives", F.count_if(F.least(revenue, target) < 0), ERROR
        ),
    )


def _check_idle_brands(performance: DataFrame, brands: DataFrame) -> DataFrame:
    return _evaluate_checks(
        brands.join(performance, "id", "left_anti"),
        _build_count_result("idle_brands", F.count("*"), WARNING),
    )


def _check_reconciliation(
    check_name: str,
    mart: DataFrame,
    mart_column: str,
    source: DataFrame,
    source_column: str,
) -> DataFrame:
    reconciliation = reconcile(
        mart.select(mart_column).toDF("total"),
        source.select(source_column).toDF("total"),
    )
    return reconciliation.where(F.col("status").isNotNull()).select(
        F.lit(check_name), "status", "pct_diferenca"
    )
