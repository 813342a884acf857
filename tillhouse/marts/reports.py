"""Dashboard reports. Each filters or aggregates a stored or freshly computed mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.regions import REGION_MONTH_KEYS, MONTH, RANKING_COLUMNS, UNITS

NATIONAL_BEST_SELLER = "Best Seller Nacional"

_ATTAINMENT = "perc_atingimento_meta"


def top_with_state(ranking: DataFrame, places: int = 10) -> DataFrame:
    """Return the top-ranked entries per month and region, including each entry's state."""
    top_entries = ranking.where(F.col("ranking") <= places).select(
        MONTH, "ano", "mes", "regiao", "uf", "ranking", "nome_produto", UNITS
    )
    return top_entries.orderBy(
        F.desc(MONTH), "regiao", F.asc_nulls_last("uf"), "ranking"
    )


def region_month_top(
    ranking: DataFrame, month: date | None, region: str, places: int = 10
) -> DataFrame:
    """Return a region's top-ranked entries for the given month, or for all months if ``month`` is None."""
    top_entries = ranking.where(
        (F.col("regiao") == region) & (F.col("ranking") <= places)
    )
    if month is not None:
        top_entries = top_entries.where(_is_month(MONTH, month))
    return top_entries.select(*RANKING_COLUMNS).orderBy("ranking")


def product_trajectory(ranking: DataFrame, name_substring: str) -> DataFrame:
    """Return monthly rank, units and regional share for product names containing ``name_substring`` (case-sensitive)."""
    matching = ranking.where(F.col("nome_produto").contains(name_substring))
    return matching.select(
        *REGION_MONTH_KEYS, "ranking", UNITS, "participacao_pct"
    ).orderBy(F.desc(MONTH), "regiao")


def compare_regions(ranking: DataFrame, month: date, places: int = 5) -> DataFrame:
    """Return each region's top-ranked entries for the given month."""
    top_entries = ranking.where(_is_month(MONTH, month) & (F.col("ranking") <= places))
    return top_entries.select("regiao", "ranking", "nome_produto", UNITS).orderBy(
        "regiao", "ranking"
    )


def national_best_sellers(
    ranking: DataFrame, places: int = 10, region_count: int = 5
) -> DataFrame:
    """Return product names ranked in the top ``places`` in exactly ``region_count`` regions in a month.

    'Outros' counts as a region.
    """
    region_counts = (
        ranking.where(F.col("ranking") <= places)
        .groupBy(MONTH, "nome_produto")
        .agg(F.count_distinct("regiao").alias("regioes"))
    )
    best_sellers = region_counts.where(F.col("regioes") == region_count)
    return best_sellers.select(
        MONTH, "nome_produto", F.lit(NATIONAL_BEST_SELLER).alias("status")
    ).orderBy(F.desc(MONTH))


def state_month_top(
    best_sellers: DataFrame, month: date, state: str, places: int = 5
) -> DataFrame:
    """Return the best sellers for the given state and month."""
    condition = (
        _is_month("mes_ano", month)
        & (F.col("sgl_uf_entrega") == state)
        & (F.col("posicao") <= places)
    )
    return best_sellers.where(condition).orderBy("posicao")


def yearly_top_products(
    best_sellers: DataFrame, year: int, limit: int = 10
) -> DataFrame:
    """Return the year's top ``limit`` product names by units, with distinct state counts. Ties are broken by name."""
    totals = (
        best_sellers.where(
            F.col("mes_ano").between(date(year, 1, 1), date(year, 12, 1))
        )
        .groupBy("nome_produto")
        .agg(
            F.sum("total_qtd").alias("total_vendido"),
            F.count_distinct("sgl_uf_entrega").alias("qtd_estados"),
        )
    )
    return totals.orderBy(F.desc_nulls_first("total_vendido"), "nome_produto").limit(
        limit
    )


def kpi_trend(kpis: DataFrame) -> DataFrame:
    """Return the monthly time series of revenue, average order value and cancellation rate."""
    return kpis.select(
        "mes_ano", "receita_bruta", "ticket_medio", "pct_cancelamento"
    ).orderBy("mes_ano")


def brands_on_target(performance: DataFrame, year: int, month: int) -> DataFrame:
    """Return the brands that met their target in the given month, highest attainment first."""
    on_target = performance.where(
        (F.col("ano") == year) & (F.col("mes") == month) & (F.col(_ATTAINMENT) >= 100)
    )
    return on_target.select(
        "nome_marca", "vlr_total_vendido", "vlr_meta", _ATTAINMENT
    ).orderBy(F.desc(_ATTAINMENT))


def brands_below_target(performance: DataFrame) -> DataFrame:
    """Return every brand and month below target, lowest attainment first. Rows without a target are excluded."""
    below_target = performance.where(F.col(_ATTAINMENT) < 100)
    return below_target.select(
        "nome_marca", "ano", "mes", "vlr_total_vendido", "vlr_meta", _ATTAINMENT
    ).orderBy(_ATTAINMENT)


def _is_month(column: str, month: date) -> Column:
    return F.col(column) == month.replace(day=1)
