"""Monthly product rankings per region, based on the active lines of completed orders.

An *entry* is a sales aggregate at (month, state, product) grain. Entries are ranked within their
region, so a product can appear more than once; `top_products_states_merged` aggregates across states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, percentage, ratio, sum_or_zero
from tillhouse.functions.dates import truncate_to_month
from tillhouse.operators.ranking import (
    rank_distinct_values,
    filter_top_ranked,
    with_rank,
)
from tillhouse.operators.relational import join_groups
from tillhouse.operators.staging import stage
from tillhouse.sales import Sales, line_value, region_label

MONTH = "mes_referencia"
UNITS = "qtd_vendida"
REGION_MONTH_KEYS = (MONTH, "regiao")

RANKING_COLUMNS = (
    MONTH,
    "ano",
    "mes",
    "regiao",
    "ranking",
    "nome_produto",
    "marca",
    UNITS,
    "qtd_pedidos",
    "receita_total",
    "preco_medio_unitario",
)


def region_entries(sales: Sales) -> DataFrame:
    """Aggregate sales into unranked entries. ``preco_medio_unitario`` is the unweighted mean of line unit prices."""
    totals = (
        _lines_with_geography(sales)
        .groupBy(MONTH, "regiao", "uf", "id_produto")
        .agg(
            F.sum("qtd_produto").alias(UNITS),
            F.count_distinct("id_pedido").alias("qtd_pedidos"),
            cast_amount(F.sum(line_value())).alias("receita_total"),
            ratio(F.sum("vlr_unitario"), F.count("vlr_unitario")).alias(
                "preco_medio_unitario"
            ),
        )
    )
    labeled_totals = totals.withColumns(
        {"regiao": region_label(), "ano": F.year(MONTH), "mes": F.month(MONTH)}
    )
    return _join_product_and_brand(labeled_totals, sales)


def region_ranking(sales: Sales, places: int | None = None) -> DataFrame:
    """Rank entries by units per month and region, keeping the top ``places`` ranks, or all if None.

    The full ranking also includes ``participacao_pct``, each entry's share of the region's units.
    """
    entries = region_entries(sales)
    if places is None:
        return _with_rank_and_share(stage(entries))
    return filter_top_ranked(entries, REGION_MONTH_KEYS, UNITS, "ranking", places)


def regional_share(sales: Sales) -> DataFrame:
    """Return the full ranking without monetary and order metrics, which is much cheaper to compute."""
    return _with_rank_and_share(
        region_entries(sales).select(
            *REGION_MONTH_KEYS, "uf", "id_produto", "nome_produto", UNITS
        )
    )


def top_products_by_region(sales: Sales, places: int = 10) -> DataFrame:
    """Return the top entries per month and region, with their rank among all entries for the month.

    The average price is weighted here: revenue divided by units.
    """
    entries = stage(region_entries(sales).drop("preco_medio_unitario"))
    top_entries = filter_top_ranked(
        entries, REGION_MONTH_KEYS, UNITS, "ranking", places
    )
    national_ranks = rank_distinct_values(entries, [MONTH], UNITS, "ranking_nacional")
    return (
        join_groups(top_entries, national_ranks, [MONTH, UNITS])
        .withColumn("preco_medio_unitario", ratio("receita_total", UNITS))
        .select("ano", "mes", MONTH, *RANKING_COLUMNS[3:], "ranking_nacional")
        .orderBy(F.desc(MONTH), "regiao", "ranking")
    )


def top_products_states_merged(sales: Sales, places: int = 10) -> DataFrame:
    """Return the top products per month and region, aggregated across states, with their national rank."""
    totals = (
        _lines_with_geography(sales)
        .groupBy(MONTH, region_label(), "id_produto")
        .agg(
            sum_or_zero("qtd_produto").alias(UNITS),
            cast_amount(sum_or_zero(line_value())).alias("receita_total"),
        )
    )
    regional = stage(_join_product_and_brand(totals, sales).drop("marca"))
    national = regional.groupBy(MONTH, "id_produto").agg(
        F.sum(UNITS).alias("qtd_nacional")
    )
    top_products = join_groups(
        filter_top_ranked(regional, REGION_MONTH_KEYS, UNITS, "ranking", places),
        national,
        [MONTH, "id_produto"],
    )
    national_ranks = rank_distinct_values(
        national, [MONTH], "qtd_nacional", "ranking_nacional"
    )
    return join_groups(top_products, national_ranks, [MONTH, "qtd_nacional"]).select(
        *REGION_MONTH_KEYS,
        "id_produto",
        "nome_produto",
        UNITS,
        "receita_total",
        "ranking",
        "ranking_nacional",
    )


def _lines_with_geography(sales: Sales) -> DataFrame:
    lines = sales.sold_lines("id_geografia_entrega", "qtd_produto", "vlr_unitario")
    return sales.with_place(lines).withColumn(MONTH, truncate_to_month("data"))


def _join_product_and_brand(totals: DataFrame, sales: Sales) -> DataFrame:
    """Add product and brand names to ``totals``, dropping rows with no matching product or brand."""
    joined = totals.join(sales.products("nome_produto", "id_marca"), "id_produto").join(
        sales.brands(), "id_marca"
    )
    return joined.withColumnRenamed("nome_marca", "marca").drop("id_marca")


def _with_rank_and_share(entries: DataFrame) -> DataFrame:
    ranked = with_rank(entries, REGION_MONTH_KEYS, UNITS, "ranking", total="qtd_regiao")
    return ranked.withColumn("participacao_pct", percentage(UNITS, "qtd_regiao")).drop(
        "qtd_regiao"
    )
