"""The monthly marts: best sellers, brand performance, KPIs, cancellations, category trends and regional sales.

Four of them aggregate revenue and take a `RevenueBasis` that defines what each order line contributes.
Sums and averages ignore nulls and are null if there are no non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import (
    cast_amount,
    or_zero,
    percentage,
    ratio,
    sum_or_zero,
)
from tillhouse.model import MONEY
from tillhouse.operators.ranking import filter_top_ranked, with_rank
from tillhouse.operators.relational import join_groups
from tillhouse.sales import (
    Sales,
    is_cancelled,
    is_line_or_order_cancelled,
    line_value,
    order_month,
)

# Fallback label for products with a missing or unknown category.
NO_CATEGORY = "Sem Categoria"


class RevenueBasis(Enum):
    """How a mart calculates revenue from orders and order lines."""

    PER_LINE_TOTAL = "joined"
    """The full order total counted once per line, matching the existing dashboards. Overstates multi-line orders."""

    PER_ORDER_TOTAL = "order"
    """The order total counted once per mart row. An order with two brands counts in full for both."""

    LINE_VALUE = "line"
    """Quantity times unit price. The only basis that is additive across brands."""


def units_by_state(sales: Sales, include_cancelled: bool = True) -> DataFrame:
    """Sum units by month, delivery state and product, excluding products missing from the product table."""
    get_lines = sales.lines if include_cancelled else sales.live_lines
    units = (
        get_lines("sgl_uf_entrega", "qtd_produto")
        .groupBy(order_month(), "sgl_uf_entrega", "id_produto")
        .agg(F.sum("qtd_produto").alias("total_qtd"))
    )
    return units.join(sales.products("nome_produto"), "id_produto")


def rank_in_state(units: DataFrame, places: int | None = None) -> DataFrame:
    """Rank rows with the `units_by_state` schema within each month and state, keeping the top ``places`` if given."""
    partition_columns = ["mes_ano", "sgl_uf_entrega"]
    if places is None:
        ranked = with_rank(units, partition_columns, "total_qtd", "posicao")
    else:
        ranked = filter_top_ranked(
            units, partition_columns, "total_qtd", "posicao", places
        )
    return ranked.select(
        *partition_columns, "id_produto", "nome_produto", "total_qtd", "posicao"
    )


def best_sellers_by_state(
    sales: Sales, places: int | None = None, include_cancelled: bool = True
) -> DataFrame:
    """Rank products by units within each month and delivery state. A null state forms its own group."""
    return rank_in_state(units_by_state(sales, include_cancelled), places)


def brand_performance(
    sales: Sales, revenue: RevenueBasis = RevenueBasis.PER_LINE_TOTAL
) -> DataFrame:
    """Compare each brand's monthly sales, including cancellations, with its target.

    Year and month come from the calendar table, so orders on dates missing from it are excluded.
    A missing target is reported as 0, with a null percentage.
    """
    calendar = sales.tables["calendario"].select("data", "ano", "mes")
    lines = sales.lines(*_revenue_columns(revenue)).join(calendar, "data")
    if revenue is RevenueBasis.PER_ORDER_TOTAL:
        lines_with_brand = sales.with_products(lines, "id_marca")
        brand_orders = lines_with_brand.select(
            "id_marca", "ano", "mes", "id_pedido", "vlr_total"
        ).distinct()
        brand_sales = brand_orders.groupBy("id_marca", "ano", "mes").agg(
            F.sum("vlr_total").alias("vendido")
        )
    else:
        brand_sales = sales.totals_by(
            "id_marca", lines, ["ano", "mes"], vendido=_revenue_term(revenue)
        )
    with_target = brand_sales.join(_targets(sales), ["id_marca", "ano", "mes"], "left")
    return _compare_to_target(
        with_target.join(sales.brands(), "id_marca"), F.col("vendido"), or_zero("valor")
    )


def brand_line_revenue(sales: Sales) -> DataFrame:
    """Compare each brand's non-cancelled line revenue with its target.

    Revenue is additive across brands, and targets with no sales are included.
    """
    lines = sales.live_lines("qtd_produto", "vlr_unitario")
    month_columns = [F.year("data").alias("ano"), F.month("data").alias("mes")]
    brand_sales = sales.totals_by(
        "id_marca", lines, month_columns, vendido=line_value()
    )
    with_target = brand_sales.join(_targets(sales), ["id_marca", "ano", "mes"], "full")
    return _compare_to_target(
        with_target.join(sales.brands(), "id_marca"), or_zero("vendido"), F.col("valor")
    )


def sales_kpis(
    sales: Sales, revenue: RevenueBasis = RevenueBasis.PER_LINE_TOTAL
) -> DataFrame:
    """Compute monthly order count, revenue, average ticket, cancellation rate, distinct products and units over all orders."""
    return _aggregate_order_metrics(sales, [], revenue).select(
        "mes_ano",
        "qtd_pedidos",
        F.col("receita").alias("receita_bruta"),
        "ticket_medio",
        "qtd_cancelamentos",
        percentage("qtd_cancelamentos", "qtd_pedidos").alias("pct_cancelamento"),
        "qtd_produtos_distintos",
        F.col("qtd_itens").alias("qtd_itens_vendidos"),
    )


def regional_sales(
    sales: Sales, revenue: RevenueBasis = RevenueBasis.PER_LINE_TOTAL
) -> DataFrame:
    """Aggregate orders, revenue and distinct product and brand counts by month and state, excluding null states."""
    metrics = _aggregate_order_metrics(
        sales, ["sgl_uf_entrega"], revenue, count_brands=True
    )
    return metrics.where(F.col("sgl_uf_entrega").isNotNull()).select(
        "mes_ano",
        "sgl_uf_entrega",
        "qtd_pedidos",
        F.col("receita").alias("receita_total"),
        "ticket_medio",
        "qtd_itens",
        "qtd_produtos_distintos",
        "qtd_marcas_distintas",
    )


def cancellation_analysis(
    sales: Sales, revenue: RevenueBasis = RevenueBasis.PER_LINE_TOTAL
) -> DataFrame:
    """Aggregate the orders, lines and revenue affected by cancellations, by month, state and brand name."""
    lines = sales.lines(
        "status", "sgl_uf_entrega", "flg_cancelado", *_revenue_columns(revenue)
    )
    cancelled = sales.with_products(
        lines.where(is_line_or_order_cancelled()), "id_marca"
    ).join(sales.brands(), "id_marca")
    once_per_order = revenue is RevenueBasis.PER_ORDER_TOTAL
    per_order = cancelled.groupBy(
        order_month(), "sgl_uf_entrega", F.col("nome_marca").alias("marca"), "id_pedido"
    ).agg(
        F.count("*").alias("linhas"),
        (F.max if once_per_order else F.sum)(_revenue_term(revenue)).alias("valor"),
    )
    ticket_count = (
        F.col("linhas") if revenue is RevenueBasis.PER_LINE_TOTAL else F.lit(1)
    )
    return per_order.groupBy("mes_ano", "sgl_uf_entrega", "marca").agg(
        F.count("*").alias("qtd_pedidos_cancelados"),
        cast_amount(F.sum("valor")).alias("vlr_total_cancelado"),
        F.sum("linhas").alias("qtd_itens_cancelados"),
        ratio(
            F.sum("valor"), F.sum(F.when(F.col("valor").isNotNull(), ticket_count))
        ).alias("ticket_medio_cancelado"),
    )


def category_variation(sales: Sales, consecutive: bool = False) -> DataFrame:
    """Sum non-cancelled units and revenue by category and month, with the percent change from its last month with sales.

    With ``consecutive``, only the previous calendar month is compared, so the change after a gap is null.
    """
    lines = sales.live_lines("qtd_produto", "vlr_unitario")
    per_category = sales.totals_by(
        "id_categoria",
        lines,
        [order_month()],
        qtd=F.col("qtd_produto"),
        valor=line_value(),
    )
    monthly = (
        per_category.join(
            sales.tables["categoria"].select("id_categoria", "nome"),
            "id_categoria",
            "left",
        )
        .groupBy("mes_ano", F.coalesce("nome", F.lit(NO_CATEGORY)).alias("categoria"))
        .agg(
            F.sum("qtd").alias("total_qtd"),
            cast_amount(F.sum("valor")).alias("total_valor"),
        )
    )
    window = Window.partitionBy("categoria").orderBy("mes_ano")
    is_comparable = (
        F.lag("mes_ano").over(window) == F.add_months("mes_ano", -1)
        if consecutive
        else F.lit(True)
    )

    def pct_change(measure: str) -> Column:
        previous = F.lag(measure).over(window)
        return F.when(
            is_comparable & (previous > 0),
            percentage(F.col(measure) - previous, previous),
        )

    return monthly.withColumns(
        {
            "pct_variacao_qtd": pct_change("total_qtd"),
            "pct_variacao_valor": pct_change("total_valor"),
        }
    )


def order_revenue_by_state(sales: Sales) -> DataFrame:
    """Compute monthly revenue and average ticket at state and national level, counting each order once."""
    per_state = (
        sales.orders("sgl_uf_entrega", "status", "vlr_total")
        .groupBy(order_month(), "sgl_uf_entrega")
        .agg(
            F.count("*").alias("pedidos"),
            F.sum("vlr_total").alias("receita"),
            F.sum(F.when(is_cancelled(), F.col("vlr_total"))).alias("cancelado"),
        )
    )
    rollup = per_state.groupingSets(
        [["mes_ano", "sgl_uf_entrega"], ["mes_ano"]], "mes_ano", "sgl_uf_entrega"
    )
    return rollup.agg(
        F.when(F.grouping("sgl_uf_entrega") == 1, "pais")
        .otherwise("estado")
        .alias("nivel"),
        F.sum("pedidos").alias("qtd_pedidos"),
        cast_amount(F.sum("receita")).alias("receita_bruta"),
        ratio(F.sum("receita"), F.sum("pedidos")).alias("ticket_medio"),
        cast_amount(sum_or_zero("cancelado")).alias("vlr_cancelado"),
    ).select(
        "mes_ano",
        "nivel",
        "sgl_uf_entrega",
        "qtd_pedidos",
        "receita_bruta",
        "ticket_medio",
        "vlr_cancelado",
    )


def _revenue_columns(revenue: RevenueBasis) -> list[str]:
    return (
        ["qtd_produto", "vlr_unitario"]
        if revenue is RevenueBasis.LINE_VALUE
        else ["vlr_total"]
    )


def _revenue_term(revenue: RevenueBasis) -> Column:
    return line_value() if revenue is RevenueBasis.LINE_VALUE else F.col("vlr_total")


def _targets(sales: Sales) -> DataFrame:
    return sales.tables["meta"].select("id_marca", "ano", "mes", "valor")


def _compare_to_target(
    brand_months: DataFrame, actual: Column, target: Column
) -> DataFrame:
    return brand_months.select(
        "ano",
        "mes",
        F.col("id_marca").alias("id"),
        "nome_marca",
        cast_amount(actual).alias("vlr_total_vendido"),
        target.cast(MONEY).alias("vlr_meta"),
        percentage(actual, target).alias("perc_atingimento_meta"),
    )


def _aggregate_order_metrics(
    sales: Sales,
    group_keys: Sequence[str],
    revenue: RevenueBasis,
    count_brands: bool = False,
) -> DataFrame:
    """Aggregate metrics for all orders and their non-cancelled lines by month and ``group_keys``.

    Orders are counted from the order table, and products by grouping on product id. Using two
    distinct counts over a single join would shuffle every line once per count.
    """
    revenue_expr = _revenue_term(revenue)
    use_line_value = revenue is RevenueBasis.LINE_VALUE
    order_columns = (
        [*group_keys, "status"]
        if use_line_value
        else [*group_keys, "status", "vlr_total"]
    )
    line_columns = (
        ["qtd_produto", "vlr_unitario"] if use_line_value else ["qtd_produto"]
    )
    per_product = (
        sales.live_lines_or_order(*order_columns, *line_columns)
        .groupBy(order_month(), *group_keys, "id_produto")
        .agg(
            F.sum(revenue_expr).alias("valor"),
            F.count(revenue_expr).alias("parcelas"),
            F.sum("qtd_produto").alias("qtd"),
        )
    )
    line_aggs = [
        F.sum("valor").alias("valor_linhas"),
        F.sum("parcelas").alias("parcelas"),
        F.sum("qtd").alias("qtd_itens"),
        F.count("id_produto").alias("qtd_produtos_distintos"),
    ]
    if count_brands:
        per_product = per_product.join(sales.products("id_marca"), "id_produto", "left")
        line_aggs.append(F.count_distinct("id_marca").alias("qtd_marcas_distintas"))
    line_metrics = per_product.groupBy("mes_ano", *group_keys).agg(*line_aggs)

    once_per_order = revenue is RevenueBasis.PER_ORDER_TOTAL
    order_aggs = [
        F.count("*").alias("qtd_pedidos"),
        F.count_if(is_cancelled()).alias("qtd_cancelamentos"),
    ]
    if once_per_order:
        order_aggs.append(F.sum("vlr_total").alias("valor_pedidos"))
    order_metrics = (
        sales.orders(*order_columns)
        .groupBy(order_month(), *group_keys)
        .agg(*order_aggs)
    )

    revenue_column = "valor_pedidos" if once_per_order else "valor_linhas"
    count_column = (
        "parcelas" if revenue is RevenueBasis.PER_LINE_TOTAL else "qtd_pedidos"
    )
    metrics = join_groups(order_metrics, line_metrics, ["mes_ano", *group_keys])
    return metrics.withColumns(
        {
            "receita": cast_amount(revenue_column),
            "ticket_medio": ratio(revenue_column, count_column),
        }
    )
