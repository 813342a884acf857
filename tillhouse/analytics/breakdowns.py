"""Sales breakdowns: channel and campaign, seasonality, brand penetration and cancellation losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import (
    cast_amount,
    or_zero,
    percentage,
    ratio,
    sum_or_zero,
)
from tillhouse.sales import (
    Sales,
    is_line_or_order_cancelled,
    line_value,
    order_month,
    region_label,
)


def channel_campaign_sales(sales: Sales) -> DataFrame:
    """Aggregate completed sales by quarter, channel and campaign, with subtotals per channel and per quarter.

    ``nivel`` distinguishes a null id in a subtotal row from a null id in the source orders.
    """
    order_columns = [
        "id_canal",
        "id_campanha",
        "cliente_id_hash",
        "vlr_desconto",
        "vlr_frete",
    ]
    orders = (
        sales.sold_lines(*order_columns, "qtd_produto", "vlr_unitario")
        .groupBy(
            "id_pedido", F.trunc("data", "quarter").alias("trimestre"), *order_columns
        )
        .agg(F.sum("qtd_produto").alias("qtd"), F.sum(line_value()).alias("valor"))
    )
    keys = ["trimestre", "id_canal", "id_campanha"]
    level = F.when(F.grouping("id_canal") == 1, "trimestre").when(
        F.grouping("id_campanha") == 1, "canal"
    )
    totals = orders.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.otherwise("campanha").alias("nivel"),
        F.count("*").alias("qtd_pedidos"),
        F.count_distinct("cliente_id_hash").alias("qtd_clientes"),
        sum_or_zero("qtd").alias("qtd_vendida"),
        cast_amount(sum_or_zero("valor")).alias("vlr_total"),
        cast_amount(sum_or_zero("vlr_desconto")).alias("vlr_desconto"),
        cast_amount(sum_or_zero("vlr_frete")).alias("vlr_frete"),
    )
    return totals.select(
        "trimestre", "nivel", *totals.drop("trimestre", "nivel").columns
    )


def product_seasonality(sales: Sales) -> DataFrame:
    """Aggregate units sold by product, region and calendar month across all years.

    ``indice_sazonal`` is 1.00 in an average month, and ``mes_pico`` flags the peak months.
    """
    monthly = (
        sales.with_place(sales.sold_lines("id_geografia_entrega", "qtd_produto"))
        .groupBy("id_produto", region_label(), F.month("data").alias("mes"))
        .agg(sum_or_zero("qtd_produto").alias("total_qtd"))
        .join(sales.products(), "id_produto")
    )
    window = Window.partitionBy("id_produto", "regiao")
    units = F.col("total_qtd")
    with_annual_stats = monthly.withColumns(
        {"ano": F.sum(units).over(window), "pico": F.max(units).over(window)}
    )
    return with_annual_stats.select(
        *monthly.columns,
        F.when(F.col("ano") > 0, ratio(units * 12, "ano")).alias("indice_sazonal"),
        (units == F.col("pico")).alias("mes_pico"),
    )


def brand_penetration(sales: Sales) -> DataFrame:
    """Compute each brand's share of orders and customers per month and state.

    Each order is counted once per brand, and once under a null brand that represents the total,
    so numerators and denominators are computed in the same pass. Brand cardinality is low, so
    the set collected for an order stays small regardless of its line count.
    """
    market_keys = ["mes_ano", "sgl_uf_entrega"]
    brand = F.col("id_marca")
    lines = sales.sold_lines("sgl_uf_entrega", "cliente_id_hash").where(
        F.col("sgl_uf_entrega").isNotNull()
    )
    orders = (
        sales.with_products(lines, "id_marca")
        .groupBy("id_pedido", order_month(), "sgl_uf_entrega", "cliente_id_hash")
        .agg(F.collect_set(brand).alias("marcas"))
    )
    brand_counts = (
        orders.withColumn("id_marca", F.explode(F.array_append("marcas", F.lit(None))))
        .groupBy(*market_keys, "id_marca")
        .agg(
            F.count("*").alias("qtd_pedidos"),
            F.count_distinct("cliente_id_hash").alias("qtd_clientes"),
        )
    )

    def pct_of_market(column: str) -> Column:
        return percentage(
            column,
            F.max(F.when(brand.isNull(), F.col(column))).over(
                Window.partitionBy(*market_keys)
            ),
        )

    shares = brand_counts.withColumns(
        {
            "pct_pedidos": pct_of_market("qtd_pedidos"),
            "pct_clientes": pct_of_market("qtd_clientes"),
        }
    )
    return shares.where(brand.isNotNull())


def cancellation_losses(sales: Sales) -> DataFrame:
    """Compute the cancelled share of ordered value per brand and state, with the overall brand and state rates."""
    lines = sales.lines(
        "status", "sgl_uf_entrega", "flg_cancelado", "qtd_produto", "vlr_unitario"
    )
    totals = sales.totals_by(
        "id_marca",
        lines,
        ["sgl_uf_entrega"],
        vlr_pedido=line_value(),
        vlr_perdido=F.when(is_line_or_order_cancelled(), line_value()),
    )
    totals = totals.withColumns(
        {name: cast_amount(or_zero(name)) for name in ("vlr_pedido", "vlr_perdido")}
    )

    def loss_pct(lost: Column, ordered: Column) -> Column:
        return F.when(ordered > 0, percentage(lost, ordered))

    def loss_pct_by(key: str) -> Column:
        window = Window.partitionBy(key)
        return loss_pct(
            F.sum("vlr_perdido").over(window), F.sum("vlr_pedido").over(window)
        )

    return totals.withColumns(
        {
            "pct_perdido": loss_pct(F.col("vlr_perdido"), F.col("vlr_pedido")),
            "pct_marca": loss_pct_by("id_marca"),
            "pct_estado": loss_pct_by("sgl_uf_entrega"),
        }
    )
