"""Return on investment (ROI) of marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, or_zero, ratio
from tillhouse.sales import Sales, is_completed


def campaign_return(sales: Sales) -> DataFrame:
    """Compute each campaign's ROI and count its completed orders inside and outside the campaign period.

    A null start or end date is treated as unbounded. A customer counts as new if they have an order
    attributed to the campaign on the date of their first completed order. Orders are pre-aggregated to the
    earliest date per customer and campaign before the window, so high-volume customers do not cause skew.
    """
    campaigns = sales.tables["campanha"]
    order_date = F.col("data")
    periods = campaigns.select("id_campanha", "data_inicio", "data_fim")
    in_period = order_date.between(
        F.coalesce("data_inicio", order_date), F.coalesce("data_fim", order_date)
    )

    is_attributed = is_completed() & F.col("id_campanha").isNotNull()
    daily = (
        sales.orders("id_campanha", "vlr_total", "vlr_desconto", where=is_attributed)
        .groupBy("id_campanha", order_date)
        .agg(
            F.count("*").alias("pedidos"),
            F.sum("vlr_total").alias("receita"),
            F.sum("vlr_desconto").alias("desconto"),
        )
    )
    totals = (
        daily.join(periods, "id_campanha")
        .groupBy("id_campanha")
        .agg(
            *(
                F.sum(F.when(in_period, F.col(name))).alias(name)
                for name in ("pedidos", "receita", "desconto")
            ),
            F.sum(F.when(~in_period, F.col("pedidos"))).alias("fora"),
        )
    )

    completed_orders = (
        sales.tables["pedido"].where(is_completed()).dropna(subset="cliente_id_hash")
    )
    earliest_per_campaign = completed_orders.groupBy(
        "cliente_id_hash", "id_campanha"
    ).agg(F.min(order_date).alias("data"))
    with_first_purchase = earliest_per_campaign.withColumn(
        "estreia", F.min(order_date).over(Window.partitionBy("cliente_id_hash"))
    )
    acquisitions = (
        with_first_purchase.where(order_date == F.col("estreia"))
        .groupBy("id_campanha", order_date)
        .count()
        .join(periods, "id_campanha")
    )
    new_customers = (
        acquisitions.where(in_period)
        .groupBy("id_campanha")
        .agg(F.sum("count").alias("novos"))
    )

    net_revenue = or_zero("receita") - or_zero("desconto")
    return (
        campaigns.join(totals, "id_campanha", "left")
        .join(new_customers, "id_campanha", "left")
        .select(
            "id_campanha",
            "nome",
            "tipo",
            "investimento",
            or_zero("pedidos").alias("qtd_pedidos"),
            or_zero("fora").alias("qtd_fora_periodo"),
            cast_amount(or_zero("receita")).alias("receita"),
            cast_amount(or_zero("desconto")).alias("vlr_desconto"),
            or_zero("novos").alias("qtd_clientes_novos"),
            F.when(F.col("investimento") > 0, ratio(net_revenue, "investimento")).alias(
                "retorno"
            ),
        )
    )
