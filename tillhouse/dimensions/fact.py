"""Sales fact table: one row per active order line, with its allocated share of the order's discount and freight."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dimensions.histories import start_of_day_product_versions
from tillhouse.functions.arithmetic import cast_amount, or_zero, prorate_to_cents
from tillhouse.functions.dates import truncate_to_month
from tillhouse.model import MONEY, REFINED
from tillhouse.operators.ordering import SkewAwareWindow
from tillhouse.operators.versions import join_as_of
from tillhouse.sales import Sales, line_value
from tillhouse.sources.warehouse import StoredTable, Warehouse

SALES_FACT = "fato_vendas"

ALLOCATED_AMOUNT_COLUMNS = ("vlr_desconto", "vlr_frete")
FACT_MEASURES = ("qtd_vendida", "vlr_total", *ALLOCATED_AMOUNT_COLUMNS)


def allocate_order_amounts(sales: Sales, *order_columns: str) -> DataFrame:
    """Return active order lines with ``order_columns`` and the order's discount and freight prorated by line value.

    Allocations are truncated to cents. The order's last line gets the remainder, or the full amount
    if no line has a positive value, so the allocations always sum to the order's amounts.
    """
    lines = sales.live_lines(
        *order_columns, *ALLOCATED_AMOUNT_COLUMNS, "qtd_produto", "vlr_unitario"
    )
    return _allocate_to_lines(lines, sales.huge_orders, *order_columns)


def _allocate_to_lines(
    lines: DataFrame, skewed_order_ids: list[int], *passthrough_columns: str
) -> DataFrame:
    """Build fact rows by prorating the order-level `ALLOCATED_AMOUNT_COLUMNS` in ``lines``, keeping ``passthrough_columns``."""
    lines = lines.withColumn("peso", F.greatest(line_value(), F.lit(0)))
    allocations = {
        f"parte_{name}": or_zero(
            prorate_to_cents(F.col(name), F.col("peso"), F.col("peso_total"))
        ).cast(MONEY)
        for name in ALLOCATED_AMOUNT_COLUMNS
    }
    prorated_lines = (
        SkewAwareWindow.of(lines, "id_pedido", ["id_item"], skewed_order_ids)
        .with_totals(peso_total=F.sum("peso"), ultimo_item=F.max("id_item"))
        .with_columns(**allocations)
        .with_totals(
            **{
                f"soma_{name}": F.sum(f"parte_{name}")
                for name in ALLOCATED_AMOUNT_COLUMNS
            }
        )
        .rows
    )
    is_last_line = (F.col("id_item") == F.col("ultimo_item")).cast("int")
    return prorated_lines.select(
        F.col("id_item").alias("id"),
        "id_pedido",
        "data",
        *passthrough_columns,
        "id_produto",
        F.col("qtd_produto").alias("qtd_vendida"),
        cast_amount(line_value()).alias("vlr_total"),
        *(
            (
                F.col(f"parte_{name}")
                + is_last_line * (F.col(name) - F.col(f"soma_{name}"))
            )
            .cast(MONEY)
            .alias(name)
            for name in ALLOCATED_AMOUNT_COLUMNS
        ),
    )


def list_order_months(sales: Sales) -> list[date]:
    """Return the first day of each month that has orders, in ascending order."""
    return sorted(
        row[0]
        for row in sales.tables["pedido"]
        .select(truncate_to_month("data"))
        .distinct()
        .collect()
    )


def sales_fact(sales: Sales, product_updates: DataFrame) -> DataFrame:
    """Return the `allocate_order_amounts` rows with the product's brand, category and list price as of the order date.

    Products are joined first, while the rows are still narrow: the customer hash alone is wider than an entire order line.
    """
    order_columns = [
        "id_canal",
        "id_campanha",
        "id_geografia_entrega",
        "cliente_id_hash",
    ]
    product_columns = ["id_marca", "id_categoria", "preco_sugerido"]
    lines = sales.live_lines("qtd_produto", "vlr_unitario").withColumnRenamed(
        "id_item", "id"
    )
    versions = start_of_day_product_versions(product_updates)
    lines_with_products = join_as_of(
        lines,
        versions,
        "id_produto",
        "data",
        list_order_months(sales),
        sales.hot_products,
    )
    enriched_lines = sales.with_order_columns(
        lines_with_products.withColumnRenamed("id", "id_item"),
        *order_columns,
        *ALLOCATED_AMOUNT_COLUMNS,
    )
    return (
        _allocate_to_lines(
            enriched_lines, sales.huge_orders, *order_columns, *product_columns
        )
        .select(
            "id",
            "id_pedido",
            "data",
            *order_columns,
            "id_produto",
            *product_columns,
            *FACT_MEASURES,
        )
        .withColumnRenamed("id_geografia_entrega", "id_geografia")
    )


def store_fact(
    warehouse: Warehouse, fact: DataFrame, layer: str = REFINED
) -> StoredTable:
    """Overwrite the fact table, partitioned by month so that ``read(["2024-01-01"])`` opens only that month's files.

    Rows are clustered by order, so the repeated order-level columns compress to little more than one copy.
    """
    return warehouse.table(layer, SALES_FACT).replace(
        fact, truncate_to_month("data"), ["id_pedido"], together=["id_pedido"]
    )
