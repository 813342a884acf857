"""Storage layout that lets a month's orders or an order's lines be read without a full scan.

Orders are partitioned by month and sorted by day and state. Lines are sorted by order across
files, so file statistics allow data skipping when looking up an order.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, sum_or_zero
from tillhouse.functions.dates import truncate_to_month
from tillhouse.ingest.updates import updated_orders
from tillhouse.model import ORDER_LINES, ORDERS
from tillhouse.operators.relational import filter_by_keys
from tillhouse.sales import Sales, is_cancelled, line_value, order_month
from tillhouse.sources.warehouse import StoredTable, Warehouse, collect_partitions

_MONTH_PARTITION_PATTERN = re.compile(r"[-+]?\d{4,}-\d\d-01")


def organize_orders(warehouse: Warehouse) -> None:
    """Move appended orders into their monthly partitions and deduplicate them. Other partitions are unchanged."""
    _rewrite_months(
        warehouse.trusted(ORDERS.name), [], lambda orders: orders.distinct()
    )


def update_stored_orders(
    warehouse: Warehouse, updates: DataFrame, run_time: datetime
) -> None:
    """Atomically apply each stored order's latest change in ``updates``, and partition as `organize_orders` does.

    Only the monthly partitions that contain an updated order are rewritten.
    """
    table = warehouse.trusted(ORDERS.name)
    partitioned_orders = table.read(
        filter(_MONTH_PARTITION_PATTERN.fullmatch, table.parts)
    )
    affected_months = collect_partitions(
        filter_by_keys(
            partitioned_orders, updates.select(F.col("id_pedido").alias("id"))
        ),
        truncate_to_month("data"),
    )
    _rewrite_months(
        table, affected_months, lambda orders: updated_orders(orders, updates, run_time)
    )


def organize_lines(warehouse: Warehouse) -> None:
    """Rewrite the order lines, sorted by order. Loads append sorted lines, so this is rarely needed."""
    table = warehouse.trusted(ORDER_LINES.name)
    # Salt with the input partition id so that even duplicate lines can be spread across several files.
    repartitioned = (
        table.read()
        .withColumn("_task", F.spark_partition_id())
        .repartitionByRange(*ORDER_LINES.sorted_by, "_task")
    )
    table.replace(
        repartitioned.drop("_task").sortWithinPartitions(*ORDER_LINES.sorted_by)
    )


def read_orders_for_month(warehouse: Warehouse, month: date) -> DataFrame:
    """Read one month's orders from its partition and from loads that aren't partitioned yet."""
    table = warehouse.trusted(ORDERS.name)
    month_start = month.replace(day=1)
    orders = table.read([month_start.isoformat(), *_list_unpartitioned_parts(table)])
    return orders.where(
        F.col("data").between(month_start, F.last_day(F.lit(month_start)))
    )


def compute_control_totals(sales: Sales) -> DataFrame:
    """Return order and line counts and amounts by month and state. Orphan lines get a null month and state."""
    lines = (
        sales.tables[ORDER_LINES.name]
        .select("id", "id_pedido", line_value().alias("valor"))
        .distinct()
    )
    line_totals = lines.groupBy("id_pedido").agg(
        F.count("*").alias("linhas"), F.sum("valor").alias("valor")
    )
    orders = sales.orders("sgl_uf_entrega", "status", "vlr_total").join(
        line_totals, "id_pedido", "full"
    )
    return orders.groupBy(order_month(), "sgl_uf_entrega").agg(
        F.count("data").alias("qtd_pedidos"),
        F.count_if(is_cancelled()).alias("qtd_cancelamentos"),
        cast_amount(sum_or_zero("vlr_total")).alias("vlr_total"),
        sum_or_zero("linhas").alias("qtd_linhas"),
        cast_amount(sum_or_zero("valor")).alias("vlr_linhas"),
    )


def _list_unpartitioned_parts(table: StoredTable) -> list[str]:
    return [
        name for name in table.parts if not _MONTH_PARTITION_PATTERN.fullmatch(name)
    ]


def _rewrite_months(
    table: StoredTable, months: list[str], transform: Callable[[DataFrame], DataFrame]
) -> None:
    unpartitioned = _list_unpartitioned_parts(table)
    parts = [
        *unpartitioned,
        *months,
        *collect_partitions(table.read(unpartitioned), truncate_to_month("data")),
    ]
    table.replace_partitions(
        transform(table.read(parts)),
        truncate_to_month("data"),
        parts,
        order=ORDERS.sorted_by,
    )
