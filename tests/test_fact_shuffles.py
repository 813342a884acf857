"""Tests that building the sales fact minimizes shuffles of wide order columns."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    collect_as_lines,
    make_tables,
    records,
    settings,
)
from tillhouse.dimensions.fact import sales_fact, store_fact
from tillhouse.sales import Sales


def test_product_join_does_not_shuffle_customer_hash(spark, capsys):
    tables = make_tables(
        spark,
        pedido=records("id data cliente_id_hash", (1, "2024-01-02", "a")),
        pedido_item=records("id id_pedido id_produto flg_cancelado", (1, 1, 7, "N")),
        produto_alteracao=records(
            "id id_produto id_marca alterado_em", (1, 7, 3, "2024-01-01")
        ),
    )
    with settings(spark, LARGE_SCALE_CONF):
        fact_df = sales_fact(Sales(tables), tables["produto_alteracao"])
        fact_df.explain("formatted")
        assert collect_as_lines(fact_df, "id", "cliente_id_hash", "id_marca") == [
            "1,a,3"
        ]
    shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(id_produto",
        capsys.readouterr().out,
    )
    assert any("qtd_" in columns for columns in shuffle_inputs)
    assert not any("cliente_id_hash" in columns for columns in shuffle_inputs)


def test_lines_of_same_order_are_colocated_in_one_file(spark, warehouse):
    fact_df = spark.range(400).withColumns(
        {"id_pedido": F.col("id") % 50, "data": F.lit("2024-01-02").cast("date")}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = store_fact(warehouse, fact_df).read()
    assert len(stored_df.inputFiles()) > 1 and stored_df.count() == 400
    assert stored_df.select("id_pedido", "_metadata.file_path").distinct().count() == 50


@pytest.mark.parametrize("lines_per_order", [2, 30], ids=["ordinary", "huge"])
def test_deferred_join_of_order_columns_matches_single_join(spark, lines_per_order):
    duplicate_orders = [
        (1, "2024-01-01", 1),
        (1, "2024-01-01", 1),
        (None, "2024-01-01", 1),
    ]
    conflicting_orders = [
        (2, "2024-01-01", 1),
        (2, "2024-01-01", None),
        (2, "2024-02-01", 3),
        (2, None, 4),
    ]
    lines = [
        (100 * order_id + line, order_id, 7)
        for order_id in (1, 2, 3)
        for line in range(lines_per_order)
    ]
    sales = Sales(
        make_tables(
            spark,
            pedido=records("id data id_canal", *duplicate_orders, *conflicting_orders),
            pedido_item=records(
                "id id_pedido id_produto", *lines, *lines, (0, None, 7)
            ),
        )
    )
    columns = ["id_pedido", "data", "id_item", "id_canal"]
    with settings(spark, LARGE_SCALE_CONF):
        deferred_join_rows = collect_as_lines(
            sales.with_order_columns(sales.lines(), "id_canal"), *columns
        )
        assert deferred_join_rows == collect_as_lines(sales.lines("id_canal"), *columns)
    assert len(deferred_join_rows) == 5 * lines_per_order
