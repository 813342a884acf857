"""Tests that the table layout allows pruning orders by month and lines by order, even after loads and updates."""

from datetime import date, datetime
from itertools import pairwise

import pyarrow.parquet as pq

from tests.small_shop import SHOP
from tests.support import (
    LARGE_SCALE_CONF,
    collect_as_lines,
    make_dataframe,
    records,
    settings,
    write_tables,
)
from tillhouse.ingest import layout
from tillhouse.sources.parquet import ParquetFolder


def test_loads_and_updates_rewrite_only_affected_month_partitions(
    spark, warehouse, tmp_path
):
    table = warehouse.create_layers(
        ParquetFolder(spark, write_tables(tmp_path / "shop", **SHOP))
    ).trusted("pedido")
    layout.organize_orders(warehouse)
    partitions_before = table.parts
    table.append(
        make_dataframe(spark, "pedido", records("id data", (105, "2024-04-02")))
    )
    assert collect_as_lines(
        layout.read_orders_for_month(warehouse, date(2024, 4, 9)), "id"
    ) == ["105"]

    updates = records(
        "id id_pedido status alterado_em", (1, 104, "CANCELADO", "2024-04-01")
    )
    layout.update_stored_orders(
        warehouse,
        make_dataframe(spark, "pedido_alteracao", updates),
        datetime(2024, 4, 3),
    )
    assert sorted(
        month
        for month, partition in table.parts.items()
        if partition != partitions_before.get(month)
    ) == ["2024-03-01", "2024-04-01"]
    march_df = layout.read_orders_for_month(warehouse, date(2024, 3, 1))
    assert collect_as_lines(march_df, "id", "status") == [
        "103,FINALIZADO",
        "104,CANCELADO",
    ]
    assert (
        all("2024-03-01" in path for path in march_df.inputFiles())
        and table.read().count() == 6
    )


def test_order_line_files_have_non_overlapping_order_id_ranges(
    spark, warehouse, samples
):
    source = ParquetFolder(spark, samples("sf0.001"))
    with settings(spark, LARGE_SCALE_CONF):
        layout.organize_lines(warehouse.create_layers(source))
    files = [
        pq.read_table(path.removeprefix("file:"))
        for path in warehouse["pedido_item"].inputFiles()
    ]
    order_ids = [
        order_id
        for ids in sorted(file["id_pedido"].to_pylist() for file in files)
        for order_id in ids
    ]
    assert len(files) == 3 and all(
        prev_id <= next_id for prev_id, next_id in pairwise(order_ids)
    )
    assert collect_as_lines(warehouse["pedido_item"]) == collect_as_lines(
        source["pedido_item"]
    )
