"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    Stopped,
    append_parquet_file,
    collect_as_lines,
    assert_same_rows,
    run_sql,
    stopping_before_write,
    write_tables,
)
from tillhouse.ingest.loader import AUDIT_LOG, read_quarantine
from tillhouse.ingest.sql import ACCEPTED_ORDERS
from tillhouse.model import ORDERS
from tillhouse.operators.relational import sum_by
from tillhouse.quality.report import HISTORY_TABLE
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import BatchId
from tillhouse.streaming import orders, queries, sql, totals
from tillhouse.streaming.runtime import MergeOnReadTable

TABLES = generate_edge_case_tables(seed=2)


def run_stream_with_restart(folder, streamed_tables, run_query, stop_before):
    """Deliver ``streamed_tables`` in two halves, each in reverse order, interrupting and restarting the second run."""
    halves = {name: (TABLES[name][1::2], TABLES[name][::2]) for name in streamed_tables}
    write_tables(
        folder, **TABLES | {name: first[::-1] for name, (first, _) in halves.items()}
    )
    run_query()
    for name, (_, second) in halves.items():
        append_parquet_file(folder, name, second[::-1])
    with stopping_before_write(stop_before), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_query()
    run_query()
    return run_query()


@pytest.mark.parametrize(
    "query, statement, streamed, stop_before",
    [
        (
            queries.stream_order_upserts,
            sql.CURRENT_ORDERS,
            ["pedido_alteracao"],
            orders.CURRENT_ORDERS_TABLE,
        ),
        (
            queries.stream_daily_sales,
            sql.DAILY_SALES,
            ["pedido"],
            totals.DAILY_SALES_TABLE,
        ),
        (
            queries.stream_best_sellers,
            sql.LIVE_BEST_SELLERS,
            ["pedido_item"],
            totals.CURRENT_BEST_SELLERS_TABLE,
        ),
        (
            queries.stream_order_line_matching,
            sql.ORDER_LINE_MATCHES,
            ["pedido", "pedido_item"],
            orders.MATCHING_COUNTS_TABLE,
        ),
        (
            queries.stream_quality_monitor,
            sql.DAILY_ORDER_CHECKS,
            ["pedido"],
            HISTORY_TABLE,
        ),
    ],
    ids=["upserts", "daily_sales", "best_sellers", "matching", "monitor"],
)
def test_restarted_stream_matches_batch_result(
    spark, warehouse, tmp_path, query, statement, streamed, stop_before
):
    folder = str(tmp_path / "tables")
    result = run_stream_with_restart(
        folder, streamed, lambda: query(spark, folder, warehouse.root), stop_before
    )
    assert_same_rows(result.toArrow(), run_sql(folder, statement))


def test_late_update_corrects_transitions_and_writes_only_affected_orders(
    spark, warehouse, tmp_path
):
    folder = str(tmp_path / "tables")
    tables = warehouse.trusted(orders.STATUS_UPDATES_TABLE), warehouse.refined(
        orders.TRANSITION_COUNTS_TABLE
    )

    def run_query():
        return queries.stream_status_transitions(spark, folder, warehouse.root)

    run_stream_with_restart(
        folder, ["pedido_alteracao"], run_query, orders.TRANSITION_COUNTS_TABLE
    )
    parts_before = [table.parts for table in tables]
    append_parquet_file(
        folder,
        "pedido_alteracao",
        [{"id": -1, "id_pedido": 7, "status": "PAGO", "alterado_em": "2023-06-01"}],
    )
    assert_same_rows(run_query().toArrow(), run_sql(folder, sql.STATUS_TRANSITIONS))
    for table, old_parts in zip(tables, parts_before):
        assert old_parts.items() < table.parts.items()
        assert (
            0
            < table.read(table.parts.keys() - old_parts.keys()).count()
            <= 5
            < table.read().count() / 30
        )


def test_merge_on_read_table_compacts_in_tiers_and_replay_returns_same_revisions(
    spark, warehouse
):
    totals_table = MergeOnReadTable(
        warehouse.refined("totals"), "id", partial(sum_by, key=["id"]), fan_in=2
    )
    increments = spark.range(3).withColumn("units", F.lit(1))
    part_counts = []
    for batch_number in range(5):
        totals_table.absorb(increments, BatchId("test", batch_number))
        part_counts.append(len(totals_table.table.parts))
    assert part_counts == [1, 2, 2, 3, 2]
    before, after = totals_table.revisions(increments, BatchId("test", 4))
    assert collect_as_lines(before, "units") == ["4"] * 3 and collect_as_lines(
        after
    ) == collect_as_lines(totals_table.read()) == ["0,5", "1,5", "2,5"]


def test_lines_are_counted_when_late_order_or_product_arrives(
    spark, warehouse, tmp_path
):
    initial_rows = {
        name: [row for row in TABLES[name] if row["id"] % 2]
        for name in ("pedido", "produto", "pedido_item")
    }
    folder = write_tables(tmp_path / "tables", **TABLES | initial_rows)

    def append_remaining_rows(name):
        append_parquet_file(
            folder, name, [row for row in TABLES[name] if row["id"] % 2 == 0]
        )

    queries.stream_best_sellers(spark, folder, warehouse.root)
    append_remaining_rows("pedido")
    append_remaining_rows("pedido_item")
    with stopping_before_write(totals.RUNNING_UNITS_TABLE), pytest.raises(Stopped):
        queries.stream_best_sellers(spark, folder, warehouse.root)
    queries.stream_best_sellers(spark, folder, warehouse.root)
    append_remaining_rows("produto")
    result = queries.stream_best_sellers(spark, folder, warehouse.root)
    assert_same_rows(result.toArrow(), run_sql(folder, sql.LIVE_BEST_SELLERS))


def test_late_arriving_earlier_record_supersedes_loaded_order(
    spark, warehouse, tmp_path
):
    folder = str(tmp_path / "tables")
    report = run_stream_with_restart(
        folder,
        ["carga_csv"],
        lambda: queries.load_new_order_files(spark, folder, warehouse.root),
        AUDIT_LOG,
    )
    assert not warehouse.trusted("pedido_recebido").read().where("deslocado").isEmpty()
    assert_same_rows(report.toArrow(), run_sql(folder, sql.ORDER_FILE_OUTCOMES))

    appended = (
        warehouse["pedido"]
        .exceptAll(ParquetFolder(spark, folder)["pedido"])
        .select(*ORDERS.field_names)
    )
    assert_same_rows(appended.toArrow(), run_sql(folder, ACCEPTED_ORDERS))
    record_count, rejected_count = report.agg(
        F.sum("qtd_registros"), F.sum("qtd_rejeitados")
    ).first()
    assert collect_as_lines(
        warehouse.trusted(AUDIT_LOG).read(), F.count("*"), F.sum("qtd_registros")
    ) == [f"2,{record_count}"]
    assert collect_as_lines(
        read_quarantine(warehouse), F.count("*"), F.count_distinct("id")
    ) == [f"{rejected_count},{rejected_count}"]
