"""Task count scales with table size so that task size stays bounded."""

import math
from importlib import import_module

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, records, settings, write_tables
from tillhouse.sales import Sales
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse

ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INPUT_PER_PARTITION = "spark.tillhouse.inputPerPartition"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# A few thousand rows simulate tables that are far too large for the session's two shuffle partitions.
FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    INITIAL_PARTITIONS: "2",
}


@pytest.fixture
def cramped(spark):
    input_size_conf = {
        INPUT_PER_PARTITION: str(64_000 // spark.sparkContext.defaultParallelism)
    }
    with settings(spark, FEW_PARTITIONS_CONF | input_size_conf):
        yield spark


def shop(folder, num_orders):
    """Write sales tables containing ``num_orders`` orders of four lines each."""
    orders = (
        (order_id, "2024-01-01", "FINALIZADO", "SP", "9.00")
        for order_id in range(num_orders)
    )
    lines = (
        (line_id, line_id // 4, line_id, "N", 1, "2.00")
        for line_id in range(4 * num_orders)
    )
    return write_tables(
        folder,
        pedido=records("id data status sgl_uf_entrega vlr_total", *orders),
        pedido_item=records(
            "id id_pedido id_produto flg_cancelado qtd_produto vlr_unitario", *lines
        ),
        produto=records("id nome id_marca", (1, "Caneca", 1)),
        marca=records("id nome", (1, "Alfa")),
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_join_partition_size_is_stable_when_input_quadruples(cramped, tmp_path):
    small, large = (
        Sales.in_folder(cramped, shop(tmp_path / str(size), size))
        for size in (1500, 6000)
    )
    assert max_partition_rows(large.lines_or_order()) < 1.5 * max_partition_rows(
        small.lines_or_order()
    )
    assert large.lines_or_order().count() == 24_000


@pytest.mark.parametrize("source", ["folder", "warehouse"])
def test_large_aggregation_is_not_limited_to_session_shuffle_partitions(
    cramped, tmp_path, source
):
    tables = ParquetFolder(cramped, shop(tmp_path / "tables", 6000))
    if source == "warehouse":
        tables = Warehouse(cramped, str(tmp_path / "warehouse")).create_layers(tables)
    with settings(
        cramped,
        {
            ADVISORY_PARTITION_SIZE: "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    ):
        assert (
            max_partition_rows(tables["pedido_item"].groupBy("id_produto").count())
            < 24_000 / 4
        )


def test_session_advisory_size_and_higher_partition_count_are_preserved(
    cramped, tmp_path
):
    session_conf = {ADVISORY_PARTITION_SIZE: "128m", INITIAL_PARTITIONS: "5000"}
    with settings(cramped, session_conf):
        Sales.in_folder(cramped, shop(tmp_path, 1500)).lines()
        assert {name: cramped.conf.get(name) for name in session_conf} == session_conf


@pytest.mark.parametrize(
    "package, query",
    [
        ("quality", "validate_refined_layer"),
        ("quality", "quality_report"),
        ("quality", "reconcile_marts_by_month"),
        ("marts", "publish_ranking_reports"),
        ("marts", "refresh_region_ranking"),
        ("analytics", "cancellation_losses"),
        ("marts", "top_products_by_region"),
        ("analytics", "brand_penetration"),
        ("marts", "regional_sales"),
        ("marts", "kpi_trend"),
        ("marts", "sales_kpis"),
        ("analytics", "channel_campaign_sales"),
        ("quality", "order_total_mismatches"),
        ("marts", "best_sellers_by_state"),
    ],
)
def test_sales_join_task_count_scales_with_input_size(
    cramped, tmp_path, package, query
):
    folder = shop(tmp_path, 1500)
    sc = cramped.sparkContext
    input_bytes = sum(
        path.stat().st_size
        for name in ("pedido", "pedido_item")
        for path in tmp_path.glob(f"{name}.*/*")
    )
    sc.setLocalProperty("spark.jobGroup.id", query)
    try:
        getattr(import_module(f"tillhouse.{package}.queries"), query)(
            cramped, folder
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert math.ceil(input_bytes / int(cramped.conf.get(INPUT_PER_PARTITION))) in {
        stage.numTasks for stage in stages
    }


@pytest.mark.parametrize(
    "package, query, view",
    [
        ("plans", "daily_batch_run", "lines_or_order"),
        ("plans", "stage_run_times", "lines_or_order"),
        ("dimensions", "publish_star_schema", "live_lines"),
        ("quality", "validate_star_schema", "live_lines"),
    ],
)
def test_join_partitions_stay_small_when_job_rewrites_sales_tables(
    cramped, tmp_path, monkeypatch, package, query, view
):
    original_join = getattr(Sales, view)
    max_row_counts = []

    def instrumented_join(sales, *columns):
        lines = original_join(sales, *columns)
        max_row_counts.append(max_partition_rows(lines))
        return lines

    monkeypatch.setattr(Sales, view, instrumented_join)
    getattr(import_module(f"tillhouse.{package}.queries"), query)(
        cramped, shop(tmp_path, 1500)
    )
    assert max(max_row_counts) < 6000 / 4
