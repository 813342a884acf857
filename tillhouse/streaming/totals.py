"""Sales aggregates and order quality checks, updated incrementally as orders and lines arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.arithmetic import cast_amount, percentage, sum_or_zero
from tillhouse.marts.monthly import rank_in_state
from tillhouse.operators.relational import filter_by_keys, sum_by, union_all
from tillhouse.operators.staging import stage, staging_scope
from tillhouse.quality.findings import get_row_rules
from tillhouse.quality.report import HISTORY_TABLE, to_history_rows, status_if
from tillhouse.sales import Sales, is_cancelled, is_active_line, order_month
from tillhouse.sources.parquet import TableSource
from tillhouse.sources.warehouse import BatchId, Warehouse
from tillhouse.streaming.runtime import (
    IncrementalTable,
    deduplicate_stream,
    start_stream,
)

DAILY_SALES_TABLE = "vendas_diarias"
RECEIVED_UNITS_TABLE = "unidades_recebidas"
RUNNING_UNITS_TABLE = "unidades_mensal_estado"
CURRENT_BEST_SELLERS_TABLE = "mais_vendidos_atuais"
MONITOR_NAME = "monitor_pedidos"

MONITORED_RULES = ("total_null", "total_negative", "state_format")
MONITOR_CHECKS = (*MONITORED_RULES, "unknown_day", "repeated")


def maintain_daily_sales(
    warehouse: Warehouse, orders: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate orders, cancellations, late arrivals and revenue by order date and state into `DAILY_SALES_TABLE`."""
    key = ["data", "sgl_uf_entrega"]
    totals_table = IncrementalTable(
        warehouse.refined(DAILY_SALES_TABLE), F.year("data"), partial(sum_by, key=key)
    )

    def process_batch(new_orders: DataFrame, batch: BatchId) -> None:
        batch_totals = new_orders.groupBy(*key).agg(
            F.count("*").alias("qtd_pedidos"),
            F.count_if("cancelado").alias("qtd_cancelamentos"),
            F.count_if("atrasado").alias("qtd_atrasados"),
            cast_amount(sum_or_zero("vlr_total")).alias("receita_bruta"),
        )
        totals_table.absorb(batch_totals, batch)

    is_late = F.datediff(F.col("criado_em").cast("date"), "data") > 1
    projected_df = orders.select(
        "id",
        *key,
        "vlr_total",
        is_cancelled().alias("cancelado"),
        is_late.alias("atrasado"),
    )
    return start_stream(
        warehouse,
        DAILY_SALES_TABLE,
        deduplicate_stream(projected_df),
        process_batch,
        trigger_interval,
    )


def maintain_best_sellers(
    warehouse: Warehouse,
    lines: DataFrame,
    sales: Sales,
    top_n: int = 10,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top products by non-cancelled units for each month and state in `CURRENT_BEST_SELLERS_TABLE`.

    Orders and products are looked up in ``sales``. Running totals are kept for all products, since
    any of them may enter the top N, and the months affected by a batch are re-ranked. Units with no
    matching order or product stay pending, and the lookup is retried on every batch and at startup.
    """
    key = ["mes_ano", "sgl_uf_entrega", "id_produto"]
    month = F.col("mes_ano")
    received_table = warehouse.trusted(RECEIVED_UNITS_TABLE)
    ranking_table = warehouse.refined(CURRENT_BEST_SELLERS_TABLE)
    running_units = IncrementalTable(
        warehouse.refined(RUNNING_UNITS_TABLE), month, partial(sum_by, key=key)
    )

    def update_rankings(batch: BatchId) -> None:
        matched_df = received_table.read([batch.name]).where(month.isNotNull())
        affected_months = running_units.absorb(
            matched_df.select(*key, F.col("qtd_produto").alias("total_qtd")), batch
        )
        product_totals = running_units.table.read(affected_months).join(
            sales.products("nome_produto"), "id_produto"
        )
        ranking_table.replace_partitions(
            rank_in_state(product_totals, top_n), month, affected_months, batch
        )

    def process_batch(new_lines: DataFrame, batch: BatchId) -> None:
        # Persist the lookup result first. It could differ on replay, as more orders may have arrived by then.
        if not received_table.holds(batch):
            pending_dfs = (
                [received_table.read().where(month.isNull())]
                if received_table.exists()
                else []
            )
            received_table.append(
                _with_month_and_state(union_all([new_lines, *pending_dfs]), sales),
                batch,
                received_table.parts,
            )
        update_rankings(batch)

    # Apply any lookup result left over from an interrupted run before the next one overwrites it.
    for last_batch in map(
        received_table.last_batch, (CURRENT_BEST_SELLERS_TABLE, RECEIVED_UNITS_TABLE)
    ):
        if not ranking_table.holds(last_batch):
            update_rankings(last_batch)
    if received_table.exists():
        with staging_scope():
            retried_df = _with_month_and_state(
                received_table.read().where(month.isNull()), sales
            )
            if not retried_df.where(month.isNotNull()).isEmpty():
                received_table.append(
                    retried_df,
                    received_table.last_batch(RECEIVED_UNITS_TABLE).next,
                    received_table.parts,
                )
                update_rankings(received_table.last_batch(RECEIVED_UNITS_TABLE))

    active_lines = lines.where(is_active_line()).select(
        "id", "id_pedido", "id_produto", "qtd_produto"
    )
    return start_stream(
        warehouse,
        CURRENT_BEST_SELLERS_TABLE,
        deduplicate_stream(active_lines),
        process_batch,
        trigger_interval,
    )


def _with_month_and_state(lines: DataFrame, sales: Sales) -> DataFrame:
    """Sum units by order and product, adding month and state. The month is null if the order or product is missing."""
    units_df = stage(
        lines.groupBy("id_pedido", "id_produto").agg(
            sum_or_zero("qtd_produto").alias("qtd_produto")
        )
    )
    filtered_sales = sales.with_orders(
        filter_by_keys(
            sales.tables["pedido"], units_df.select(F.col("id_pedido").alias("id"))
        )
    )
    enriched_df = units_df.join(
        filtered_sales.orders("sgl_uf_entrega"), "id_pedido", "left"
    )
    unknown_products = (
        units_df.select("id_produto")
        .distinct()
        .join(sales.products(), "id_produto", "left_anti")
    )
    flagged_df = enriched_df.join(
        unknown_products.withColumn("unknown", F.lit(True)), "id_produto", "left"
    )
    return flagged_df.select(
        *units_df.columns,
        "sgl_uf_entrega",
        F.when(F.isnull("unknown"), order_month()).alias("mes_ano"),
    )


def monitor_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    tables: TableSource,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run quality checks on incoming orders and record the results per load date in the quality history.

    All rows are checked, including duplicates. A day's duplicate count is its row count minus its distinct order ids.
    """
    counts_table = IncrementalTable(
        warehouse.trusted(MONITOR_NAME), F.year("dia"), partial(sum_by, key=["dia"])
    )
    rules = [rule for rule in get_row_rules("pedido") if rule.name in MONITORED_RULES]
    is_first = F.col("primeira")

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        daily_counts = batch_df.groupBy("dia", "data").agg(
            F.count_if(~is_first).alias("qtd_registros"),
            *(F.count_if(rule.name).alias(rule.name) for rule in rules),
            (F.count_if(~is_first) - F.count_if(is_first)).alias("repeated"),
        )
        joined_df = daily_counts.join(
            tables["calendario"].select("data", F.lit(0).alias("unknown_day")),
            "data",
            "left",
        )
        batch_counts = joined_df.withColumn(
            "unknown_day", F.coalesce("unknown_day", "qtd_registros")
        ).drop("data")
        counts_table.absorb(stage(batch_counts), batch)
        results = counts_table.table.read().unpivot(
            ["dia", "qtd_registros"], list(MONITOR_CHECKS), "check_name", "observed"
        )
        evaluated_df = results.withColumns(
            {"subject": F.lit("pedido"), "status": status_if(F.col("observed") > 0)}
        )
        warehouse.trusted(HISTORY_TABLE).put(
            MONITOR_NAME,
            to_history_rows(evaluated_df, MONITOR_NAME, F.localtimestamp()),
        )

    load_date = F.col("criado_em").cast("date").alias("dia")
    checked_df = orders.select(
        load_date, "data", *(rule.broken.alias(rule.name) for rule in rules)
    )
    combined_stream = union_all(
        [
            checked_df.withColumn("primeira", F.lit(False)),
            deduplicate_stream(orders.select("id", load_date)).select(
                "dia", F.lit(True).alias("primeira")
            ),
        ]
    )
    return start_stream(
        warehouse, MONITOR_NAME, combined_stream, process_batch, trigger_interval
    )


def read_monitor_results(warehouse: Warehouse) -> DataFrame:
    """Return the violation count, error rate and status recorded by `monitor_orders` for each load date and check."""
    results = warehouse.trusted(HISTORY_TABLE).read([MONITOR_NAME])
    return results.select(
        "dia",
        "check_name",
        "qtd_registros",
        F.col("observed").cast("bigint"),
        percentage("observed", "qtd_registros").alias("pct_erro"),
        "status",
    )
