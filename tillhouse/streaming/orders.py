"""Streaming jobs with per-order state: current values, order line reconciliation and status transitions.

State is stored in merge-on-read tables sorted by order id. Each batch appends its own rows, looks
up only the affected orders, and applies the resulting deltas to the aggregates. This lets
late-arriving rows correct earlier results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.dimensions.histories import status_changes
from tillhouse.functions.arithmetic import cast_amount, or_zero, sum_or_zero
from tillhouse.functions.dates import truncate_to_month, whole_seconds_between
from tillhouse.functions.logic import any_of
from tillhouse.ingest.updates import ORDER_UPDATE_COLUMNS, UPDATE_ORDER
from tillhouse.operators.relational import latest_per_key, sum_by, union_all
from tillhouse.quality.findings import billable_value, is_total_mismatch
from tillhouse.sources.warehouse import BatchId, Warehouse
from tillhouse.streaming.runtime import (
    MergeOnReadTable,
    deduplicate_stream,
    start_stream,
)

CURRENT_ORDERS_TABLE = "pedido_atual"
MATCHED_ORDERS_TABLE = "pedido_conciliado"
MATCHING_COUNTS_TABLE = "conciliacao_pedidos"
STATUS_UPDATES_TABLE = "pedido_status_recebido"
TRANSITION_COUNTS_TABLE = "transicoes_status"

_OUTCOME_KEY_COLUMNS = ("data", "situacao")
_TRANSITION_KEY_COLUMNS = ("mes_ano", "status_anterior", "status_novo")


def upsert_current_orders(
    warehouse: Warehouse, updates: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert ``updates`` into `CURRENT_ORDERS_TABLE`. A late-arriving update never overrides a newer one."""
    changes = updates.select(
        "id_pedido",
        *ORDER_UPDATE_COLUMNS,
        "alterado_em",
        F.col("id").alias("id_alteracao"),
    )
    return start_stream(
        warehouse,
        CURRENT_ORDERS_TABLE,
        changes,
        _get_latest_updates_table(warehouse).absorb,
        trigger_interval,
    )


def read_current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the latest update for each order. Superseded updates remain in the stored table until compaction."""
    return _get_latest_updates_table(warehouse).read()


def match_orders_and_lines(
    warehouse: Warehouse,
    orders: DataFrame,
    lines: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Reconcile orders with their lines, whichever arrives first, and maintain counts for `build_matching_report`.

    A stream-stream join would keep every line in state indefinitely. Instead, the state is one row
    per order: its date and total, plus the running count and value of its lines.
    """
    outcome = (
        F.when(F.col("data").isNull(), "no_order")
        .when(F.col("qtd_itens") == 0, "no_lines")
        .when(is_total_mismatch(F.col("vlr_total"), F.col("vlr_itens")), "mismatch")
        .otherwise("ok")
    )

    def compute_deltas(matched_df: DataFrame, sign: int) -> DataFrame:
        signed_counts = {
            "qtd_pedidos": F.lit(sign).cast("bigint"),
            "qtd_itens": sign * F.col("qtd_itens"),
        }
        return matched_df.withColumns({"situacao": outcome} | signed_counts).select(
            *_OUTCOME_KEY_COLUMNS, *signed_counts
        )

    orders_and_lines = union_all(
        [
            orders.select(F.col("id").alias("id_pedido"), "data", "vlr_total"),
            lines.select(
                "id_pedido",
                F.col("id").alias("id_item"),
                cast_amount(billable_value()).alias("vlr_itens"),
            ),
        ]
    )
    deduplicated_df = deduplicate_stream(orders_and_lines).withColumn(
        "qtd_itens", F.col("id_item").isNotNull().cast("bigint")
    )
    state = MergeOnReadTable(
        warehouse.trusted(MATCHED_ORDERS_TABLE), "id_pedido", _merge_orders_and_lines
    )
    process_batch = partial(
        _update_aggregates,
        state,
        compute_deltas,
        _get_counts_table(warehouse, MATCHING_COUNTS_TABLE, _OUTCOME_KEY_COLUMNS),
    )
    return start_stream(
        warehouse,
        MATCHED_ORDERS_TABLE,
        deduplicated_df.drop("id_item"),
        process_batch,
        trigger_interval,
    )


def build_matching_report(warehouse: Warehouse) -> DataFrame:
    """Return order and line counts by order date and outcome: 'ok', 'mismatch', 'no_lines' or 'no_order'."""
    return _get_counts_table(
        warehouse, MATCHING_COUNTS_TABLE, _OUTCOME_KEY_COLUMNS
    ).read()


def track_status_transitions(
    warehouse: Warehouse, updates: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the status transition counts used by `build_transition_report`.

    All updates are retained because a late one can fall between any two others. Transitions are
    counted per wait duration so that the maximum wait can be retracted like any other.
    """
    wait_seconds = or_zero(
        whole_seconds_between(F.col("mudanca_anterior"), F.col("alterado_em"))
    )

    def compute_deltas(status_updates: DataFrame, sign: int) -> DataFrame:
        return (
            status_changes(status_updates)
            .with_previous("mudanca_anterior", "alterado_em")
            .rows.select(
                truncate_to_month(F.col("alterado_em").cast("date")).alias("mes_ano"),
                "status_anterior",
                F.col("status").alias("status_novo"),
                wait_seconds.alias("segundos"),
                F.lit(sign).cast("bigint").alias("qtd_mudancas"),
            )
        )

    state = MergeOnReadTable(
        warehouse.trusted(STATUS_UPDATES_TABLE),
        "id_pedido",
        lambda rows: rows.distinct(),
    )
    process_batch = partial(
        _update_aggregates, state, compute_deltas, _get_wait_counts_table(warehouse)
    )
    return start_stream(
        warehouse,
        STATUS_UPDATES_TABLE,
        updates.select("id_pedido", *UPDATE_ORDER, "status"),
        process_batch,
        trigger_interval,
    )


def build_transition_report(warehouse: Warehouse) -> DataFrame:
    """Return the transition count and the total and maximum wait time for each month and status pair."""
    return (
        _get_wait_counts_table(warehouse)
        .read()
        .groupBy(*_TRANSITION_KEY_COLUMNS)
        .agg(
            F.sum("qtd_mudancas").alias("qtd_mudancas"),
            F.sum(F.col("qtd_mudancas") * F.col("segundos")).alias("segundos_total"),
            F.max("segundos").alias("segundos_max"),
        )
    )


def _update_aggregates(
    state: MergeOnReadTable,
    figures: Callable[[DataFrame, int], DataFrame],
    counts: MergeOnReadTable,
    rows: DataFrame,
    batch: BatchId,
) -> None:
    """Update ``state``, retract the affected orders' previous contributions to ``counts``, and add their new ones."""
    before_df, after_df = state.revisions(rows, batch)
    counts.absorb(figures(before_df, -1).unionByName(figures(after_df, 1)), batch)


def _get_latest_updates_table(warehouse: Warehouse) -> MergeOnReadTable:
    keep_latest = partial(
        latest_per_key, key=["id_pedido"], order=["alterado_em", "id_alteracao"]
    )
    return MergeOnReadTable(
        warehouse.trusted(CURRENT_ORDERS_TABLE), "id_pedido", keep_latest
    )


def _get_wait_counts_table(warehouse: Warehouse) -> MergeOnReadTable:
    return _get_counts_table(
        warehouse, TRANSITION_COUNTS_TABLE, [*_TRANSITION_KEY_COLUMNS, "segundos"]
    )


def _get_counts_table(
    warehouse: Warehouse, table_name: str, key: Sequence[str]
) -> MergeOnReadTable:
    """Return a merge-on-read table of signed counts per ``key``. Groups whose counts all sum to zero are dropped."""

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return sum_by(deltas, key).where(
            any_of(F.col(column) != 0 for column in deltas.drop(*key).columns)
        )

    return MergeOnReadTable(warehouse.refined(table_name), key[0], sum_deltas)


def _merge_orders_and_lines(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id_pedido").agg(
        F.max("data").alias("data"),
        F.max("vlr_total").alias("vlr_total"),
        F.sum("vlr_itens").alias("vlr_itens"),
        sum_or_zero("qtd_itens").alias("qtd_itens"),
    )
