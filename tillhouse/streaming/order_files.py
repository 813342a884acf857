"""Streaming ingestion of order files, with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.arithmetic import cast_amount, sum_or_zero
from tillhouse.ingest.constraints import (
    Delivery,
    enforce_key_constraints,
    with_standard_pseudonyms,
)
from tillhouse.ingest.loader import log_ingestion, write_quarantine, to_trusted_rows
from tillhouse.ingest.records import RECORD_ID, is_valid_record, parse_records
from tillhouse.model import ORDERS
from tillhouse.operators.relational import filter_by_keys
from tillhouse.operators.staging import stage
from tillhouse.sources.warehouse import BatchId, StoredTable, Warehouse
from tillhouse.streaming.runtime import start_stream

# Append-only validation log: one result per record, plus a second if the record is later superseded.
RECEIVED_ORDERS_TABLE = "pedido_recebido"

_SUPERSEDED = "deslocado"


def load_order_files(
    warehouse: Warehouse,
    deliveries: DataFrame,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Load order records from a stream of deliveries into the trusted table, with quarantine and audit logging.

    When valid records share an order id, the earliest delivered is kept, even if it arrives out of
    order. In that case it supersedes the previously loaded order, which is quarantined.
    This makes the result independent of micro-batch boundaries.
    """
    validation_log = warehouse.create_layers().trusted(RECEIVED_ORDERS_TABLE)
    orders_table = warehouse.trusted(ORDERS.name)

    def process_batch(parsed_df: DataFrame, batch: BatchId) -> None:
        # Persist validation results first. A replay can't revalidate, as the orders may already be loaded.
        if not validation_log.holds(batch):
            validation_log.append(_judge(warehouse, validation_log, parsed_df), batch)
        validated_df = validation_log.read([batch.name])
        now = clock()
        if validated_df.isEmpty():
            return
        write_quarantine(warehouse, validated_df, ORDERS, batch.name, now)
        _upsert_orders(orders_table, validated_df, batch, now)
        log_ingestion(
            warehouse,
            ORDERS,
            validated_df.agg(_net_orders_added()).first()[0],
            batch,
            now,
        )

    return start_stream(
        warehouse,
        RECEIVED_ORDERS_TABLE,
        parse_records(deliveries, ORDERS),
        process_batch,
        trigger_interval,
    )


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return each file's counts of read, loaded and rejected order records, and the total value loaded."""
    return (
        warehouse.trusted(RECEIVED_ORDERS_TABLE)
        .read()
        .groupBy("arquivo")
        .agg(
            F.count_if(~F.col(_SUPERSEDED)).alias("qtd_lidos"),
            _net_orders_added().alias("qtd_registros"),
            F.count_if(~is_valid_record()).alias("qtd_rejeitados"),
            cast_amount(_net_orders_added(F.col("vlr_total"))).alias("vlr_carregado"),
        )
    )


def _net_orders_added(weight: Column | None = None) -> Column:
    """Return the count (or sum of ``weight``) of accepted records minus that of superseded records."""
    sign = F.when(is_valid_record(), 1).when(F.col(_SUPERSEDED), -1)
    return sum_or_zero(sign if weight is None else sign * weight)


def _judge(
    warehouse: Warehouse, validation_log: StoredTable, parsed_df: DataFrame
) -> DataFrame:
    """Return validation results for a batch's records and any previously accepted records they supersede."""
    incoming_df = parsed_df.withColumn(_SUPERSEDED, F.lit(False))
    tables = with_standard_pseudonyms(warehouse)
    if not validation_log.exists():
        return enforce_key_constraints(
            Delivery.staged(incoming_df, ORDERS), ORDERS, tables
        )

    previous_df = filter_by_keys(validation_log.read(), incoming_df.select("id"))
    accepted_df = previous_df.where(is_valid_record()).join(
        previous_df.where(_SUPERSEDED), RECORD_ID, "left_anti"
    )
    accepted_df = stage(accepted_df.withColumn(_SUPERSEDED, F.lit(True)))
    # Previously accepted records are revalidated with the batch, so exclude their ids from the existing orders.
    tables[ORDERS.name] = warehouse[ORDERS.name].join(accepted_df, "id", "left_anti")
    validated_df = enforce_key_constraints(
        Delivery.staged(incoming_df.unionByName(accepted_df), ORDERS), ORDERS, tables
    )
    return validated_df.where(~F.col(_SUPERSEDED) | ~is_valid_record())


def _upsert_orders(
    orders_table: StoredTable, validated_df: DataFrame, batch: BatchId, now: datetime
) -> None:
    """Append accepted orders and, in the same commit, rewrite any parts that contain superseded orders."""
    output_df = to_trusted_rows(validated_df, ORDERS, now)
    superseded_df = validated_df.where(_SUPERSEDED)
    affected_parts = (
        []
        if superseded_df.isEmpty()
        else orders_table.parts_holding(superseded_df.select("id"))
    )
    if affected_parts:
        output_df = output_df.unionByName(
            orders_table.read(affected_parts).join(superseded_df, "id", "left_anti")
        )
    orders_table.append(output_df, batch, instead_of=affected_parts)
