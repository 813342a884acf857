"""Volume and error rate metrics for deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import percentage
from tillhouse.ingest.loader import DELIVERED_TABLES
from tillhouse.ingest.records import REJECTION_REASON, validate_records
from tillhouse.model import HOLIDAYS, PERIOD_TARGETS, TableSpec
from tillhouse.operators.staging import stage
from tillhouse.sources.warehouse import Warehouse

LOAD_METRICS = "metadados_carga"

MONITORED_TABLES = (*DELIVERED_TABLES, HOLIDAYS, PERIOD_TARGETS)

_METRIC_KEY_COLUMNS = ["dia", "tabela"]


def delivery_metrics(
    deliveries: DataFrame, specs: Sequence[TableSpec] = MONITORED_TABLES
) -> DataFrame:
    """Count files, records, bytes and record-level validation failures per arrival date and table."""
    arrival_date = F.col("recebido_em").cast("date").alias("dia")
    return (
        validate_records(deliveries, specs)
        .groupBy(arrival_date, "tabela")
        .agg(
            F.count_distinct("arquivo").alias("qtd_arquivos"),
            F.count("*").alias("qtd_lidos"),
            F.sum(F.octet_length("registro")).alias("qtd_bytes"),
            F.count(REJECTION_REASON).alias("qtd_invalidos"),
            percentage(F.count(REJECTION_REASON), F.count("*")).alias("pct_erro"),
        )
    )


def upsert_metrics(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Upsert ``metrics`` by day and table, and return the full metrics table."""
    table = warehouse.trusted(LOAD_METRICS)
    if table.exists():
        metrics = stage(metrics)
        metrics = metrics.unionByName(
            table.read().join(metrics, _METRIC_KEY_COLUMNS, "left_anti")
        )
    return table.replace(metrics).read()
