"""Entry points for running the load and merge jobs on a folder of Parquet tables.

The source folder is never modified. Jobs work on copies of its tables in the warehouse at ``output``,
which defaults to a new temporary warehouse.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.defaults import RUN_TIME
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.governance.pseudonyms import publish_pseudonyms
from tillhouse.ingest import layout
from tillhouse.ingest.corrections import merge_corrections
from tillhouse.ingest.loader import DELIVERED_TABLES, Loader, read_quarantine
from tillhouse.ingest.records import (
    REJECTION_REASON,
    RECORD_ID,
    UNKNOWN_PARENT,
    assign_serial_keys,
    parse_records,
)
from tillhouse.model import TableSpec
from tillhouse.operators.relational import union_all
from tillhouse.operators.staging import stage
from tillhouse.quality.trusted import compute_post_load_profile
from tillhouse.sales import Sales
from tillhouse.session import run_concurrently
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_trusted_layer(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the deliveries into all trusted tables and return read, accepted and rejected counts per table."""
    loader = _run_loader(spark, folder, output, run_time, DELIVERED_TABLES)
    log.info(
        "after the load: %s",
        dict(compute_post_load_profile(loader.warehouse).collect()),
    )
    return loader.summary()


def quarantine_rejected_records(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the deliveries and return the lineage and rejection reason of each rejected record."""
    rejected = read_quarantine(
        _run_loader(spark, folder, output, run_time, DELIVERED_TABLES).warehouse
    )
    return rejected.select(
        "id", "arquivo", F.col("linha").cast("int"), "tabela", REJECTION_REASON
    )


def load_orders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load only the delivered orders and return the appended rows."""
    return _load_and_get_appended_rows(spark, folder, output, run_time, model.ORDERS)


def load_products(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load only the delivered products and return the appended rows."""
    return _load_and_get_appended_rows(spark, folder, output, run_time, model.PRODUCTS)


def load_customers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load only the delivered customers into the restricted layer and return the appended rows."""
    return _load_and_get_appended_rows(spark, folder, output, run_time, model.CUSTOMERS)


def load_categories(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the delivered categories and return each record's rejection reason, or its stored row and path."""
    source = ParquetFolder(spark, folder)
    spec = model.CATEGORIES
    warehouse = Warehouse.at(spark, output).create_layers(source)
    Loader(warehouse, run_time, [spec]).load(source["carga_cadastro"])
    rejected = (
        read_quarantine(warehouse)
        .where(F.col("tabela") == spec.name)
        .select("id", REJECTION_REASON)
    )
    records = parse_records(source["carga_cadastro"], spec).select(
        F.col(RECORD_ID).alias("id"), *spec.key
    )
    accepted = records.join(rejected, "id", "left_anti").join(
        warehouse[spec.name], list(spec.key)
    )
    rejected_with_null_path = rejected.withColumn(
        "caminho_completo", F.lit(None).cast("string")
    )
    return union_all([rejected_with_null_path, accepted]).select(
        "id", REJECTION_REASON, *spec.field_names, "caminho_completo"
    )


def load_pseudonyms(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the delivered customers, then their pseudonyms, and return the appended pseudonyms.

    Existing customers are assigned the standard pseudonym, so a delivery can't add a second one for them.
    """
    source = ParquetFolder(spark, folder)
    spec = model.PSEUDONYMS
    warehouse = Warehouse.at(spark, output).create_layers(source)
    table = warehouse.table(spec.layer, spec.name)
    if table.read().isEmpty():
        publish_pseudonyms(warehouse, source["cliente_pii"])
    loader = Loader(warehouse, run_time, [model.CUSTOMERS, spec])
    customers = source["carga_csv"].where(F.col("tabela") == model.CUSTOMERS.name)
    loader.load(
        customers.union(source["carga_cadastro"].where(F.col("tabela") == spec.name))
    )
    return table.read(loader.last_load(spec).names_so_far)


def recover_early_lines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    previous_run: datetime = datetime(2025, 1, 9),
) -> DataFrame:
    """Load the deliveries in two runs and return the order lines quarantined by the first and accepted by the second.

    These lines arrived before ``previous_run``, but their order or product arrived after it.
    """
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output).create_layers(source)
    deliveries = source["carga_csv"]
    Loader(warehouse, previous_run).load(
        deliveries.where(F.col("recebido_em") < timestamp_ntz_literal(previous_run))
    )
    orphans = read_quarantine(warehouse).where(
        F.col(REJECTION_REASON) == UNKNOWN_PARENT
    )
    Loader(warehouse, run_time).load(deliveries)
    recovered = orphans.join(read_quarantine(warehouse), "id", "left_anti")
    lines = parse_records(
        deliveries.join(recovered, "id", "left_semi"), model.ORDER_LINES
    )
    return lines.select(RECORD_ID, *model.ORDER_LINES.field_names)


def assign_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid order lines that lack an id, with sequential ids following the highest stored or delivered."""
    tables = ParquetFolder(spark, folder)
    parsed = stage(
        parse_records(tables["carga_csv"], model.ORDER_LINES).select(
            RECORD_ID, *model.ORDER_LINES.field_names, REJECTION_REASON
        )
    )
    return assign_serial_keys(parsed, tables["pedido_item"], "id").drop(
        REJECTION_REASON
    )


def organize_sales_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Partition orders by month, sort lines by order, apply order updates and return control totals for both."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output).create_layers(source)
    run_concurrently(
        spark,
        lambda organize: organize(warehouse),
        [layout.organize_orders, layout.organize_lines],
    )
    layout.update_stored_orders(warehouse, source["pedido_alteracao"], run_time)
    return layout.compute_control_totals(Sales(warehouse))


def upsert_brands_and_targets(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the delivered corrections into the brands, then their targets, and return the rows of both."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output).create_layers(source)
    merged = union_all(
        merge_corrections(warehouse, source["carga_csv"], spec, run_time)
        .withColumnRenamed("id", "id_marca")
        .withColumn("tabela", F.lit(spec.name))
        for spec in (model.BRANDS, model.MONTHLY_TARGETS)
    )
    return merged.select(
        "tabela",
        "id_marca",
        "ano",
        "mes",
        "nome",
        "dia",
        "valor",
        "criado_em",
        "atualizado_em",
    )


def _run_loader(
    spark: SparkSession,
    folder: str,
    output: str | None,
    run_time: datetime,
    specs: Sequence[TableSpec],
) -> Loader:
    source = ParquetFolder(spark, folder)
    loader = Loader(Warehouse.at(spark, output).create_layers(source), run_time, specs)
    loader.load(source["carga_csv"])
    return loader


def _load_and_get_appended_rows(
    spark: SparkSession,
    folder: str,
    output: str | None,
    run_time: datetime,
    spec: TableSpec,
) -> DataFrame:
    return (
        _run_loader(spark, folder, output, run_time, [spec])
        .last_loaded_rows(spec)
        .select(*spec.field_names)
    )
