"""The trusted layer's suite of 33 quality checks and its post-load profiling metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.model import SPECS, TRUSTED
from tillhouse.operators.relational import union_all
from tillhouse.quality import findings
from tillhouse.quality.report import (
    Report,
    build_check_result,
    count_violations,
    save_check_results,
    status_if,
)
from tillhouse.sales import Sales
from tillhouse.sources.parquet import TableSource
from tillhouse.sources.warehouse import Warehouse
from tillhouse.status import ERROR, WARNING

KEYED_TABLES = ("marca", "produto", "calendario", "pedido", "pedido_item")
CHECKED_TABLES = (*KEYED_TABLES, "meta")

# A row count below this threshold probably indicates a partial load.
MIN_EXPECTED_ROWS = 10


def build_trusted_checks(tables: TableSource) -> DataFrame:
    """Build a single query plan that returns one row per check with its status and violation count."""
    checks = [
        _build_order_checks(Sales(tables)),
        *(_build_row_checks(tables[table], table) for table in CHECKED_TABLES),
    ]
    for table, column in findings.CHECKED_FOREIGN_KEYS:
        if column != "id_pedido":
            orphan_keys = findings.find_orphans(tables, table, column)
            orphan_row_count = sum_or_zero("qtd_registros")
            checks.append(
                count_violations(
                    orphan_keys,
                    "foreign_key",
                    f"{table}.{column}",
                    observed=orphan_row_count,
                )
            )
    for table in KEYED_TABLES:
        duplicate_keys = findings.find_duplicate_keys(tables, table)
        checks.append(
            count_violations(duplicate_keys, "unique", f"{table}.{SPECS[table].key[0]}")
        )
    return union_all(checks)


def validate_trusted(
    warehouse: Warehouse, tables: TableSource, run_time: datetime
) -> Report:
    """Validate ``tables`` and append the results to the warehouse's check history."""
    return save_check_results(
        warehouse, TRUSTED, build_trusted_checks(tables), run_time
    )


def compute_post_load_profile(tables: TableSource) -> DataFrame:
    """Compute five row count metrics on the stored tables, including duplicates, without assigning a status."""
    rows_per_key = F.col("qtd_registros")
    orphan_row_count = sum_or_zero(rows_per_key)
    metrics = [
        tables["pedido"].agg(
            F.count("*").alias("Total pedidos"),
            F.count_if(F.col("cliente_id_hash").isNull()).alias(
                "Pedidos com cliente nulo"
            ),
        ),
        findings.resolve_foreign_key(tables, "pedido_item", "id_pedido").agg(
            sum_or_zero(rows_per_key).alias("Total itens"),
            sum_or_zero(F.when(findings.is_orphan(), rows_per_key)).alias(
                "Itens sem pedido correspondente"
            ),
        ),
        findings.find_orphans(tables, "produto", "id_marca").agg(
            orphan_row_count.alias("Produtos sem marca correspondente")
        ),
    ]
    return union_all(df.unpivot([], df.columns, "metrica", "valor") for df in metrics)


def _build_order_checks(sales: Sales) -> DataFrame:
    """Check for orphan lines, orders without lines and total mismatches using one per-order aggregation of lines."""
    deduplicated_lines = (
        sales.tables["pedido_item"]
        .groupBy("id_pedido", "id", findings.billable_value().alias("valor"))
        .count()
    )
    totals_by_order = deduplicated_lines.groupBy("id_pedido").agg(
        F.sum("count").alias("linhas"), F.sum("valor").alias("valor")
    )
    line_count = F.col("linhas")
    violation_counts = {
        ("foreign_key", "pedido_item.id_pedido", ERROR): sum_or_zero(
            F.when(F.col("known").isNull(), line_count)
        ),
        ("no_lines", "pedido", WARNING): F.count_if(line_count.isNull()),
        ("order_total", "pedido", WARNING): F.count_if(
            findings.is_total_mismatch(F.col("vlr_total"), F.col("valor"))
        ),
    }
    results = [
        build_check_result(check_name, subject, status_if(count > 0, severity), count)
        for (check_name, subject, severity), count in violation_counts.items()
    ]
    orders = (
        sales.orders("vlr_total")
        .withColumn("known", F.lit(True))
        .join(totals_by_order, "id_pedido", "full")
    )
    return orders.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _build_row_checks(df: DataFrame, table: str) -> DataFrame:
    """Check a table's row count and all its row-level rules in a single scan."""
    row_count = F.count("*")
    row_count_status = F.when(row_count == 0, ERROR).otherwise(
        status_if(row_count < MIN_EXPECTED_ROWS, WARNING)
    )
    results = [build_check_result("row_count", table, row_count_status, row_count)]
    for rule in findings.get_row_rules(table):
        violation_count = F.count_if(rule.broken)
        results.append(
            build_check_result(
                rule.check,
                rule.subject,
                status_if(violation_count > 0),
                violation_count,
            )
        )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
