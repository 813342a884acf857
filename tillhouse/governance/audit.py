"""Column-level change auditing between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.sources.warehouse import Warehouse

CHANGE_LOG = "auditoria_mudancas"

_CHANGE_COLUMNS = ("coluna", "operacao", "valor_anterior", "valor_novo")


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` and column that was inserted, deleted or updated, with old and new values as strings.

    ``key`` must be unique within each snapshot. Values are compared with null-safe equality.
    """
    old, new = F.col("_old"), F.col("_new")
    joined = before.select(key, F.struct(*columns).alias("_old")).join(
        after.select(key, F.struct(*columns).alias("_new")), key, "full"
    )
    operation = F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE")
    changes = [
        F.struct(
            F.lit(column).alias("coluna"),
            F.coalesce(
                operation, F.when(~old[column].eqNullSafe(new[column]), "UPDATE")
            ).alias("operacao"),
            old[column].cast("string").alias("valor_anterior"),
            new[column].cast("string").alias("valor_novo"),
        )
        for column in columns
    ]
    return joined.select(key, F.inline(F.array(*changes))).where(
        F.col("operacao").isNotNull()
    )


def record_changes(
    warehouse: Warehouse, table_name: str, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Append a table's `diff_snapshots` output to the shared audit log and return the stored changes."""
    key_field = changes.schema[0]
    stored = warehouse.trusted(CHANGE_LOG).append(
        changes.select(
            F.lit(table_name).alias("tabela"),
            F.col(key_field.name).cast("string").alias("chave"),
            *_CHANGE_COLUMNS,
            timestamp_ntz_literal(run_time).alias("executado_em"),
        )
    )
    return stored.select(
        F.col("chave").cast(key_field.dataType).alias(key_field.name), *_CHANGE_COLUMNS
    )
