"""Land CSV files with types applied but no constraints enforced, and profile the loaded columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.ingest.loader import Loader
from tillhouse.model import Field, TableSpec
from tillhouse.operators.relational import union_all
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.warehouse import Warehouse


def without_constraints(spec: TableSpec) -> TableSpec:
    """Return ``spec`` with only its types and defaults: no keys, length limits, checks or required columns."""
    fields = tuple(
        Field(field.name, field.type, field.description, default=field.default)
        for field in spec.fields
    )
    return replace(spec, fields=fields, key=(), foreign_keys=(), unique=())


def land_csv_folder(
    warehouse: Warehouse, folder: str, specs: Sequence[TableSpec], run_time: datetime
) -> None:
    """Append a folder's CSV files to the ``specs`` tables without deduplicating, and write an audit row per table.

    Only records that can't be parsed into the table's types are quarantined.
    """
    Loader(
        warehouse, run_time, [without_constraints(spec) for spec in specs]
    ).load_folder(folder)


def profile_columns(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Return row, null and distinct counts for each source column, plus total characters for string columns."""
    value_counts = [
        warehouse[spec.name]
        .unpivot(
            [],
            [F.col(name).cast("string").alias(name) for name in spec.field_names],
            "coluna",
            "valor",
        )
        .groupBy(F.lit(spec.name).alias("tabela"), "coluna", "valor")
        .count()
        for spec in specs
    ]
    metadata_rows = [
        (spec.name, f.name, isinstance(f.type, StringType), None, 0)
        for spec in specs
        for f in spec.fields
    ]
    schema = "tabela string, coluna string, texto boolean, valor string, count long"
    metadata_df = create_literal_df(warehouse.spark, metadata_rows, schema)
    value, frequency = F.col("valor"), F.col("count")
    return (
        union_all([*value_counts, metadata_df])
        .groupBy("tabela", "coluna")
        .agg(
            sum_or_zero(frequency).alias("qtd_registros"),
            sum_or_zero(F.when(value.isNull(), frequency)).alias("qtd_nulos"),
            F.count(value).alias("qtd_distintos"),
            F.when(F.max("texto"), sum_or_zero(F.length(value) * frequency)).alias(
                "qtd_caracteres"
            ),
        )
    )
