"""The data dictionary: every stored column with its description, non-null count and an example value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import BASE_TABLES, RESTRICTED, TableSpec
from tillhouse.operators.relational import union_all
from tillhouse.sources.parquet import TableSource

DICTIONARY = "dicionario_de_dados"


def data_dictionary(
    tables: TableSource, specs: Sequence[TableSpec] = BASE_TABLES
) -> DataFrame:
    """Build the data dictionary with one row per column, scanning each table once.

    The example is the column's maximum value, which doesn't depend on row order and is never
    blank if a non-blank value exists. Examples are omitted for PII and pseudonyms.
    """
    return union_all(_entries(tables[spec.name], spec) for spec in specs)


def _entries(df: DataFrame, spec: TableSpec) -> DataFrame:
    entries = []
    for column in spec.columns:
        example = (
            F.lit(None)
            if column.personal or spec.layer == RESTRICTED
            else F.max(column.name)
        )
        entries.append(
            F.struct(
                F.lit(spec.name).alias("tabela"),
                F.lit(column.name).alias("coluna"),
                F.lit(column.description).alias("descricao"),
                example.cast("string").alias("exemplo"),
                F.count(column.name).alias("qtd_preenchidos"),
            )
        )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
