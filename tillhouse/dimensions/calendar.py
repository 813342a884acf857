"""Calendar dimension: date generation, date labels and holiday flags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import PORTUGUESE, format_long_date
from tillhouse.model import CALENDAR, HOLIDAYS
from tillhouse.operators.relational import union_all
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.warehouse import Warehouse

HOLIDAY_COLUMNS = ("eh_feriado", "nome_feriado", "tipo_feriado")


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, language: str = PORTUGUESE
) -> DataFrame:
    """Build a calendar from ``start_date`` to ``end_date``, inclusive."""
    return build_covering_calendar(
        create_literal_df(
            spark,
            [(start_date,), (end_date,)] if start_date <= end_date else [],
            "data date",
        ),
        language,
    )


def build_covering_calendar(df: DataFrame, language: str = PORTUGUESE) -> DataFrame:
    """Build a calendar without gaps from the earliest to the latest ``data`` in ``df``."""
    date_range = df.agg(F.min("data").alias("first"), F.max("data").alias("last"))
    return with_date_parts(
        date_range.select(F.explode(F.sequence("first", "last")).alias("data")),
        language,
    )


def with_date_parts(df: DataFrame, language: str = PORTUGUESE) -> DataFrame:
    """Add year, month, day, quarter, half-year and label columns derived from ``data``."""
    return df.withColumns(
        {
            "ano": F.year("data"),
            "mes": F.month("data"),
            "dia": F.dayofmonth("data"),
            "trimestre": F.quarter("data"),
            "semestre": F.when(F.month("data") <= 6, 1).otherwise(2),
            "descricao": format_long_date("data", language),
        }
    )


def with_labels(
    calendar: DataFrame, language: str = PORTUGUESE, overwrite: bool = False
) -> DataFrame:
    """Set ``descricao`` to the long-format date where it is null, or on every row if ``overwrite`` is set."""
    label = format_long_date("data", language)
    return calendar.withColumn(
        "descricao", label if overwrite else F.coalesce("descricao", label)
    )


def label_stored_calendar(
    warehouse: Warehouse, language: str = PORTUGUESE
) -> DataFrame:
    """Backfill missing labels in the trusted calendar and return the calendar."""
    table = warehouse.trusted(CALENDAR.name)
    if not table.read().where(F.col("descricao").isNull()).isEmpty():
        table.replace(with_labels(table.read(), language))
    return table.read()


def with_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set the holiday columns of ``calendar`` from ``holidays``, which must be unique by date."""
    holiday_flags = holidays.select("data", F.lit(True), "nome", "tipo").toDF(
        "data", *HOLIDAY_COLUMNS
    )
    return (
        calendar.drop(*HOLIDAY_COLUMNS)
        .join(holiday_flags, "data", "left")
        .fillna({"eh_feriado": False})
    )


def upsert_holidays(warehouse: Warehouse, holidays: DataFrame) -> DataFrame:
    """Upsert ``holidays`` by date, flag all stored holidays in the trusted calendar, and return the calendar.

    Holidays are stored in a separate table, so a date added to the calendar later can still be flagged.
    """
    holiday_table = warehouse.trusted(HOLIDAYS.name).create(HOLIDAYS.schema)
    calendar_table = warehouse.trusted(CALENDAR.name)
    holiday_table.replace(
        union_all([holiday_table.read().join(holidays, "data", "left_anti"), holidays])
    )
    return calendar_table.replace(
        with_holidays(calendar_table.read(), holiday_table.read())
    ).read()
