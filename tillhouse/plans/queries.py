"""Run the daily pipeline on a folder of Parquet tables, writing to the warehouse at ``output`` or a new scratch one."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import RUN_TIME
from tillhouse.functions.dates import PORTUGUESE, timestamp_ntz_literal
from tillhouse.marts.publish import KPIS
from tillhouse.plans.daily import DailyRun
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.timing import RUN_TIMES_TABLE, build_run_time_report


def daily_batch_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    language: str = PORTUGUESE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load all deliveries, rebuild and validate the marts and the ranking, and return the published KPIs."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output).create_layers(source)
    DailyRun(warehouse, source["carga_csv"], run_time, language).run()
    return warehouse.refined(KPIS.table).read()


def stage_run_times(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    days: int = 2,
) -> DataFrame:
    """Backfill the last ``days`` daily runs, each on the records received before it, and report their timings."""
    source = ParquetFolder(spark, folder)
    warehouse = Warehouse.at(spark, output).create_layers(source)
    for days_ago in reversed(range(days)):
        as_of = run_time - timedelta(days=days_ago)
        DailyRun(
            warehouse,
            source["carga_csv"].where(
                F.col("recebido_em") < timestamp_ntz_literal(as_of)
            ),
            as_of,
        ).run()
    return build_run_time_report(warehouse.trusted(RUN_TIMES_TABLE).read())
