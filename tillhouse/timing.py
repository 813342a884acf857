"""Track the duration of each load, mart and check, within a run and across runs."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.warehouse import Warehouse
from tillhouse.status import ERROR, SUCCESS

RUN_TIMES_TABLE = "tempos_execucao"

log = logging.getLogger(__name__)


class Timing(NamedTuple):
    stage: str
    step: str
    status: str
    seconds: float


class Stopwatch:
    """Collects step timings for a single run, including steps that run concurrently."""

    def __init__(self) -> None:
        self.timings: list[Timing] = []

    @contextmanager
    def measure(self, stage: str, step: str) -> Iterator[None]:
        """Time the enclosed block, whether it succeeds or raises."""
        start_time, status = time.monotonic(), ERROR
        try:
            yield
            status = SUCCESS
        finally:
            timing = Timing(stage, step, status, time.monotonic() - start_time)
            self.timings.append(timing)
            log.info(
                "%s %s %s after %.1f s",
                stage,
                step,
                "ended" if status == SUCCESS else "failed",
                timing.seconds,
            )

    def save(self, warehouse: Warehouse, run_time: datetime) -> None:
        """Append the timings to the run times table in the warehouse."""
        timings_df = create_literal_df(
            warehouse.spark,
            self.timings,
            "etapa string, passo string, status string, segundos double",
        )
        warehouse.trusted(RUN_TIMES_TABLE).append(
            timings_df.withColumn(
                "executado_em", timestamp_ntz_literal(run_time)
            ).coalesce(1)
        )


def build_run_time_report(history_df: DataFrame) -> DataFrame:
    """Return each step's run and failure counts, mean, max and latest duration, and last run timestamp."""
    return history_df.groupBy("etapa", "passo").agg(
        F.count("*").alias("qtd_execucoes"),
        F.count_if(F.col("status") == ERROR).alias("qtd_falhas"),
        F.avg("segundos").alias("segundos_media"),
        F.max("segundos").alias("segundos_max"),
        F.max_by("segundos", F.struct("executado_em", "segundos")).alias(
            "segundos_ultima"
        ),
        F.max("executado_em").alias("ultima_execucao"),
    )
