"""The daily pipeline: load deliveries and holidays, rebuild the marts and the ranking, and validate the result."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.dimensions.calendar import upsert_holidays
from tillhouse.functions.dates import PORTUGUESE
from tillhouse.ingest.loader import DELIVERED_TABLES, Loader
from tillhouse.ingest.records import parse_latest_rows
from tillhouse.marts.publish import (
    REGION_RANKING,
    publish_marts,
    refresh_region_ranking,
    prepare_shared_sales,
)
from tillhouse.model import HOLIDAYS, TRUSTED, TableSpec
from tillhouse.operators import staging
from tillhouse.quality.refined import validate_refined
from tillhouse.quality.report import Report
from tillhouse.quality.trusted import compute_post_load_profile, validate_trusted
from tillhouse.sales import Sales
from tillhouse.sources.csv_files import read_deliveries
from tillhouse.sources.warehouse import Warehouse
from tillhouse.status import ERROR, SKIPPED, SUCCESS
from tillhouse.timing import Stopwatch

MAX_ATTEMPTS = 2

log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """Raised when a stage exhausts its retries. The remaining stages are skipped."""


@dataclass
class DailyRun:
    """A single pipeline run over ``deliveries``, either a DataFrame of raw records or a folder of CSV files.

    Every stage is idempotent, so a failed stage is retried after ``retry_delay`` seconds and the
    whole pipeline is safe to rerun. If ``gate`` is set, the trusted layer is validated after the
    load, and any error stops the run before the marts are updated.
    """

    warehouse: Warehouse
    deliveries: DataFrame | str
    run_time: datetime
    language: str = PORTUGUESE
    specs: Sequence[TableSpec] = DELIVERED_TABLES
    gate: bool = False
    retry_delay: float = 0.0

    statuses: dict[str, str] = field(default_factory=dict, init=False)
    report: Report | None = field(default=None, init=False)
    stopwatch: Stopwatch = field(default_factory=Stopwatch, init=False)

    def run(self) -> Report:
        """Run all stages and return the refined layer's quality report, pass or fail, or raise `RunFailed`."""
        quality_gates = [self.check_trusted] if self.gate else []
        stages = [
            self.load,
            *quality_gates,
            self.publish_marts,
            self.refresh_ranking,
            self.check_refined,
        ]
        self.statuses = {stage.__name__: SKIPPED for stage in stages}
        try:
            with staging.staging_scope():
                for stage in stages:
                    self._attempt(stage)
        finally:
            self.stopwatch.save(self.warehouse, self.run_time)
        return self.report

    def load(self) -> None:
        loader = Loader(
            self.warehouse,
            self.run_time,
            self.specs,
            self.language,
            stopwatch=self.stopwatch,
        )
        if isinstance(self.deliveries, str):
            loader.load_folder(self.deliveries)
            self._sync_holidays(
                read_deliveries(self.warehouse.spark, self.deliveries, [HOLIDAYS.name])
            )
        else:
            loader.load(self.deliveries)
            self._sync_holidays(self.deliveries)
        log.info(
            "after the load: %s",
            dict(compute_post_load_profile(self.warehouse).collect()),
        )

    def check_trusted(self) -> None:
        with self.stopwatch.measure("check", TRUSTED):
            report = validate_trusted(self.warehouse, self.warehouse, self.run_time)
        if not report.passed:
            raise ValueError(f"the trusted layer fails {report.tally[ERROR]} checks")

    def publish_marts(self) -> None:
        results = publish_marts(self.warehouse, self._sales, stopwatch=self.stopwatch)
        if failed_tables := [
            result.table for result in results if result.status == ERROR
        ]:
            raise RuntimeError(f"could not publish {failed_tables}")

    def refresh_ranking(self) -> None:
        with self.stopwatch.measure("mart", REGION_RANKING):
            refresh_region_ranking(self.warehouse, self._sales)

    def check_refined(self) -> None:
        self.report = validate_refined(
            self.warehouse, self._sales, self.run_time, self.stopwatch
        )

    def _sync_holidays(self, deliveries: DataFrame) -> None:
        holidays = staging.stage(parse_latest_rows(deliveries, HOLIDAYS))
        if self.warehouse.trusted(HOLIDAYS.name).exists() or not holidays.isEmpty():
            upsert_holidays(self.warehouse, holidays)

    @cached_property
    def _sales(self) -> Sales:
        """The loaded sales data, joined once and shared by all downstream stages."""
        return prepare_shared_sales(Sales(self.warehouse))

    def _attempt(self, stage: Callable[[], None]) -> None:
        stage_name = stage.__name__
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                with self.stopwatch.measure("stage", stage_name):
                    stage()
            except Exception as error:
                self.statuses[stage_name] = ERROR
                if attempt == MAX_ATTEMPTS:
                    raise RunFailed(f"the daily run failed: {self.statuses}") from error
                log.exception(
                    "%s failed; trying again in %s s", stage_name, self.retry_delay
                )
                time.sleep(self.retry_delay)
            else:
                self.statuses[stage_name] = SUCCESS
                return
