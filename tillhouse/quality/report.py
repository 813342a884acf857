"""Data quality reporting: check results, status counts, overall status and run history."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.sources.warehouse import Warehouse
from tillhouse.status import ERROR, SUCCESS, WARNING

HISTORY_TABLE = "qualidade_dados"

# `dia` is the result's reference date. `qtd_registros` is the number of rows checked, if the check reports it.
_HISTORY_SCHEMA = (
    "origem string, dia date, check_name string, subject string, status string, observed decimal(38,2), "
    "qtd_registros bigint, executado_em timestamp_ntz"
)

log = logging.getLogger(__name__)


def status_if(condition: Column, severity: str = ERROR) -> Column:
    """Return ``severity`` where ``condition`` is true, and SUCCESS otherwise."""
    return F.when(condition, severity).otherwise(SUCCESS)


def build_check_result(
    check_name: str, subject: str, status: Column, observed: Column
) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.lit(subject).alias("subject"),
        status.alias("status"),
        observed.alias("observed"),
    )


def count_violations(
    violations: DataFrame,
    check_name: str,
    subject: str,
    severity: str = ERROR,
    observed: Column | None = None,
) -> DataFrame:
    """Return one result row that passes if there are no ``violations``. ``observed`` overrides the row count."""
    observed = F.count("*") if observed is None else observed
    result = build_check_result(
        check_name, subject, status_if(observed > 0, severity), observed
    )
    return violations.agg(result.alias("result")).select("result.*")


@dataclass(frozen=True)
class Report:
    """The result rows of a check suite and their counts by status."""

    rows: DataFrame
    tally: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether no check reported an error. Warnings do not fail a layer."""
        return self.tally[ERROR] == 0


def to_history_rows(results: DataFrame, origin: str, checked_at: Column) -> DataFrame:
    """Conform ``results`` to the history table schema, filling missing columns with nulls."""
    columns = {name: F.col(name) for name in results.columns} | {
        "origem": F.lit(origin),
        "executado_em": checked_at,
    }
    schema = DataType.fromDDL(_HISTORY_SCHEMA)
    return results.select(
        *(
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def save_check_results(
    warehouse: Warehouse, layer: str, results: DataFrame, run_time: datetime
) -> Report:
    """Append a layer's check ``results`` to the history and report on the stored rows, so checks run only once."""
    dated_results = results.withColumn("dia", F.lit(run_time.date()))
    stored_results = warehouse.trusted(HISTORY_TABLE).append(
        to_history_rows(dated_results, layer, timestamp_ntz_literal(run_time)).hint(
            "rebalance"
        )
    )
    status_counts = dict.fromkeys((SUCCESS, WARNING, ERROR), 0) | dict(
        stored_results.groupBy("status").count().collect()
    )
    report = Report(
        stored_results.select(
            *(F.col(field.name).cast(field.dataType) for field in results.schema)
        ),
        status_counts,
    )
    log.log(
        logging.INFO if report.passed else logging.ERROR,
        "checks of the %s layer: %s",
        layer,
        status_counts,
    )
    return report


def summarize_check_runs(history: DataFrame) -> DataFrame:
    """Return the status counts and most severe status for each suite and run in the history."""
    status_counts = [
        F.count_if(F.col("status") == s).alias(f"qtd_{s.lower()}")
        for s in (SUCCESS, WARNING, ERROR)
    ]
    overall_status = F.when(F.col("qtd_error") > 0, ERROR).otherwise(
        status_if(F.col("qtd_warning") > 0, WARNING)
    )
    return (
        history.groupBy("origem", "dia", "executado_em")
        .agg(*status_counts)
        .withColumn("status", overall_status)
    )
