"""Ingest delivered records into the trusted tables exactly once, parent tables first.

Appending the accepted rows is the commit point of a table's load. The file ledger entries and
quarantined records are written before the commit, and a retry overwrites them. The audit row is
written after the commit, and a retry adds it if missing. A load interrupted at any point can
therefore be completed by rerunning it, and no file is loaded twice.

A record whose parent is missing stays pending in the quarantine. Every load revalidates pending
records ahead of new ones, so late-arriving parents are always picked up.
"""

from __future__ import annotations

import logging
import threading
from collections import ChainMap
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter
from operator import call
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse import model
from tillhouse.dimensions.calendar import label_stored_calendar
from tillhouse.dimensions.categories import store_category_paths
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.dates import PORTUGUESE, timestamp_ntz_literal
from tillhouse.governance.pseudonyms import pseudonymize
from tillhouse.ingest.constraints import (
    STANDARD_PSEUDONYMS,
    Delivery,
    enforce_key_constraints,
    with_standard_pseudonyms,
)
from tillhouse.ingest.records import (
    REJECTION_REASON,
    RECORD_ID,
    UNKNOWN_PARENT,
    assign_serial_keys,
    is_valid_record,
    parse_records,
)
from tillhouse.model import TableSpec
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.relational import union_all
from tillhouse.operators.staging import staging_scope
from tillhouse.session import Result, run_concurrently
from tillhouse.sources.csv_files import read_deliveries, find_unrecognized_files
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.warehouse import BatchId, PendingWrite, StoredTable, Warehouse
from tillhouse.timing import Stopwatch

FILE_LEDGER = "arquivos_carregados"
AUDIT_LOG = "log_ingestao"
QUARANTINE = "quarentena"
SKIPPED_FILES = "arquivos_ignorados"

# Generated ids start above this value so that they can't collide with ids a source delivers later.
RESERVED_IDS = 2**62

# Tables populated by the daily deliveries.
DELIVERED_TABLES = (
    model.BRANDS,
    model.PRODUCTS,
    model.CALENDAR,
    model.CUSTOMERS,
    model.ORDERS,
    model.ORDER_LINES,
    model.MONTHLY_TARGETS,
)

# The daily tables plus those delivered only occasionally.
LOADABLE_TABLES = (
    *DELIVERED_TABLES,
    model.CATEGORIES,
    model.GEOGRAPHY,
    *model.OPTIONAL_TABLES,
)

# A file resent under the same name counts as a new delivery, and its records are revalidated.
_FILE_KEY_COLUMNS = ["tabela", "arquivo", "recebido_em"]

# Record ids are unique only within a run. Pending records are renumbered into this range to sort before new ones.
_PENDING_ID_RANGE = range(-(2**62), -(2**61))

_LEDGER_SCHEMA = "tabela string, arquivo string, recebido_em timestamp_ntz, qtd_lidos bigint, qtd_registros bigint"
_AUDIT_SCHEMA = "id bigint, tabela string, data_ingestao timestamp_ntz, usuario string, qtd_registros bigint"
_QUARANTINE_SCHEMA = (
    "id bigint, arquivo string, linha bigint, tabela string, motivo string, cabecalho string, registro string, "
    "rejeitado_em timestamp_ntz"
)

# Serializes audit id assignment across concurrent table loads.
_AUDIT_LOCK = threading.Lock()

log = logging.getLogger(__name__)


class RejectedRecords(ValueError):
    """Raised when records fail validation during a strict load."""


class _IncomingBatch(NamedTuple):
    """One table's records to validate. ``waiting`` holds any pending quarantine rows, with their ids in ``delivery``."""

    delivery: Delivery
    waiting: DataFrame | None
    has_new: bool


def group_by_dependency_level(specs: Sequence[TableSpec]) -> list[list[TableSpec]]:
    """Sort ``specs`` topologically into levels whose tables depend only on those of earlier levels."""
    parents = {
        spec.name: {key.parent for key in spec.foreign_keys} - {spec.name}
        for spec in specs
    }
    for names in parents.values():
        if model.PSEUDONYMS.name in names:
            names.add(model.CUSTOMERS.name)
    sorter = TopologicalSorter(
        {name: names & parents.keys() for name, names in parents.items()}
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([spec for spec in specs if spec.name in ready])
        sorter.done(*ready)
    return levels


def to_trusted_rows(
    validated: DataFrame, spec: TableSpec, run_time: datetime
) -> DataFrame:
    """Return the accepted records in the table's schema, with the audit columns set to the load time."""
    audit_columns = [
        timestamp_ntz_literal(run_time).alias(column.name) for column in spec.audit
    ]
    return validated.where(is_valid_record()).select(*spec.field_names, *audit_columns)


def write_quarantine(
    warehouse: Warehouse,
    validated: DataFrame,
    spec: TableSpec,
    part: str,
    run_time: datetime,
) -> None:
    """Write the raw rejected records and their rejection reasons to a quarantine ``part`` in the table's layer."""
    warehouse.table(spec.layer, QUARANTINE).put(
        part, _to_quarantine_rows(validated, spec, run_time).hint("rebalance")
    )


def read_quarantine(
    warehouse: Warehouse, parts: Sequence[str] | None = None
) -> DataFrame:
    """Read the rejected records in ``parts`` (all by default), including customer records in the restricted layer."""
    schema = DataType.fromDDL(_QUARANTINE_SCHEMA)
    layers = (model.TRUSTED, model.RESTRICTED)
    return union_all(
        warehouse.table(layer, QUARANTINE).create(schema).read(parts)
        for layer in layers
    )


def log_ingestion(
    warehouse: Warehouse,
    spec: TableSpec,
    row_count: int,
    batch: BatchId,
    run_time: datetime,
) -> None:
    """Append an audit log entry with the table, load time, user and row count."""
    table = _audit_log(warehouse)
    user = warehouse.spark.sparkContext.sparkUser()
    with _AUDIT_LOCK:
        entry = (table.version, _audit_table_name(spec), run_time, user, row_count)
        table.append(create_literal_df(warehouse.spark, [entry], _AUDIT_SCHEMA), batch)


def _to_quarantine_rows(
    validated: DataFrame, spec: TableSpec, run_time: datetime
) -> DataFrame:
    return validated.where(~is_valid_record()).select(
        F.col(RECORD_ID).alias("id"),
        "arquivo",
        F.col("linha").cast("bigint"),
        F.lit(spec.delivered_as).alias("tabela"),
        REJECTION_REASON,
        "cabecalho",
        "registro",
        timestamp_ntz_literal(run_time).alias("rejeitado_em"),
    )


def _pending_part_name(batch: BatchId) -> str:
    """Return the name of the quarantine part holding all of a table's remaining orphans after ``batch``."""
    return f"{batch.name}-waiting"


def _is_new() -> Column:
    return F.col(RECORD_ID) >= _PENDING_ID_RANGE.stop


def _is_orphan() -> Column:
    return F.col(REJECTION_REASON).eqNullSafe(UNKNOWN_PARENT)


def _audit_log(warehouse: Warehouse) -> StoredTable:
    return warehouse.trusted(AUDIT_LOG).create(DataType.fromDDL(_AUDIT_SCHEMA))


def _audit_table_name(spec: TableSpec) -> str:
    return f"{model.TRUSTED}.{spec.delivered_as}"


class Loader:
    """Loads deliveries into the ``specs`` tables of a warehouse. Records for other tables are left unprocessed.

    Rejected records are quarantined. A ``strict`` loader instead raises `RejectedRecords`
    before writing rows to any table. ``language`` sets the language of new calendar labels.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime,
        specs: Sequence[TableSpec] = DELIVERED_TABLES,
        language: str = PORTUGUESE,
        strict: bool = False,
        stopwatch: Stopwatch | None = None,
    ) -> None:
        self.warehouse = warehouse.create_layers()
        self.run_time = run_time
        self.specs = specs
        self.language = language
        self.strict = strict
        self.stopwatch = stopwatch or Stopwatch()
        self._ledger = warehouse.trusted(FILE_LEDGER).create(
            DataType.fromDDL(_LEDGER_SCHEMA)
        )
        self._audit_log = _audit_log(warehouse)
        self._row_counts: dict[BatchId, int] = {}

    @staging_scope()
    def load_folder(self, folder: str) -> list[TableSpec]:
        """Run `load` on the CSV files under ``folder``. They may contain PII, and are staged accordingly.

        Each unrecognized file is logged as a warning and listed in `SKIPPED_FILES` until the next load.
        """
        spark = self.warehouse.spark
        tables = [spec.delivered_as for spec in self.specs]
        known_tables = [
            spec.delivered_as
            for spec in (*LOADABLE_TABLES, model.HOLIDAYS, model.PERIOD_TARGETS)
        ]
        skipped = self.warehouse.trusted(SKIPPED_FILES).replace(
            find_unrecognized_files(spark, folder, known_tables)
        )
        for file in skipped.read().toLocalIterator():
            log.warning("skipped %s: it is no CSV file of a table", file.arquivo)
        staging_dir = self._staging(model.RAW_RECORDS)
        loaded_files = self._loaded_files(*self.specs)
        return self.load(
            read_deliveries(spark, folder, tables, staging_dir, skipping=loaded_files)
        )

    @staging_scope()
    def load(self, deliveries: DataFrame) -> list[TableSpec]:
        """Load the new files in ``deliveries`` and any pending records whose parent has arrived.

        Also adds labels to new calendar days and paths to new categories. Returns the tables that had data to load.
        """
        for spec in self.specs:
            self._finish_last_load(spec)
        spark = self.warehouse.spark
        parsed, parents = run_concurrently(
            spark, call, [partial(self._parse, deliveries), self._parents]
        )
        levels = self._judge(parsed, parents)
        if self.strict:
            levels = iter(list(levels))
        # Write each dependency level while validating the next.
        loaded, level = [], next(levels, None)
        while level is not None:
            loaded += level
            level, _ = run_concurrently(
                spark,
                call,
                [partial(next, levels, None), partial(self._store, level, parsed)],
            )
        if model.CALENDAR in self.specs:
            label_stored_calendar(self.warehouse, self.language)
        if model.CATEGORIES in self.specs:
            store_category_paths(self.warehouse)
        return loaded

    def retry_orphans(self) -> list[TableSpec]:
        """Run `load` on the pending records only, for when their parents were added by other means."""
        return self.load(
            create_literal_df(self.warehouse.spark, [], model.RAW_RECORDS.schema)
        )

    def last_load(self, spec: TableSpec) -> BatchId:
        """Return the batch id of the table's latest committed load."""
        return self._table(spec).last_batch(f"load-{spec.name}")

    def audit_last_load(self, spec: TableSpec) -> None:
        """Write the audit row for the table's latest load if it is missing."""
        batch = self.last_load(spec)
        if not self._audit_log.holds(batch):
            if batch not in self._row_counts:
                self._count_rows(batch)
            log_ingestion(
                self.warehouse, spec, self._row_counts[batch], batch, self.run_time
            )

    def last_loaded_rows(self, spec: TableSpec) -> DataFrame:
        """Return the rows appended by the table's latest load, provided the table hasn't been rewritten since."""
        return self._table(spec).read([self.last_load(spec).name])

    def summary(self) -> DataFrame:
        """Return each table's cumulative counts of files and of records read, accepted and rejected, and its row count."""
        row_counts = self._sizes(lambda spec: spec.delivered_as)
        return (
            union_all([self._loaded_files(*self.specs), row_counts])
            .groupBy("tabela")
            .agg(
                F.count_distinct("arquivo").alias("qtd_arquivos"),
                sum_or_zero("qtd_lidos").alias("qtd_lidos"),
                sum_or_zero("qtd_registros").alias("qtd_registros"),
                sum_or_zero(F.col("qtd_lidos") - F.col("qtd_registros")).alias(
                    "qtd_rejeitados"
                ),
                sum_or_zero("qtd_total").alias("qtd_total"),
            )
        )

    def audit_trail(self) -> DataFrame:
        """Return the audit log joined with each table's current row count."""
        return self._audit_log.read().join(self._sizes(_audit_table_name), "tabela")

    def _each(
        self,
        step: str,
        specs: Collection[TableSpec],
        job: Callable[[TableSpec], Result],
    ) -> dict[TableSpec, Result]:
        """Run and time a step for several tables concurrently."""

        def run_timed(spec: TableSpec) -> Result:
            with self.stopwatch.measure(step, spec.delivered_as):
                return job(spec)

        return dict(
            zip(specs, run_concurrently(self.warehouse.spark, run_timed, specs))
        )

    def _parse(self, deliveries: DataFrame) -> dict[TableSpec, _IncomingBatch]:
        """Parse each table's new files and pending records, omitting tables that have no records."""

        def parse_table(spec: TableSpec) -> _IncomingBatch:
            records = deliveries
            pending = None
            pending_count = 0
            if self.last_load(spec).number >= 0:
                records = records.join(
                    self._loaded_files(spec).select(*_FILE_KEY_COLUMNS),
                    _FILE_KEY_COLUMNS,
                    "left_anti",
                )
                orphans = read_quarantine(
                    self.warehouse, [_pending_part_name(self.last_load(spec))]
                )
                if pending_count := orphans.count():
                    pending = add_row_numbers(
                        orphans,
                        ["rejeitado_em", "id", "arquivo"],
                        RECORD_ID,
                        start=_PENDING_ID_RANGE.start,
                    )
                    records = union_all(
                        [
                            records,
                            pending.withColumn("id", F.col(RECORD_ID)).drop(
                                RECORD_ID, REJECTION_REASON
                            ),
                        ]
                    )
            delivery = Delivery.staged(
                parse_records(records, spec), spec, self._staging(spec)
            )
            if delivery.count == pending_count:
                log.warning("no new files for %s; skipped", spec.delivered_as)
            return _IncomingBatch(delivery, pending, delivery.count > pending_count)

        parsed = self._each("parse", self.specs, parse_table)
        return {spec: batch for spec, batch in parsed.items() if batch.delivery.count}

    def _judge(
        self, parsed: dict[TableSpec, _IncomingBatch], tables: ChainMap
    ) -> Iterator[dict[TableSpec, DataFrame]]:
        """Enforce key constraints by dependency level. Accepted records count as parents even before being written.

        Tables with no new records whose pending records are all still orphans are omitted.
        """

        def validate_table(spec: TableSpec) -> DataFrame | None:
            delivery = parsed[spec].delivery
            df = (
                enforce_key_constraints(delivery, spec, tables)
                if spec.key
                else delivery.records
            )
            if not parsed[spec].has_new and df.where(~_is_orphan()).isEmpty():
                return None
            if self.strict and (
                rejection_counts := df.where(~is_valid_record() & _is_new())
                .groupBy(REJECTION_REASON)
                .count()
                .collect()
            ):
                raise RejectedRecords(
                    f"{spec.delivered_as} refuses records: {dict(rejection_counts)}"
                )
            return df

        for level in group_by_dependency_level(list(parsed)):
            validated = {
                spec: df
                for spec, df in self._each("constraints", level, validate_table).items()
                if df is not None
            }
            for spec, df in validated.items():
                accepted = to_trusted_rows(df, spec, self.run_time)
                tables[spec.name] = union_all([tables[spec.name], accepted])
                if spec == model.CUSTOMERS and model.ORDERS in self.specs:
                    tables[STANDARD_PSEUDONYMS] = tables[STANDARD_PSEUDONYMS].union(
                        pseudonymize(accepted)
                    )
            yield validated

    def _store(
        self,
        validated: dict[TableSpec, DataFrame],
        parsed: dict[TableSpec, _IncomingBatch],
    ) -> None:
        pending_writes = self._each(
            "write",
            validated,
            lambda spec: self._sort_out(validated[spec], parsed[spec].waiting, spec),
        )
        self._each(
            "load", validated, lambda spec: self._append(pending_writes[spec], spec)
        )

    def _parents(self) -> ChainMap:
        return (
            with_standard_pseudonyms(self.warehouse)
            if model.ORDERS in self.specs
            else ChainMap({}, self.warehouse)
        )

    def _sort_out(
        self, validated: DataFrame, pending: DataFrame | None, spec: TableSpec
    ) -> PendingWrite:
        """Write the file ledger entries and rejected records, and return the uncommitted write of accepted rows."""
        batch = self.last_load(spec).next
        rejected = _to_quarantine_rows(validated.where(_is_new()), spec, self.run_time)
        if pending is not None:
            still_rejected = pending.drop(REJECTION_REASON).join(
                validated.where(~is_valid_record()).select(RECORD_ID, REJECTION_REASON),
                RECORD_ID,
            )
            rejected = rejected.unionByName(still_rejected.drop(RECORD_ID))
        file_stats = validated.groupBy(
            F.lit(spec.delivered_as).alias("tabela"), "arquivo", "recebido_em"
        ).agg(
            F.count_if(_is_new()).alias("qtd_lidos"),
            F.count_if(is_valid_record()).alias("qtd_registros"),
        )
        quarantine = self.warehouse.table(spec.layer, QUARANTINE)
        steps = [
            partial(self._write_accepted, validated, spec),
            partial(
                self._keep_files,
                batch,
                file_stats.where(F.col("qtd_lidos") + F.col("qtd_registros") > 0),
            ),
            partial(
                quarantine.put,
                batch.name,
                rejected.where(~_is_orphan()).hint("rebalance"),
            ),
        ]
        if spec.foreign_keys:
            steps.append(
                partial(
                    quarantine.put,
                    _pending_part_name(batch),
                    rejected.where(_is_orphan()).hint("rebalance"),
                )
            )
        return run_concurrently(self.warehouse.spark, call, steps)[0]

    def _keep_files(self, batch: BatchId, file_stats: DataFrame) -> None:
        self._ledger.put(batch.name, file_stats)
        self._count_rows(batch)

    def _count_rows(self, batch: BatchId) -> None:
        self._row_counts[batch] = (
            self._ledger.read([batch.name]).agg(sum_or_zero("qtd_registros")).first()[0]
        )

    def _write_accepted(self, validated: DataFrame, spec: TableSpec) -> PendingWrite:
        df = validated.select(RECORD_ID, REJECTION_REASON, *spec.field_names)
        for column in (field.name for field in spec.fields if field.serial):
            with_generated_keys = assign_serial_keys(
                df, self.warehouse[spec.name], column, above=RESERVED_IDS
            )
            df = df.where(F.col(column).isNotNull()).unionByName(with_generated_keys)
        df = to_trusted_rows(df, spec, self.run_time)
        return self._table(spec).draft(
            df.sortWithinPartitions(*spec.sorted_by) if spec.sorted_by else df
        )

    def _append(self, pending_write: PendingWrite, spec: TableSpec) -> None:
        self._table(spec).adopt(pending_write, self.last_load(spec).next)
        self._finish_last_load(spec)

    def _finish_last_load(self, spec: TableSpec) -> None:
        """Audit the table's latest load and retire the superseded quarantine part of pending records."""
        self.audit_last_load(spec)
        batch = self.last_load(spec)
        if batch.number > 0:
            self.warehouse.table(spec.layer, QUARANTINE).retire(
                _pending_part_name(batch._replace(number=batch.number - 1))
            )

    def _table(self, spec: TableSpec) -> StoredTable:
        return self.warehouse.table(spec.layer, spec.name)

    def _sizes(self, get_table_name: Callable[[TableSpec], str]) -> DataFrame:
        return union_all(
            self.warehouse[spec.name].agg(
                F.lit(get_table_name(spec)).alias("tabela"),
                F.count("*").alias("qtd_total"),
            )
            for spec in self.specs
        )

    def _loaded_files(self, *specs: TableSpec) -> DataFrame:
        return self._ledger.read(
            name for spec in specs for name in self.last_load(spec).names_so_far
        )

    def _staging(self, spec: TableSpec) -> str | None:
        """Return a restricted table's staging path, else None. PII must stay in the restricted layer even when staged."""
        return (
            f"{self.warehouse.root}/{spec.layer}/staging"
            if spec.layer == model.RESTRICTED
            else None
        )
