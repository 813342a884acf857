"""Delivered corrections to brands and monthly targets. Unlike a regular load, this keeps the latest record per key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.ingest.constraints import Delivery, enforce_key_constraints
from tillhouse.ingest.loader import write_quarantine
from tillhouse.ingest.records import get_latest_valid_rows, parse_records
from tillhouse.ingest.updates import merge_changes
from tillhouse.model import TableSpec
from tillhouse.operators.staging import staging_scope
from tillhouse.sources.warehouse import Warehouse


@staging_scope()
def merge_corrections(
    warehouse: Warehouse, deliveries: DataFrame, spec: TableSpec, run_time: datetime
) -> DataFrame:
    """Upsert the delivered corrections by rewriting the table, and return the updated table.

    Invalid and orphaned records are quarantined. Merge a parent table before its children.
    """
    delivery = Delivery.staged(parse_records(deliveries, spec), spec)
    validated = enforce_key_constraints(delivery, spec, warehouse, repeats_allowed=True)
    write_quarantine(
        warehouse,
        validated,
        spec,
        f"corrections-{spec.name}-{run_time.isoformat()}",
        run_time,
    )
    table = warehouse.table(spec.layer, spec.name)
    return table.replace(
        merge_changes(
            table.read(),
            get_latest_valid_rows(validated, spec),
            spec,
            run_time,
            insert=True,
        )
    ).read()
