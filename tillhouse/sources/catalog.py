"""Expose warehouse tables to SQL as Spark catalog views, such as ``trusted.pedido`` or ``refined.kpis_vendas``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from tillhouse.model import REFINED, SPECS, STAR, TRUSTED
from tillhouse.sources.warehouse import StoredTable, Warehouse


def register_views(
    warehouse: Warehouse, layers: Sequence[str] = (TRUSTED, REFINED, STAR)
) -> list[str]:
    """Register a view over the current version of each table in ``layers``, and return the view names.

    Each layer is a database. Personal data is excluded unless its layer is requested. Views are
    pinned to a table version, so call this again after a run to refresh them.
    """
    view_names = []
    for layer in layers:
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{warehouse.root}/catalog/{layer}'"
        )
        for table in warehouse.table_names(layer):
            query = _build_view_query(warehouse.table(layer, table))
            for name in sorted(
                {table, SPECS[table].delivered_as if table in SPECS else table}
            ):
                warehouse.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")
                view_names.append(f"{layer}.{name}")
    return view_names


def _build_view_query(table: StoredTable) -> str:
    schema = table.schema
    folders_by_parent = defaultdict(list)
    for folder in table.parts.values():
        parent, _, name = folder.rpartition("/")
        folders_by_parent[parent].append(name)
    if not folders_by_parent:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"SELECT {null_columns} LIMIT 0"
    return " UNION ALL ".join(
        f"SELECT {', '.join(schema.names)} FROM parquet.`{parent}/{{{','.join(names)}}}`"
        for parent, names in folders_by_parent.items()
    )
