"""Queries that list the rows failing the trusted layer's quality checks, so they can be fixed."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount
from tillhouse.functions.logic import any_of
from tillhouse.model import SPECS, STATE_PATTERN
from tillhouse.operators.relational import union_all
from tillhouse.sales import Sales, is_active_line, line_value
from tillhouse.sources.parquet import TableSource

# Maximum allowed difference between an order's total and the sum of its lines.
TOTAL_TOLERANCE = Decimal("0.01")

# Foreign keys checked for referential integrity, as (table, column) pairs.
CHECKED_FOREIGN_KEYS = (
    ("produto", "id_marca"),
    ("pedido", "data"),
    ("pedido_item", "id_pedido"),
    ("pedido_item", "id_produto"),
    ("meta", "id_marca"),
)


class RowRule(NamedTuple):
    """A row-level validation rule. ``check`` and ``subject`` identify it in the quality report."""

    name: str
    check: str
    subject: str
    broken: Column

    @property
    def table(self) -> str:
        return self.subject.partition(".")[0]


def get_row_rules(table: str) -> list[RowRule]:
    """Return the row-level rules for ``table``. A null value violates only its column's not-null rule."""

    def not_null_rule(name: str, subject: str) -> RowRule:
        return RowRule(
            name, "not_null", subject, F.col(subject.partition(".")[2]).isNull()
        )

    date_parts = {
        "ano": F.year("data"),
        "mes": F.month("data"),
        "dia": F.dayofmonth("data"),
    }
    rules = [
        not_null_rule("name_null", "marca.nome"),
        not_null_rule("name_null", "produto.nome"),
        not_null_rule("brand_null", "produto.id_marca"),
        not_null_rule("day_null", "pedido.data"),
        not_null_rule("total_null", "pedido.vlr_total"),
        RowRule("total_negative", "range", "pedido.vlr_total", F.col("vlr_total") < 0),
        RowRule(
            "state_format",
            "format",
            "pedido.sgl_uf_entrega",
            ~F.col("sgl_uf_entrega").rlike(STATE_PATTERN),
        ),
        not_null_rule("order_null", "pedido_item.id_pedido"),
        not_null_rule("product_null", "pedido_item.id_produto"),
        not_null_rule("units_null", "pedido_item.qtd_produto"),
        RowRule(
            "units_range", "range", "pedido_item.qtd_produto", F.col("qtd_produto") < 1
        ),
        not_null_rule("year_null", "calendario.ano"),
        not_null_rule("month_null", "calendario.mes"),
        RowRule("month_range", "range", "calendario.mes", ~F.col("mes").between(1, 12)),
        RowRule(
            "date_fields",
            "date_fields",
            "calendario",
            any_of(F.col(k) != part for k, part in date_parts.items()),
        ),
    ]
    return [rule for rule in rules if rule.table == table]


def find_field_violations(
    tables: TableSource,
    table_names: Sequence[str] = ("pedido", "pedido_item", "calendario"),
) -> DataFrame:
    """Count invalid rows by table, primary key and violated rule."""

    def find_table_violations(table: str) -> DataFrame:
        rules = get_row_rules(table)
        key = F.concat_ws(
            ",", *(F.col(column).cast("string") for column in SPECS[table].key)
        )
        violated_rule = F.explode(
            F.array(*(F.when(rule.broken, rule.name) for rule in rules))
        )
        invalid_rows = tables[table].where(any_of(rule.broken for rule in rules))
        return invalid_rows.select(
            F.lit(table).alias("tabela"),
            key.alias("chave"),
            violated_rule.alias("regra"),
        )

    violations = union_all(find_table_violations(table) for table in table_names).where(
        F.col("regra").isNotNull()
    )
    return violations.groupBy("tabela", "chave", "regra").agg(
        F.count("*").alias("qtd_registros")
    )


def resolve_foreign_key(tables: TableSource, table: str, column: str) -> DataFrame:
    """Return each foreign key value, including null, with its row count and matching parent key (``pai``), if any.

    Rows are counted before the join, so even a heavily skewed value is joined as a single row.
    """
    foreign_key = next(key for key in SPECS[table].foreign_keys if key.column == column)
    key_counts = tables[table].groupBy(column).agg(F.count("*").alias("qtd_registros"))
    parent_keys = (
        tables[foreign_key.parent]
        .select(F.col(foreign_key.parent_column).alias("pai"))
        .distinct()
    )
    return key_counts.join(parent_keys, F.col(column) == F.col("pai"), "left")


def is_orphan() -> Column:
    """Return a predicate for rows from `resolve_foreign_key` that have no matching parent."""
    return F.col("pai").isNull()


def find_orphans(tables: TableSource, table: str, column: str) -> DataFrame:
    """Return the foreign key values that have no parent, including null, with their row counts.

    Uses an outer join because Spark would push an anti join below the aggregation.
    """
    return (
        resolve_foreign_key(tables, table, column)
        .where(is_orphan())
        .select(
            F.lit(f"{table}.{column}").alias("subject"),
            F.col(column).cast("string").alias("valor"),
            "qtd_registros",
        )
    )


def find_all_orphan_keys(tables: TableSource) -> DataFrame:
    """Union the results of `find_orphans` for all checked foreign keys."""
    return union_all(
        find_orphans(tables, table, column) for table, column in CHECKED_FOREIGN_KEYS
    )


def find_duplicate_keys(tables: TableSource, table: str) -> DataFrame:
    """Return the primary keys that occur more than once in ``table``, including exact duplicate rows."""
    primary_key = SPECS[table].key
    key_counts = (
        tables[table].groupBy(*primary_key).agg(F.count("*").alias("qtd_registros"))
    )
    return key_counts.where(F.col("qtd_registros") > 1).select(
        F.lit(table).alias("tabela"), *primary_key, "qtd_registros"
    )


def billable_value() -> Column:
    """Return a line's contribution to the order total: its value if active, otherwise 0."""
    return F.when(is_active_line(), line_value()).otherwise(0)


def is_total_mismatch(declared: Column, calculated: Column) -> Column:
    return F.abs(declared - calculated) > F.lit(TOTAL_TOLERANCE)


def order_total_mismatches(sales: Sales) -> DataFrame:
    """Return orders whose total differs from the sum of their active lines, ignoring null totals and empty orders."""
    lines = sales.lines("vlr_total", "flg_cancelado", "qtd_produto", "vlr_unitario")
    orders = lines.groupBy("id_pedido", "vlr_total").agg(
        F.sum(billable_value()).alias("calculado")
    )
    declared = F.col("vlr_total")
    calculated = F.col("calculado")
    return orders.where(is_total_mismatch(declared, calculated)).select(
        F.col("id_pedido").alias("id"),
        "vlr_total",
        cast_amount(calculated).alias("vlr_calculado"),
        cast_amount(declared - calculated).alias("diferenca"),
    )


def find_orders_without_lines(sales: Sales, *columns: str) -> DataFrame:
    """Return the orders that have no lines, active or not, with the requested ``columns``."""
    orders_with_lines = sales.tables["pedido_item"].select("id_pedido").distinct()
    return (
        sales.orders(*columns)
        .join(orders_with_lines, "id_pedido", "left_anti")
        .withColumnRenamed("id_pedido", "id")
    )
