"""Parse raw CSV records into typed rows, each tagged with its first validation failure, if any.

A raw record is a row with its text (``registro``), its file's header (``cabecalho``) and its
lineage. Parsing needs nothing else, so it runs in the scan stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.model import TableSpec
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.relational import latest_per_key

# Identifies a record and gives its delivery order. `id` is reserved for the table's key.
RECORD_ID = "id_carga"
LINEAGE_COLUMNS = (
    RECORD_ID,
    "arquivo",
    "linha",
    "cabecalho",
    "registro",
    "recebido_em",
)

# The rejection reason column, null for valid records. Its values are listed in order of precedence.
REJECTION_REASON = "motivo"
BAD_FORMAT = "format"
BAD_TYPE = "type"
MISSING_VALUE = "null"
FAILED_CHECK = "check"
UNKNOWN_PARENT = "reference"
DUPLICATE = "duplicate"


def is_valid_record() -> Column:
    return F.col(REJECTION_REASON).isNull()


def parse_records(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the records for ``spec``'s table into lineage columns, typed fields and `REJECTION_REASON`.

    Cells are mapped by header name. A column absent from the header takes its default, whereas
    a null or missing cell stays null.
    """
    value_exprs = [
        f"{value} AS {name}" for value, name in zip(_values(spec), spec.field_names)
    ]
    typed = _bind_cells(deliveries, [spec]).selectExpr("*", *value_exprs)
    # Unpacking through a generator blocks predicate pushdown into the parsing expressions,
    # which would split the record again for every column that a downstream filter references.
    struct_fields = ", ".join(
        [
            *spec.field_names,
            f"{_build_rejection_reason_sql(spec, spec.field_names)} AS {REJECTION_REASON}",
        ]
    )
    return typed.selectExpr(*LINEAGE_COLUMNS, f"inline(array(struct({struct_fields})))")


def validate_records(deliveries: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Validate the records for all ``specs`` in one scan and return their lineage, ``tabela`` and `REJECTION_REASON`."""
    branches = " ".join(
        f"WHEN '{spec.delivered_as}' THEN {_build_rejection_reason_sql(spec, _values(spec))}"
        for spec in specs
    )
    # Outside a lambda, codegen would put all tables' checks into one method, too large for the JVM to compile.
    reason_expr = (
        f"get(transform(array(tabela), target -> CASE target {branches} END), 0)"
    )
    return _bind_cells(deliveries, specs).selectExpr(
        *LINEAGE_COLUMNS, "tabela", f"{reason_expr} AS {REJECTION_REASON}"
    )


def parse_latest_rows(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse a table's records and return the latest valid row per key, treating later records as corrections."""
    return get_latest_valid_rows(parse_records(deliveries, spec), spec)


def get_latest_valid_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the fields of the latest valid record for each key."""
    valid = parsed.where(is_valid_record()).select(RECORD_ID, *spec.field_names)
    return latest_per_key(valid, spec.key, [RECORD_ID]).drop(RECORD_ID)


def assign_serial_keys(
    parsed: DataFrame, existing: DataFrame, column: str, above: int = 0
) -> DataFrame:
    """Return the valid records whose ``column`` is null, with sequential keys assigned in delivery order.

    The keys have no gaps and are greater than ``above`` and every key in ``existing`` or in a valid record.
    ``parsed`` is read more than once, so stage it first.
    """
    valid = parsed.where(is_valid_record())
    used_keys = (
        existing.select(column).union(valid.select(column)).where(F.col(column) > above)
    )
    max_key = used_keys.agg(F.max(column)).first()[0] or above
    return add_row_numbers(
        valid.where(F.col(column).isNull()), [RECORD_ID], column, start=max_key + 1
    )


def _bind_cells(deliveries: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Map the cells of the records for ``specs`` to their table's fields, adding two arrays in field order.

    ``_positions`` holds each field's first header position (1-based, 0 if absent). ``_texts`` holds the matching cells.
    """
    field_branches = " ".join(
        f"WHEN '{spec.delivered_as}' THEN array({', '.join(map(csv_text.literal, spec.field_names))})"
        for spec in specs
    )
    well_formed = " AND ".join(map(csv_text.is_well_formed, ("cabecalho", "registro")))
    return (
        deliveries.where(F.col("tabela").isin([spec.delivered_as for spec in specs]))
        .withColumnRenamed("id", RECORD_ID)
        .selectExpr(
            "*",
            f"{csv_text.parse_header_names('cabecalho')} AS _header",
            f"{csv_text.split_cells('registro')} AS _cells",
        )
        .selectExpr(
            "*",
            f"transform(CASE tabela {field_branches} END, field -> find_in_set(field, _header)) AS _positions",
            f"NOT ({well_formed}) OR size(_cells) > {csv_text.count_header_columns('_header')} AS _broken",
        )
        .selectExpr(
            "*",
            f"transform(_positions, place -> {csv_text.decode_cell('get(_cells, place - 1)')}) AS _texts",
        )
    )


def _values(spec: TableSpec) -> list[str]:
    """Build the SQL expression for each field's typed value."""
    value_exprs = []
    for index, field in enumerate(spec.fields):
        value = csv_text.cast_to_field_type(f"get(_texts, {index})", field)
        if field.default is not None:
            value = f"if(get(_positions, {index}) = 0, {csv_text.literal(field.default)}, {value})"
        value_exprs.append(value)
    return value_exprs


def _build_rejection_reason_sql(spec: TableSpec, value_exprs: Sequence[str]) -> str:
    """Build the SQL expression for a record's first validation failure from its typed ``value_exprs``."""
    failure_conditions = {
        BAD_FORMAT: ["_broken"],
        BAD_TYPE: [],
        MISSING_VALUE: [],
        FAILED_CHECK: [],
    }
    for index, (field, value) in enumerate(zip(spec.fields, value_exprs)):
        text = f"get(_texts, {index})"
        in_header = f"get(_positions, {index}) > 0"
        failure_conditions[BAD_TYPE].append(f"{text} IS NOT NULL AND {value} IS NULL")
        if field.required:
            filled_if_absent = field.serial or field.default is not None
            failure_conditions[MISSING_VALUE].append(
                f"{text} IS NULL AND {in_header}"
                if filled_if_absent
                else f"{text} IS NULL"
            )
        if field.pattern:
            failure_conditions[FAILED_CHECK].append(
                f"NOT {csv_text.matches(value, field.pattern)}"
            )
        if field.bounds:
            failure_conditions[FAILED_CHECK].append(
                f"{value} NOT BETWEEN {field.bounds[0]} AND {field.bounds[1]}"
            )
    branches = [
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in failure_conditions.items()
        if conditions
    ]
    return f"CASE {' '.join(branches)} END"
