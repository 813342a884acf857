"""Helpers to build small tables and to compare results."""

from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.model import SPECS
from tillhouse.operators.sizing import HOT_KEY_ROWS_CONF
from tillhouse.sources.files import HadoopFileSystem

# Forces large-scale code paths on tiny tables: shuffle joins and splitting of skewed partitions and hot keys.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "3",
}

_STRING_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the model's schema from dicts.

    Omitted columns are null. Dates, timestamps and decimals may be given as strings.
    """
    schema = SPECS[table_name].schema
    parsers = {
        field.name: _STRING_PARSERS.get(type(field.dataType), str) for field in schema
    }
    parsed_rows = [
        {k: parsers[k](v) if isinstance(v, str) else v for k, v in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(parsed_rows, to_arrow_schema(schema))


def records(columns, *rows):
    """Convert tuples to dicts, using the space-separated ``columns`` as keys."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SPECS[table_name].schema
    )


def make_tables(spark, **rows):
    """Build a DataFrame for every table in the model. Omitted tables are empty."""
    return {
        table_name: make_dataframe(spark, table_name, rows.get(table_name, []))
        for table_name in SPECS
    }


def append_parquet_file(data_dir, table_name, rows):
    """Add a Parquet file with ``rows`` to a table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir, **rows):
    """Write every table in the model to ``data_dir``. Omitted tables are empty."""
    for table_name in SPECS:
        append_parquet_file(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def deliveries(*files, first_id=1, received="2025-01-02"):
    """Build raw delivery records with sequential IDs from one (table, header, record, ...) tuple per file."""
    rows = []
    for table, header, *raw_records in files:
        filename = f"{table}_{first_id + len(rows)}.csv"
        for line_number, raw_record in enumerate(raw_records, 1):
            rows.append(
                {
                    "id": first_id + len(rows),
                    "arquivo": filename,
                    "tabela": table,
                    "cabecalho": header,
                    "linha": line_number,
                    "registro": raw_record,
                    "recebido_em": received,
                }
            )
    return rows


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in SPECS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(conn.sql(sql))


def assert_same_rows(actual, expected, sorted_by=()):
    """Assert that two Arrow tables have the same columns, types and rows.

    Row order is checked only for the ``sorted_by`` columns.
    """
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert (
        actual.select(list(sorted_by)).to_pylist()
        == expected.select(list(sorted_by)).to_pylist()
    )
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        approx_floats = {
            k: pytest.approx(v, rel=1e-9, abs=1e-6)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == expected_row | approx_floats


def collect_as_lines(rows, *columns):
    """Collect a DataFrame as sorted comma-separated lines, rendering nulls as empty strings."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        ",".join("" if value is None else str(value) for value in row)
        for row in selected_df.collect()
    )


def to_sorted_lines(text):
    """Return the stripped, sorted lines of an indented block for comparison with `collect_as_lines`."""
    return sorted(line.strip() for line in text.strip().splitlines())


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_before_write(table, times=float("inf")):
    """Raise `Stopped` after data files for ``table`` are written but before its manifest is committed.

    The failure is injected at most ``times`` times.
    """
    original_create_text = HadoopFileSystem.create_text
    failed_paths = []

    def fail_on_manifest_write(fs, path, text):
        if f"/{table}/manifests/" in path and len(failed_paths) < times:
            failed_paths.append(path)
            raise Stopped(table)
        original_create_text(fs, path, text)

    with mock.patch.object(HadoopFileSystem, "create_text", fail_on_manifest_write):
        yield
