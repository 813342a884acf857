"""Tests for reading CSV files as raw records. The malformed CSV data is synthetic."""

import csv
import gzip
import io
import os
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import collect_as_lines, settings
from tillhouse.operators.staging import stage
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import read_deliveries, find_unrecognized_files

TABLES = ["pedido", "pedido_item", "produto"]


def write(data_dir, relative_path, text):
    path = data_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def read(spark, data_dir, split_bytes=1 << 20):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "6",
    }
    with settings(spark, split_conf):
        return read_deliveries(spark, str(data_dir), TABLES).orderBy("id").collect()


def test_files_are_routed_to_tables_by_filename_or_directory(spark, tmp_path):
    relative_paths = [
        "a/pedido_item_0002.csv",
        "a/pedido_2025-01-03.csv",
        "pedido.csv",
        "produto/part-0.csv",
        "produto/pedido.csv",
        "pedido_jan.csv",
        "Produto.CSV",
        "marca.csv",
        "pedido.txt",
        "pedidos.csv",
        "pedido_alteracao_1.csv",
    ]
    for relative_path in relative_paths:
        write(tmp_path, relative_path, f"nome\n{relative_path}\n")
    (tmp_path / "pedido.csv.gz").write_bytes(gzip.compress(b"nome\nzipped\n"))
    assert [(row.tabela, row.registro) for row in read(spark, tmp_path)] == [
        ("produto", "Produto.CSV"),
        ("pedido", "a/pedido_2025-01-03.csv"),
        ("pedido_item", "a/pedido_item_0002.csv"),
        ("pedido", "pedido.csv"),
        ("pedido", "zipped"),
        ("pedido", "pedido_jan.csv"),
        ("produto", "produto/part-0.csv"),
        ("pedido", "produto/pedido.csv"),
    ]
    unrecognized_paths = collect_as_lines(
        find_unrecognized_files(spark, str(tmp_path), [*TABLES, "marca"]), "arquivo"
    )
    assert [path.rpartition("/")[2] for path in unrecognized_paths] == [
        "pedido.txt",
        "pedido_alteracao_1.csv",
        "pedidos.csv",
    ]
    assert find_unrecognized_files(spark, str(tmp_path / "a"), TABLES).isEmpty()


def test_single_line_records_are_not_staged_and_file_modified_during_read_raises(
    spark, tmp_path
):
    path = write(tmp_path / "files", "pedido.csv", 'id,status\n1,"plain text"\n')
    records_df = read_deliveries(
        spark, str(tmp_path / "files"), TABLES, staging=str(tmp_path / "staging")
    )
    assert collect_as_lines(records_df, "registro") == ['1,"plain text"']
    staged_files = [
        file.removeprefix("file:")
        for file in records_df.inputFiles()
        if file.endswith(".parquet")
    ]
    assert staged_files and not any(
        "plain text" in str(pq.read_table(file).to_pylist()) for file in staged_files
    )
    path.write_text("id,status\n1\n2\n3\n")
    with pytest.raises(PySparkException, match="while it was read"):
        records_df.collect()


def test_header_line_endings_and_arrival_time_are_resolved_per_file(spark, tmp_path):
    arrival_time = datetime(2024, 3, 10, 2, 30)
    first_file = write(
        tmp_path, "pedido_1.csv", '\ufeffid,status\r\n1,"a\r\nb"\r\n\r\n2,c'
    )
    os.utime(first_file, (0, arrival_time.replace(tzinfo=UTC).timestamp()))
    write(tmp_path, "pedido_2.csv", "status,id\nd,3\n")
    write(tmp_path, "pedido_3.csv", "id\n")
    write(tmp_path, "pedido_4.csv", "")
    rows = read(spark, tmp_path)
    assert [(row.cabecalho, row.linha, row.registro) for row in rows] == [
        ("id,status", 2, '1,"a\r\nb"'),
        ("id,status", 5, "2,c"),
        ("status,id", 2, "d,3"),
    ]
    assert rows[0].recebido_em == arrival_time


@pytest.mark.parametrize("split_bytes", [17, 400, 1 << 20])
def test_records_are_preserved_across_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    fragments = [
        "a",
        "é😀",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        " ",
        "plain text " * 4,
        "line\n" * 12,
    ]

    def make_record(record_id):
        fields = [
            (
                "".join(rng.choices(fragments, k=rng.randrange(5)))
                if record_id % 3 == 0
                else "x"
            )
            for _ in range(2)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow([record_id, *fields])
        return buffer.getvalue().removesuffix("\r\n")

    records = [make_record(record_id) for record_id in range(200)]
    content = "\n".join(["id,nome,descricao", *records])
    write(tmp_path, "produto.csv", content)
    rows = read(spark, tmp_path, split_bytes)
    assert [row.registro for row in rows] == records
    assert all(
        row.registro.startswith(content.split("\n")[row.linha - 1]) for row in rows
    )
    assert {row.cabecalho for row in rows} == {"id,nome,descricao"}


@pytest.mark.parametrize("split_bytes", [8, 1 << 20])
def test_unbalanced_quote_does_not_corrupt_other_records(spark, tmp_path, split_bytes):
    records = [
        '1,"never closed',
        "2,plain",
        '3,"quoted"',
        '4,"two\nlines"',
        '5,in"side',
        "6,plain",
        '7,"last',
        "8,end",
    ]
    write(tmp_path, "produto.csv", "\n".join(["id,nome", *records]))
    assert [row.registro for row in read(spark, tmp_path, split_bytes)] == records


def test_multiline_record_does_not_force_sorting_or_staging_of_other_records(
    spark, tmp_path, monkeypatch
):
    staged_row_counts, window_flags = [], []

    def spy_on_stage(df, *args):
        staged_df = stage(df, *args)
        if "registro" in df.columns:
            staged_row_counts.append(staged_df.count())
            window_flags.append(
                "Window" in df._jdf.queryExecution().executedPlan().toString()
            )
        return staged_df

    monkeypatch.setattr(csv_files, "stage", spy_on_stage)
    records = [
        f'{record_id},"two\nlines"' if record_id == 500 else f'{record_id},"one"'
        for record_id in range(1000)
    ]
    write(tmp_path, "produto.csv", "\n".join(["id,nome", *records]))
    assert [row.registro for row in read(spark, tmp_path)] == records
    assert max(staged_row_counts) < 10 and not any(window_flags)


@pytest.mark.parametrize(
    "threshold", ["10m", "1", "-1"], ids=["broadcast", "sifted", "shuffled"]
)
def test_long_fields_duplicates_and_quoted_blank_lines_are_preserved_with_any_join_strategy(
    spark, tmp_path, threshold
):
    long_record = '1,"' + "line\n\n" * 4500 + '"'
    records = [
        long_record,
        ",",
        '2,"a\nb"',
        '2,"a\nb"',
        '3,"a\nb","c\nd"',
        '4,"never closed',
        *["5,again"] * 5000,
    ]
    write(tmp_path, "produto.csv", "\n\n".join(["id,nome,descricao", *records]))
    write(tmp_path, "pedido.csv", "id\n1\n")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert [row.registro for row in read(spark, tmp_path, 20_000)] == [
            "1",
            *records,
        ]


def test_ingested_files_are_skipped_unless_redelivered(spark, tmp_path):
    data_dir = tmp_path / "entregas de março 100%"
    write(data_dir, "pedido_1.csv", "id\nknown\n")
    os.utime(write(data_dir, "pedido_2.csv", "id\nknown\n"), (0, 1_700_000_000))
    ingested_df = stage(read_deliveries(spark, str(data_dir), TABLES))
    write(data_dir, "pedido_2.csv", "id\nagain\n")
    os.utime(write(data_dir, "pedido_3.csv", "id\nnew\n"), (0, 1_600_000_000))
    assert collect_as_lines(
        read_deliveries(spark, str(data_dir), TABLES, skipping=ingested_df), "registro"
    ) == ["again", "new"]


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert read(spark, tmp_path) == []
