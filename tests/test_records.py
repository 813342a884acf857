"""Test parsing of raw CSV records. The customer data and malformed CSV text are synthetic."""

from datetime import date
from decimal import Decimal

from tests.support import deliveries, make_dataframe
from tillhouse import model
from tillhouse.ingest.records import (
    assign_serial_keys,
    parse_latest_rows,
    parse_records,
    validate_records,
)
from tillhouse.operators.staging import stage


def parse(spark, spec, *files):
    raw_df = make_dataframe(
        spark, "carga_csv", deliveries(*((spec.delivered_as, *file) for file in files))
    )
    parsed_rows = parse_records(raw_df, spec).orderBy("id_carga").collect()
    validated_rows = (
        validate_records(raw_df, [spec, model.HOLIDAYS]).orderBy("id_carga").collect()
    )
    assert [row.motivo for row in validated_rows] == [row.motivo for row in parsed_rows]
    return parsed_rows


def assert_parsed_cells(spark, spec, header, prefix, expected):
    """Assert that each cell, parsed as a record's last field, yields the expected value or rejection reason."""
    rows = parse(spark, spec, (header, *(prefix + cell for cell in expected)))
    column = header.rpartition(",")[2]
    assert {
        cell: row.motivo or row[column]
        for cell, row in zip(expected, rows, strict=True)
    } == expected


def test_integers_round_half_away_from_zero_and_reject_overflow(spark):
    assert_parsed_cells(
        spark,
        model.ORDER_LINES,
        "id,id_pedido,id_produto,qtd_produto",
        "1,1,1,",
        {
            "7": 7,
            " +007 ": 7,
            '"7.0"': 7,
            "2.5": 3,
            "-2.5": -3,
            "2.4999": 2,
            "2147483647.4": 2**31 - 1,
            "NA": None,
            "0" * 50 + "1": 1,
            "0." + "4" * 50: 0,
            "2147483647.5": "type",
            "1e2": "type",
            ".5": "type",
            "5.": "type",
            "\t5": "type",
            " ": "type",
            "٣": "type",
        },
    )


def test_amounts_round_to_cents_and_reject_overflow(spark):
    assert_parsed_cells(
        spark,
        model.ORDERS,
        "id,data,vlr_total",
        "1,2024-01-01,",
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            " 3 ": Decimal(3),
            '"-nan"': None,
            "9999999999.994": Decimal("9999999999.99"),
            "9999999999.995": "type",
            '"1,50"': "type",
            "Infinity": "type",
        },
    )


def test_dates_must_be_valid_and_in_iso_format(spark):
    assert_parsed_cells(
        spark,
        model.ORDERS,
        "id,data",
        "1,",
        {
            "2024-02-29": date(2024, 2, 29),
            "9999-12-31": date.max,
            "": "null",
            "2023-02-29": "type",
            "2024-2-9": "type",
            " 2024-02-29": "type",
            "2024-02-29 00:00": "type",
            "0000-01-01": "type",
            "29/02/2024": "type",
        },
    )


def test_state_codes_are_right_trimmed_and_must_be_two_uppercase_letters(spark):
    assert_parsed_cells(
        spark,
        model.ORDERS,
        "id,data,sgl_uf_entrega",
        "1,2024-01-01,",
        {
            "SP": "SP",
            "ZZ   ": "ZZ",
            "NA": None,
            "rj": "check",
            "S": "check",
            "  ": "check",
            " SP": "type",
            '"SP\n"': "type",
        },
    )


def test_text_is_preserved_and_never_truncated(spark):
    assert_parsed_cells(
        spark,
        model.BRANDS,
        "id,nome",
        "1,",
        {
            " a\\ ": " a\\ ",
            '"a,""b""\r\n"': 'a,"b"\r\n',
            '""""': '"',
            '"""NA"""': '"NA"',
            "😀" * 100: "😀" * 100,
            "a" * 100 + " ": "type",
            '""': "null",
            '"#N/A N/A"': "null",
            'a"b': "format",
            '"a"b': "format",
            '"a': "format",
            "a\nb": "format",
            "a,": "format",
            ' "a"': "format",
        },
    )


def test_large_quoted_field_is_parsed_in_full(spark):
    text = 'line, "quoted"\n' * 40_000
    escaped = text.replace('"', '""')
    (row,) = parse(
        spark, model.PRODUCTS, ("descricao,id,id_marca,nome", f'"{escaped}",1,2,Bola')
    )
    assert (row.descricao, row.nome, row.motivo) == (text, "Bola", None)


def test_address_must_be_single_json_value(spark):
    valid = ['{"rua": "A, 1", "rua": [1.5e3, null]}', ' "texto" ', "[]", "-0.5", "true"]
    invalid = [
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": 1,}',
        "[1] [2]",
        "1,2",
        "1],[2",
        "01",
        '{"a"}',
        '"a\nb"',
        " ",
        "[NaN]",
    ]
    expected = {
        '"' + text.replace('"', '""') + '"': text if text in valid else "type"
        for text in valid + invalid
    }
    assert_parsed_cells(spark, model.CUSTOMERS, "cliente_id,endereco", "1,", expected)


def test_tax_ids_keep_leading_zeros(spark):
    expected = {
        "00000000191": "00000000191",
        "00000000191  ": "00000000191",
        "000000001910": "type",
    }
    assert_parsed_cells(spark, model.CUSTOMERS, "cliente_id,cpf", "1,", expected)


def test_default_applies_only_when_column_is_absent_from_header(spark):
    rows = parse(
        spark,
        model.ORDERS,
        ("id,data", "1,2024-01-01"),
        ("id,data,status", "1,2024-01-01,", "1,2024-01-01"),
    )
    assert [(row.status, row.motivo) for row in rows] == [
        ("FINALIZADO", None),
        (None, None),
        (None, None),
    ]


def test_columns_map_to_first_matching_header_name_or_alias(spark):
    rows = parse(
        spark,
        model.PRODUCTS,
        ("nome,idMarca,id_marca,id", "a,1,x,9"),
        ("id_marca,idMarca,nome,id,nome", "2,x,b,9,other"),
        ('"x,id","""id""","nome",,"idMarca","id"', "x,x,c,x,3,9"),
        ("ID,id_marca,nome", "9,4,d"),
        ('id,id_marca,"nome', "9,5,e"),
    )
    assert [row.motivo or (row.id, row.id_marca, row.nome) for row in rows] == [
        (9, 1, "a"),
        (9, 2, "b"),
        (9, 3, "c"),
        "null",
        "format",
    ]


def test_rejection_reason_is_first_failed_validation(spark):
    rows = parse(
        spark,
        model.ORDERS,
        ("id,data,uf_entrega", ",x,sp,", ",x,sp", ",2024-01-01,sp", "1,2024-01-01,sp"),
    )
    assert [row.motivo for row in rows] == ["format", "type", "null", "check"]


def test_parse_latest_rows_keeps_latest_valid_record(spark):
    raw_records = deliveries(
        (
            "feriado",
            "data,nome",
            "2024-01-01,Old",
            "2024-01-01,New",
            "2024-01-01,Broken,",
        )
    )
    holidays_df = parse_latest_rows(
        make_dataframe(spark, "carga_csv", raw_records), model.HOLIDAYS
    )
    assert [row.nome for row in holidays_df.collect()] == ["New"]


def test_serial_keys_start_above_existing_and_valid_incoming_keys(spark):
    raw_records = deliveries(
        ("pedido_item", "id_pedido,id_produto", "1,1", "x,1", "1,1"),
        ("pedido_item", "id,id_pedido,id_produto", "70,1,1", "900,x,1", ",1,1"),
    )
    parsed_df = stage(
        parse_records(
            make_dataframe(spark, "carga_csv", raw_records), model.ORDER_LINES
        )
    )
    keyed_df = assign_serial_keys(
        parsed_df, make_dataframe(spark, "pedido_item", [{"id": 50}]), "id"
    )
    assert sorted((row.id_carga, row.id) for row in keyed_df.collect()) == [
        (1, 71),
        (3, 72),
    ]
