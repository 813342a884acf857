"""Test that the checks in a daily run avoid redundant table scans."""

from datetime import date

import pytest

from tests.support import collect_as_lines, make_tables, records, settings, write_tables
from tillhouse.ingest.constraints import Delivery
from tillhouse.marts.publish import BEST_SELLERS
from tillhouse.operators.relational import join_groups
from tillhouse.quality.refined import refined_checks
from tillhouse.quality.trusted import compute_post_load_profile
from tillhouse.sales import Sales
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.parquet import ParquetFolder

MARCH = date(2024, 3, 1)
RANKING_SCHEMA = "mes_ano date, sgl_uf_entrega string, nome_produto string, total_qtd bigint, posicao int"
TIED_ROWS = [
    (MARCH, "SP", "x", 2, 1),
    (MARCH, "SP", "x", 2, 1),
    (MARCH, "SP", None, 2, 1),
    (MARCH, "SP", "y", 1, 4),
    (MARCH, None, "x", None, 2),
    (None, "RJ", "x", 3, None),
]


def count_table_scans(df, table_name):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "999"}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count(f"/{table_name}.parquet")
        )


@pytest.fixture
def tables(spark, tmp_path):
    return ParquetFolder(
        spark,
        write_tables(
            tmp_path,
            pedido=records(
                "id cliente_id_hash", (1, "a"), (1, "a"), (3, None), (None, "b")
            ),
            pedido_item=records(
                "id id_pedido", (1, 1), (1, 1), (2, 2), (3, 2), (4, None), (5, 3)
            ),
        ),
    )


def test_post_load_profile_scans_order_lines_once(tables):
    assert count_table_scans(compute_post_load_profile(tables), "pedido_item") == 1
    assert collect_as_lines(compute_post_load_profile(tables)) == [
        "Itens sem pedido correspondente,3",
        "Pedidos com cliente nulo,1",
        "Produtos sem marca correspondente,0",
        "Total itens,6",
        "Total pedidos,4",
    ]


def test_post_load_profile_counts_are_zero_for_empty_tables(spark):
    assert (
        collect_as_lines(compute_post_load_profile(make_tables(spark)), "valor")
        == ["0"] * 5
    )


@pytest.mark.parametrize(
    "threshold, expected",
    [("1m", 0), ("1", 2), ("-1", 1)],
    ids=["small", "sifted", "shuffled"],
)
def test_foreign_key_check_avoids_redundant_scans_of_large_batch(
    spark, tables, threshold, expected
):
    lines_df = tables["pedido_item"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        delivery = Delivery(lines_df, 100_000, {"id_pedido": [1, 3]})
        lookup_df, is_missing = delivery.missing_keys(
            tables["pedido"].select("id").toDF("id_pedido")
        )
        assert collect_as_lines(
            join_groups(lines_df, lookup_df, ["id_pedido"], "left").where(is_missing),
            "id",
        ) == ["2", "3"]
        assert join_groups(lines_df, lookup_df, ["id_pedido"], "left").count() == 6
        assert count_table_scans(lookup_df, "pedido_item") == expected


def test_best_sellers_checks_read_mart_once(spark, warehouse, monkeypatch):
    mart = warehouse.refined(BEST_SELLERS.table).replace(
        create_literal_df(spark, TIED_ROWS, RANKING_SCHEMA)
    )
    original_read, read_calls = mart.read, []
    monkeypatch.setattr(
        mart, "read", lambda: read_calls.append(mart) or original_read()
    )
    sales = Sales(
        make_tables(
            spark,
            pedido=records("id", (1,)),
            pedido_item=records(
                "id id_pedido flg_cancelado qtd_produto", (1, 1, "N", 8)
            ),
        )
    )
    assert set(collect_as_lines(refined_checks(warehouse, sales, MARCH))) >= {
        "rows_a,SUCCESS,6.00",
        "filled_uf,SUCCESS,83.33",
        "filled_name,SUCCESS,83.33",
        "low_fill,WARNING,",
        "rank_start,ERROR,1.00",
        "rank_gaps,WARNING,3.00",
        "units,WARNING,25.00",
    }
    assert len(read_calls) == 1


def test_missing_column_fails_only_dependent_checks(spark, warehouse):
    warehouse.refined(BEST_SELLERS.table).replace(
        create_literal_df(spark, TIED_ROWS, RANKING_SCHEMA).drop("posicao")
    )
    results = collect_as_lines(
        refined_checks(warehouse, Sales(make_tables(spark)), MARCH)
    )
    assert {
        "rows_a,SUCCESS,6.00",
        "filled_name,SUCCESS,83.33",
        "rank_start,ERROR,",
    } <= set(results)
