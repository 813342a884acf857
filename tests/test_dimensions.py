"""Tests for dimensions and facts across runs: stable surrogate keys, late-arriving updates and idempotent merges."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.small_shop import SHOP
from tests.support import (
    collect_as_lines,
    make_dataframe,
    to_sorted_lines,
    make_tables,
    records,
    write_tables,
)
from tillhouse.dimensions import star
from tillhouse.dimensions.calendar import build_calendar
from tillhouse.dimensions.categories import category_paths
from tillhouse.dimensions.customers import merge_customer_snapshots
from tillhouse.dimensions.fact import (
    SALES_FACT,
    allocate_order_amounts,
    sales_fact,
    store_fact,
)
from tillhouse.dimensions.histories import (
    MERGED_UPDATES,
    merge_product_updates,
    order_status_history,
    product_price_history,
)
from tillhouse.dimensions.queries import publish_star_schema
from tillhouse.model import STAR
from tillhouse.sales import Sales

UPDATE = "id id_produto nome alterado_em"


def test_calendar_has_one_row_per_day_with_date_parts(spark):
    assert collect_as_lines(
        build_calendar(spark, date(2024, 6, 30), date(2024, 7, 1))
    ) == [
        "2024-06-30,2024,6,30,2,1,Domingo, 30 Junho 2024",
        "2024-07-01,2024,7,1,3,2,Segunda-feira, 01 Julho 2024",
    ]
    assert build_calendar(spark, date(2024, 7, 1), date(2024, 6, 30)).isEmpty()


def test_late_update_splits_scd2_version_and_preserves_existing_surrogate_keys(
    spark, warehouse
):
    def merge(*updates):
        dimension_df = merge_product_updates(
            warehouse,
            make_dataframe(spark, "produto_alteracao", records(UPDATE, *updates)),
        )
        return collect_as_lines(
            dimension_df, "id", "nome", F.month("valid_from"), F.month("valid_to")
        )

    initial_versions = merge(
        (1, 7, "Bola", "2024-01-01"),
        (2, 7, "Bola", "2024-03-01"),
        (3, 8, "Meia", "2024-01-01"),
    )
    assert initial_versions == ["1,Bola,1,", "3,Meia,1,"]
    for _ in range(2):
        updated_versions = merge(
            (4, 7, "Bola Nova", "2024-02-01"), (5, 8, "Meia Corrigida", "2024-01-01")
        )
        assert updated_versions == [
            "1,Bola,1,2",
            "2,Bola,3,",
            "3,Meia Corrigida,1,",
            "4,Bola Nova,2,3",
        ]


def test_replaying_snapshots_matches_incrementally_merged_history(
    spark, warehouse, awkward_folder
):
    sales = Sales.in_folder(spark, awkward_folder)
    snapshot_dates = [date(2023, 6, 30), date(2024, 12, 31)]
    merge_customer_snapshots(warehouse, sales, snapshot_dates[:1])
    history_df = merge_customer_snapshots(warehouse, sales, snapshot_dates[1:])
    assert not history_df.where(~F.col("is_current")).isEmpty()
    assert collect_as_lines(
        merge_customer_snapshots(warehouse, sales, snapshot_dates)
    ) == collect_as_lines(history_df)


def test_discount_and_freight_remainders_are_allocated_to_last_order_line(spark):
    tables = make_tables(
        spark,
        pedido=records(
            "id data vlr_desconto vlr_frete",
            (1, "2024-01-01", "-1.00", "0.02"),
            (2, "2024-01-01", "5.00", None),
        ),
        pedido_item=records(
            "id id_pedido flg_cancelado qtd_produto vlr_unitario",
            (1, 1, "N", 1, "1.00"),
            (2, 1, "N", 2, "1.00"),
            (3, 1, "N", None, "1.00"),
            (4, 1, "S", 9, "9.00"),
            (5, 2, "N", -1, "1.00"),
            (6, 2, "N", 0, "1.00"),
        ),
    )
    assert collect_as_lines(
        allocate_order_amounts(Sales(tables)), "id", "vlr_desconto", "vlr_frete"
    ) == ["1,-0.33,0.00", "2,-0.66,0.01", "3,-0.01,0.01", "5,0.00,", "6,5.00,"]


def test_reading_one_fact_month_scans_only_its_partition(spark, warehouse):
    tables = make_tables(spark, **SHOP)
    march_df = store_fact(
        warehouse, sales_fact(Sales(tables), tables["produto_alteracao"])
    ).read(["2024-03-01"])
    assert collect_as_lines(march_df, "id") == ["505", "506"]
    assert all("2024-03-01" in path for path in march_df.inputFiles())


def test_surrogate_keys_are_stable_and_facts_join_point_in_time_versions(
    spark, warehouse, tmp_path_factory
):
    def publish(tables, run_time):
        publish_star_schema(
            spark,
            write_tables(tmp_path_factory.mktemp("day"), **tables),
            warehouse.root,
            run_time,
        )
        return {
            (dimension.table, version)
            for dimension in star.DIMENSIONS
            for version in collect_as_lines(
                read_star_table(dimension.table),
                "id",
                dimension.natural_key,
                "valid_from",
            )
        }

    def read_star_table(table):
        return warehouse.table(STAR, table).read()

    first_day = SHOP | {"canal": records("id_canal nome", (1, "Site"))}
    order = {
        "id": 105,
        "data": "2024-04-03",
        "id_canal": 1,
        "id_campanha": 9,
        "id_geografia_entrega": 1,
        "cliente_id_hash": "new",
        "status": "FINALIZADO",
    }
    second_day = first_day | {
        "canal": records("id_canal nome", (1, "App")),
        "geografia": records(
            "id_geografia uf regiao", (1, "SP", "Capital"), (2, "RJ", "Sudeste")
        ),
        "produto_alteracao": records(UPDATE, (1, 10, "Tênis Novo", "2024-01-24 23:00")),
        "pedido": [*SHOP["pedido"], order, order],
        "pedido_item": SHOP["pedido_item"]
        + records("id id_pedido id_produto flg_cancelado", (507, 105, 99, "N")),
    }
    before = publish(first_day, datetime(2024, 4, 1))
    after = publish(second_day, datetime(2024, 4, 2))
    assert before < after and publish(second_day, datetime(2024, 4, 2)) == after

    fact_df = read_star_table(SALES_FACT)
    attrs = {
        "dim_tempo": "data",
        "dim_canal": "nome",
        "dim_campanha": "id_campanha_trusted",
        "dim_geografia": "regiao",
        "dim_cliente": "cliente_id_hash",
        "dim_produto": "nome",
    }
    for dimension in star.DIMENSIONS:
        dimension_df = read_star_table(dimension.table).select(
            "id", attrs[dimension.table]
        )
        fact_df = fact_df.join(
            dimension_df.toDF(dimension.fact_key, dimension.table), dimension.fact_key
        )
    assert collect_as_lines(fact_df, "id", *attrs) == to_sorted_lines("""
        500,2024-01-15,,,Sudeste,,Tênis A
        501,2024-01-15,,,Sudeste,,Camiseta A
        502,2024-01-20,,,Sudeste,,Tênis B
        503,2024-01-25,,,Sudeste,,Tênis Novo
        505,2024-03-05,,,,,Tênis B
        506,2024-03-05,,,,,Tênis B
        507,2024-04-03,App,9,Capital,new,
    """)
    assert collect_as_lines(
        star.summarize_star_schema(warehouse), "qtd_fatos_ligados"
    ) == ["", *["7"] * 6]


def test_inferred_members_are_backfilled_under_same_surrogate_key(
    spark, warehouse, tmp_path_factory
):
    def publish(day, **overrides):
        tables = SHOP | {
            "pedido": records("id data id_canal", (100, "2024-01-15", 3)),
            "pedido_item": records(
                "id id_pedido id_produto flg_cancelado", (1, 100, 99, "N")
            ),
        }
        folder = write_tables(tmp_path_factory.mktemp("day"), **tables | overrides)
        publish_star_schema(spark, folder, warehouse.root, datetime(2024, 4, day))
        product_df = (
            warehouse.table(STAR, "dim_produto").read().where("id_produto_trusted = 99")
        )
        channel_df = (
            warehouse.table(STAR, "dim_canal").read().where("id_canal_trusted = 3")
        )
        return collect_as_lines(
            product_df, "id", "nome", "is_current"
        ) + collect_as_lines(channel_df, "id", "nome", "is_current")

    assert publish(1) == ["4,,True", "1,,True"]
    late_dimensions = {
        "produto": records("id nome", (99, "Tardio")),
        "canal": records("id_canal nome", (3, "App")),
    }
    assert publish(2, **late_dimensions) == ["4,Tardio,True", "1,App,True"]


def test_repeated_merge_deduplicates_product_updates(spark, warehouse):
    updates_df = make_dataframe(
        spark, "produto_alteracao", records(UPDATE, (1, 10, "A", "2024-01-01")) * 2
    )
    for _ in range(2):
        merge_product_updates(warehouse, updates_df)
    assert warehouse.refined(MERGED_UPDATES).read().count() == 1


def test_category_paths_start_at_root_and_are_null_for_orphans_and_cycles(spark):
    categories = records(
        "id_categoria nome id_categoria_pai nivel",
        (1, "A", None, 1),
        (2, "B", 1, 2),
        (3, "C", 2, 2),
        (4, "D", 3, 3),
        (5, "E", 9, 2),
        (6, "F", 7, 2),
        (7, "G", 6, 2),
    )
    assert collect_as_lines(
        category_paths(make_dataframe(spark, "categoria", categories))
    ) == [
        "1,1,1,A,True",
        "2,1,2,A > B,True",
        "3,1,3,A > B > C,False",
        "4,1,4,A > B > C > D,False",
        "5,,,,False",
        "6,,,,False",
        "7,,,,False",
    ]


def test_status_changes_are_ordered_by_event_time_then_id(spark):
    updates = records(
        "id id_pedido status alterado_em",
        (4, 1, "CRIADO", "2024-01-01"),
        (1, 1, "PAGO", "2024-01-02"),
        (1, 1, "PAGO", "2024-01-02"),
        (2, 1, "PAGO", "2024-01-03"),
        (3, 1, None, "2024-01-03"),
        (5, 2, None, "2024-01-01"),
    )
    history_df = order_status_history(
        make_dataframe(spark, "pedido_alteracao", updates)
    )
    assert collect_as_lines(history_df, "id", "status_anterior", "status_novo") == [
        "1,CRIADO,PAGO",
        "3,PAGO,",
        "4,,CRIADO",
    ]


def test_price_history_uses_last_non_null_price_per_day(spark):
    updates = records(
        "id id_produto preco_sugerido alterado_em",
        (1, 1, "5.00", "2024-01-01 08:00"),
        (2, 1, "6.00", "2024-01-01 18:00"),
        (3, 1, None, "2024-01-02"),
        (4, 1, "6.00", "2024-01-03"),
        (5, 1, "7.00", "2024-01-04"),
    )
    assert collect_as_lines(
        product_price_history(make_dataframe(spark, "produto_alteracao", updates))
    ) == ["1,2024-01-01,,6.00,2024-01-04", "1,2024-01-04,6.00,7.00,"]
