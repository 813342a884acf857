"""Tests for the data marts, their options and publishing, checked against hand-calculated results."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.small_shop import SHOP
from tests.support import (
    collect_as_lines,
    to_sorted_lines,
    make_tables,
    records,
    write_tables,
)
from tillhouse.marts import monthly, publish, queries, regions, reports
from tillhouse.marts.monthly import RevenueBasis
from tillhouse.sales import Sales
from tillhouse.sources.literal import create_literal_df


@pytest.fixture(scope="module")
def sales(spark):
    return Sales(make_tables(spark, **SHOP))


def inject_task_failure(df):
    return df.where(F.assert_true(F.spark_partition_id() < 0).isNull())


def test_best_sellers_share_tied_ranks_and_count_cancelled_lines(sales):
    assert collect_as_lines(monthly.best_sellers_by_state(sales)) == to_sorted_lines("""
        2024-01-01,SP,10,Tênis A,2,1
        2024-01-01,SP,11,Camiseta A,2,1
        2024-01-01,SP,12,Tênis B,1,3
        2024-01-01,RJ,12,Tênis B,3,1
        2024-01-01,RJ,10,Tênis A,1,2
        2024-03-01,,12,Tênis B,4,1
    """)


def test_best_sellers_can_exclude_cancelled_lines(sales):
    best_sellers_df = monthly.best_sellers_by_state(
        sales, places=1, include_cancelled=False
    )
    assert collect_as_lines(best_sellers_df, "sgl_uf_entrega", "id_produto") == [
        ",12",
        "RJ,10",
        "SP,10",
        "SP,11",
    ]


@pytest.mark.parametrize(
    "revenue, alfa, beta_january, beta_march",
    [
        (RevenueBasis.PER_LINE_TOTAL, "949.75,1000.00,94.98", "349.95", "1400.00"),
        (RevenueBasis.PER_ORDER_TOTAL, "549.85,1000.00,54.99", "349.95", "700.00"),
        (RevenueBasis.LINE_VALUE, "549.85,1000.00,54.99", "800.00", "700.00"),
    ],
)
def test_brand_performance(sales, revenue, alfa, beta_january, beta_march):
    assert collect_as_lines(monthly.brand_performance(sales, revenue)) == [
        f"2024,1,1,Alfa,{alfa}",
        f"2024,1,2,Beta,{beta_january},0.00,",
        f"2024,3,2,Beta,{beta_march},0.00,",
    ]


@pytest.mark.parametrize(
    "revenue, january, march",
    [
        (RevenueBasis.PER_LINE_TOTAL, "1149.75,287.44", "1480.00,493.33"),
        (RevenueBasis.PER_ORDER_TOTAL, "749.85,249.95", "780.00,390.00"),
        (RevenueBasis.LINE_VALUE, "749.85,249.95", "700.00,350.00"),
    ],
)
def test_sales_kpis(sales, revenue, january, march):
    assert collect_as_lines(monthly.sales_kpis(sales, revenue)) == [
        f"2024-01-01,3,{january},1,33.33,3,6",
        f"2024-03-01,2,{march},0,0.00,1,4",
    ]


@pytest.mark.parametrize(
    "revenue, in_rio, without_state",
    [
        (RevenueBasis.PER_LINE_TOTAL, "149.95,1,149.95", "1400.00,2,700.00"),
        (RevenueBasis.PER_ORDER_TOTAL, "149.95,1,149.95", "700.00,2,700.00"),
        (RevenueBasis.LINE_VALUE, "600.00,1,600.00", "700.00,2,700.00"),
    ],
)
def test_counts_line_level_and_order_level_cancellations(
    sales, revenue, in_rio, without_state
):
    status = F.when(F.col("id") == 103, "CANCELADO").otherwise(F.col("status"))
    updated_sales = sales.with_orders(
        sales.tables["pedido"].withColumn("status", status)
    )
    assert collect_as_lines(monthly.cancellation_analysis(updated_sales, revenue)) == [
        f"2024-01-01,RJ,Beta,1,{in_rio}",
        "2024-01-01,SP,Beta,1,200.00,1,200.00",
        f"2024-03-01,,Beta,1,{without_state}",
    ]


@pytest.mark.parametrize("consecutive, change", [(False, "0.00,7.72"), (True, ",")])
def test_category_variation_across_a_month_without_sales(sales, consecutive, change):
    assert collect_as_lines(monthly.category_variation(sales, consecutive)) == [
        "2024-01-01,Sem Categoria,2,100.00,,",
        "2024-01-01,Tênis,4,649.85,,",
        f"2024-03-01,Tênis,4,700.00,{change}",
    ]


def test_regional_sales_include_orders_without_lines(sales):
    assert collect_as_lines(monthly.regional_sales(sales)) == to_sorted_lines("""
        2024-03-01,SP,1,80.00,80.00,,0,0
        2024-01-01,SP,2,999.80,333.27,5,3,2
        2024-01-01,RJ,1,149.95,149.95,1,1,1
    """)


def test_top_products_by_region_use_quantity_weighted_average_price(sales):
    assert collect_as_lines(regions.top_products_by_region(sales)) == to_sorted_lines(
        """
        2024,3,2024-03-01,Outros,1,Tênis B,Beta,4,1,700.00,175.00,1
        2024,1,2024-01-01,Sudeste,1,Tênis A,Alfa,2,1,299.90,149.95,1
        2024,1,2024-01-01,Sudeste,1,Camiseta A,Alfa,2,1,100.00,50.00,1
        2024,1,2024-01-01,Sudeste,3,Tênis A,Alfa,1,1,149.95,149.95,3
    """
    )


def test_reports_read_stored_ranking(warehouse, sales):
    ranking_df = publish.refresh_region_ranking(warehouse, sales)
    assert collect_as_lines(reports.region_month_top(ranking_df, None, "Outros")) == [
        "2024-03-01,2024,3,Outros,1,Tênis B,Beta,4,1,700.00,150.00"
    ]
    assert collect_as_lines(reports.product_trajectory(ranking_df, "nis A")) == [
        "2024-01-01,Sudeste,1,2,40.00",
        "2024-01-01,Sudeste,3,1,20.00",
    ]
    assert collect_as_lines(reports.top_with_state(ranking_df, places=2), "uf") == [
        "",
        "SP",
        "SP",
    ]
    assert collect_as_lines(reports.compare_regions(ranking_df, date(2024, 3, 20))) == [
        "Outros,1,Tênis B,4"
    ]


def test_stored_ranking_changes_only_on_successful_refresh(warehouse, sales):
    march_sales = sales.in_months(date(2024, 3, 1))
    assert publish.stored_region_ranking(warehouse, march_sales).count() == 1
    with pytest.raises(PySparkException):
        publish.refresh_region_ranking(
            warehouse, sales.with_orders(inject_task_failure(sales.tables["pedido"]))
        )
    assert publish.stored_region_ranking(warehouse, sales).count() == 1
    assert publish.refresh_region_ranking(warehouse, sales).count() == 4


def test_failed_mart_keeps_previous_version_and_does_not_block_other_marts(
    warehouse, sales
):
    publish.publish_marts(warehouse, sales.in_months(date(2024, 3, 1)), [publish.KPIS])
    failing_mart = publish.KPIS._replace(
        build=lambda sales: inject_task_failure(monthly.sales_kpis(sales))
    )
    results = publish.publish_marts(
        warehouse, sales, [failing_mart, publish.BEST_SELLERS]
    )
    assert results == [
        ("kpis_vendas", "ERROR", None, None),
        ("mais_vendidos_mensal_estado", "SUCCESS", 6, 13),
    ]
    assert collect_as_lines(warehouse.refined("kpis_vendas").read(), "mes_ano") == [
        "2024-03-01"
    ]


def test_incremental_refresh_drops_emptied_partition_and_preserves_others(
    spark, warehouse, tmp_path
):
    orders = records(
        "id data status",
        (101, "2024-01-20", "CANCELADO"),
        (103, "2024-03-05", "CANCELADO"),
    )
    updates = records(
        "id id_pedido status alterado_em recebido_em",
        (1, 103, "FINALIZADO", "2024-03-06", "2025-01-01"),
        (2, 101, "FINALIZADO", "2024-01-21", "2024-12-31"),
    )
    table = warehouse.refined(publish.CANCELLATIONS.table)
    queries.refresh_changed_months(
        spark,
        write_tables(tmp_path / "old", **SHOP | {"pedido": orders}),
        warehouse.root,
    )
    partitions_before = table.parts
    assert sorted(partitions_before) == ["2024-01-01", "2024-03-01"]

    folder = write_tables(
        tmp_path / "new", **SHOP | {"pedido": orders, "pedido_alteracao": updates}
    )
    for _ in range(2):
        refreshed_df = queries.refresh_changed_months(spark, folder, warehouse.root)
        assert collect_as_lines(refreshed_df, "mes_ano", "reprocessado") == [
            "2024-01-01,False"
        ]
        assert table.parts == {"2024-01-01": partitions_before["2024-01-01"]}


def test_incremental_refresh_preserves_previously_applied_updates(
    spark, warehouse, tmp_path
):
    updates = records(
        "id id_pedido status sgl_uf_entrega alterado_em recebido_em",
        (1, 100, "CANCELADO", "BA", "2025-01-02", "2025-01-02"),
        (2, 101, "FINALIZADO", "SP", "2025-01-09", "2025-01-09"),
    )
    old_folder, new_folder = (
        write_tables(tmp_path / str(n), **SHOP, pedido_alteracao=updates[:n])
        for n in (1, 2)
    )
    publish.publish_marts(
        warehouse, Sales.in_folder(spark, old_folder), [publish.CANCELLATIONS]
    )
    queries.refresh_changed_months(spark, old_folder, warehouse.root)
    refreshed_df = queries.refresh_changed_months(
        spark, new_folder, warehouse.root, since=datetime(2025, 1, 8)
    )
    assert collect_as_lines(refreshed_df) == collect_as_lines(
        queries.refresh_changed_months(spark, new_folder)
    )
    published_df = warehouse.refined(publish.CANCELLATIONS.table).read()
    assert collect_as_lines(published_df, "sgl_uf_entrega", "marca") == [
        "BA,Alfa",
        "RJ,Beta",
    ]


def test_monthly_ranking_scans_one_partition_and_reports_need_only_the_ranking(
    warehouse, sales
):
    publish.refresh_region_ranking(warehouse, sales)
    march_df = publish.read_monthly_ranking(warehouse, date(2024, 3, 20))
    assert march_df.count() == 1 and all(
        "2024-03-01" in path for path in march_df.inputFiles()
    )
    assert publish.publish_ranking_reports(
        warehouse, date(2024, 3, 1), "Outros", "nis A"
    ) == [
        ("top_with_state", 4, 9),
        ("region_month_top", 1, 700),
        ("product_trajectory", 2, 60),
        ("compare_regions", 1, 4),
        ("national_best_sellers", 0, 0),
        ("ranking_profile", 1, 4),
        ("ranking_depth", 2, 4),
    ]


def test_national_best_seller_is_top_ranked_in_exactly_n_regions(spark):
    rows = [
        ("Bola", "Sul", 1),
        ("Bola", "Norte", 2),
        ("Meia", "Sul", 1),
        ("Meia", "Sul", 2),
        ("Meia", "Norte", 3),
    ]
    rows += [("Rede", region, 1) for region in ("Sul", "Norte", "Outros")]
    ranking_df = create_literal_df(
        spark, rows, "nome_produto string, regiao string, ranking int"
    )
    national_df = reports.national_best_sellers(
        ranking_df.withColumn(regions.MONTH, F.lit(date(2024, 1, 1))), 2, 2
    )
    assert collect_as_lines(national_df) == ["2024-01-01,Bola,Best Seller Nacional"]


def test_top_products_by_state_and_by_year(sales):
    ranking_df = monthly.best_sellers_by_state(sales)
    state_top_df = reports.state_month_top(ranking_df, date(2024, 1, 9), "SP", places=1)
    assert collect_as_lines(state_top_df, "nome_produto", "total_qtd") == [
        "Camiseta A,2",
        "Tênis A,2",
    ]
    assert list(
        map(tuple, reports.yearly_top_products(ranking_df, 2024, 2).collect())
    ) == [("Tênis B", 8, 2), ("Tênis A", 3, 2)]


def test_kpi_trend_is_sorted_by_month(sales):
    trend = reports.kpi_trend(monthly.sales_kpis(sales)).collect()
    assert [",".join(map(str, row)) for row in trend] == [
        "2024-01-01,1149.75,287.44,33.33",
        "2024-03-01,1480.00,493.33,0.00",
    ]


def test_brand_meets_target_at_100_percent_and_is_excluded_without_target(
    spark, tmp_path
):
    targets = records(
        "ano mes id_marca valor", (2024, 1, 1, "949.75"), (2024, 1, 2, "350.00")
    )
    folder = write_tables(tmp_path, **SHOP | {"meta": targets})
    assert collect_as_lines(queries.brands_on_target(spark, folder)) == [
        "Alfa,949.75,949.75,100.00"
    ]
    assert collect_as_lines(queries.brands_below_target(spark, folder)) == [
        "Beta,2024,1,349.95,350.00,99.99"
    ]
