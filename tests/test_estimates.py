"""Tests that approximate results stay within their stated error bounds on sample and edge-case tables."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql
from tillhouse.analytics import queries
from tillhouse.analytics.estimates import find_heavy_hitter_products
from tillhouse.sql import statement


@pytest.fixture(params=["sample", "awkward"])
def folder(request, samples, awkward_folder):
    return samples("sf0.1") if request.param == "sample" else awkward_folder


def run_exact_query(folder, query):
    return [
        tuple(row.values()) for row in run_sql(folder, statement(query)).to_pylist()
    ]


def assert_is_quantile(estimate, values, quantile):
    sorted_values = sorted(values)
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert (
        lower_rank <= (quantile + 0.001) * len(values) + 1
        and upper_rank >= (quantile - 0.001) * len(values) - 1
    )


def assert_finds_heavy_hitters(heavy_hitters, exact_units):
    total = sum(exact_units.values())
    estimates = {row.id_produto: row.qtd_estimada for row in heavy_hitters}
    assert {row.qtd_total for row in heavy_hitters} == {total}
    assert estimates.keys() >= {
        product for product in exact_units if exact_units[product] >= 0.005 * total
    }
    for product, estimate in estimates.items():
        assert (
            0.0045 * total
            <= estimate
            <= exact_units[product]
            <= estimate + 0.0005 * total
        )


def test_approx_distinct_counts_and_cube_totals_are_within_tolerance(spark, folder):
    exact_counts = run_exact_query(
        folder,
        """
        SELECT mes_ano, sgl_uf_entrega,
               [count(DISTINCT id_pedido), count(DISTINCT cliente_id_hash), count(DISTINCT id_produto)]
        FROM lines WHERE flg_cancelado = 'N' AND sgl_uf_entrega IS NOT NULL GROUP BY CUBE (mes_ano, sgl_uf_entrega)
    """,
    )
    estimates = {
        row[:2]: list(row[2:])
        for row in queries.approx_regional_variety(spark, folder).collect()
    }
    assert estimates == {
        (month, state): pytest.approx(expected, rel=0.03)
        for month, state, expected in exact_counts
    }


def test_approx_best_sellers_finds_heavy_hitters(spark, folder):
    exact_units = run_exact_query(
        folder,
        """
        SELECT id_produto, sum(qtd_produto)::BIGINT FROM pedido_item
        WHERE flg_cancelado = 'N' AND qtd_produto > 0 GROUP BY 1
    """,
    )
    assert_finds_heavy_hitters(
        queries.approx_best_sellers(spark, folder).collect(), dict(exact_units)
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    product_id = (
        F.when(row_id % 200 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .when(row_id < 50_000, -3)
        .otherwise(row_id)
    )
    lines_df = spark.range(150_000, numPartitions=2).select(
        product_id.alias("id_produto"),
        F.lit(1).alias("qtd_produto"),
        F.lit("N").alias("flg_cancelado"),
    )
    heavy_hitters = find_heavy_hitter_products(lines_df).collect()
    assert {row.id_produto for row in heavy_hitters} == {-1, -3}
    assert_finds_heavy_hitters(
        heavy_hitters, dict(lines_df.groupBy("id_produto").count().collect())
    )


def test_approx_ticket_percentiles_are_within_tolerance(spark, folder):
    groups = run_exact_query(
        folder,
        """
        SELECT mes_ano, sgl_uf_entrega, list(vlr_total) FROM orders
        WHERE status = 'FINALIZADO' AND vlr_total IS NOT NULL GROUP BY ALL
    """,
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_ticket_percentiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for month, state, totals in groups:
        assert estimates[month, state].qtd_pedidos == len(totals)
        for percentile in (50, 90, 99):
            assert_is_quantile(
                estimates[month, state][f"p{percentile}"], totals, percentile / 100
            )


def test_approx_rfm_cut_points_are_within_tolerance(spark, folder):
    customers = run_sql(
        folder,
        statement("""
        SELECT DATE '2024-12-31' - max(data) AS recencia_dias, count(*) AS frequencia_compras,
               coalesce(sum(vlr_total), 0) AS valor_total
        FROM orders WHERE status = 'FINALIZADO' AND cliente_id_hash IS NOT NULL AND data <= DATE '2024-12-31'
        GROUP BY cliente_id_hash
    """),
    )
    cut_points = queries.approx_rfm_cut_points(spark, folder).collect()
    assert sorted(row[:2] for row in cut_points) == [
        (m, p) for m in sorted(customers.column_names) for p in (20, 40, 60, 80)
    ]
    for row in cut_points:
        assert row.qtd_clientes == customers.num_rows
        assert_is_quantile(
            row.corte, customers[row.medida].to_pylist(), row.percentil / 100
        )
