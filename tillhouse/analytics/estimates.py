"""Approximate aggregations using mergeable sketches, for when exact counts and ranks are too expensive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.dimensions.customers import (
    NUM_SCORE_BANDS,
    RFM_MEASURES,
    customer_measures,
)
from tillhouse.functions.arithmetic import cast_amount
from tillhouse.model import MONEY
from tillhouse.sales import Sales, is_completed, is_active_line, order_month

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# The rank error of an approximate quantile is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000


def estimate_regional_distinct_counts(sales: Sales) -> DataFrame:
    """Estimate distinct orders, customers and products in active lines by month and state, with all cube totals.

    A null month or state marks a total row. HyperLogLog sketches are built per month and state,
    then merged to produce the totals.
    """
    source_columns = {
        "qtd_pedidos": "id_pedido",
        "qtd_clientes": "cliente_id_hash",
        "qtd_produtos": "id_produto",
    }
    lines = sales.live_lines("sgl_uf_entrega", "cliente_id_hash").where(
        F.col("sgl_uf_entrega").isNotNull()
    )
    # Hash first because the sketch ignores empty strings, which must count as a distinct value.
    sketches = lines.groupBy(order_month(), "sgl_uf_entrega").agg(
        *(
            F.hll_sketch_agg(
                F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_PRECISION
            ).alias(name)
            for name, column in source_columns.items()
        )
    )
    return sketches.cube("mes_ano", "sgl_uf_entrega").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in source_columns
        )
    )


def find_heavy_hitter_products(lines: DataFrame, share: float = 0.005) -> DataFrame:
    """Return products with at least ``share`` of all units in active lines. Rows are not deduplicated.

    Units are partially aggregated by product before the shuffle, and no ranking is needed. This is
    cheaper than adding every line to a sketch, so the results are exact.
    """
    active_lines = lines.where(is_active_line() & (F.col("qtd_produto") > 0))
    units = active_lines.groupBy("id_produto").agg(
        F.sum("qtd_produto").alias("qtd_estimada")
    )
    with_total = units.withColumn(
        "qtd_total", units.agg(F.sum("qtd_estimada")).scalar()
    )
    return with_total.where(F.col("qtd_estimada") / F.col("qtd_total") >= share)


def estimate_order_value_percentiles(sales: Sales) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed order totals per month and state."""
    orders = sales.orders(
        "sgl_uf_entrega",
        "vlr_total",
        where=is_completed() & F.col("vlr_total").isNotNull(),
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    summaries = orders.groupBy(order_month(), "sgl_uf_entrega").agg(
        F.count("*").alias("qtd_pedidos"),
        _approx_quantiles(F.col("vlr_total"), list(percentiles.values())).alias(
            "quantis"
        ),
    )
    return summaries.withColumns(
        {name: F.col("quantis")[i].cast(MONEY) for i, name in enumerate(percentiles)}
    ).drop("quantis")


def estimate_rfm_cut_points(sales: Sales, snapshot: date) -> DataFrame:
    """Estimate the quintile boundaries of customer recency, frequency and monetary value in one pass."""
    values = customer_measures(sales, [snapshot]).unpivot(
        [], [cast_amount(m).alias(m) for m in RFM_MEASURES], "medida", "valor"
    )
    summaries = values.groupBy("medida").agg(
        _approx_quantiles(
            F.col("valor"),
            [band / NUM_SCORE_BANDS for band in range(1, NUM_SCORE_BANDS)],
        ).alias("cortes"),
        F.count("*").alias("qtd_clientes"),
    )
    cut_points = summaries.select(
        "medida", F.posexplode("cortes").alias("indice", "corte"), "qtd_clientes"
    )
    return cut_points.select(
        "medida",
        ((F.col("indice") + 1) * (100 // NUM_SCORE_BANDS)).alias("percentil"),
        "corte",
        "qtd_clientes",
    )


def _approx_quantiles(value: Column, probabilities: list[float]) -> Column:
    """Return approximate quantiles that occur in the column. Uses integer cents because the sketch stores doubles."""
    cents = F.percentile_approx(
        (value * 100).cast("bigint"), probabilities, _QUANTILE_ACCURACY
    )
    return F.transform(
        cents, lambda quantile: cast_amount(quantile.cast("decimal(20,0)") / 100)
    )
