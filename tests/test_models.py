"""Test that the ML models beat simple baselines on holdout data without data leakage."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_as_lines,
    make_dataframe,
    make_tables,
    records,
    run_sql,
)
from tillhouse.analytics import queries
from tillhouse.analytics.forecasts import category_demand_forecast
from tillhouse.analytics.risk import cancellation_risk
from tillhouse.analytics.segments import customer_clusters
from tillhouse.defaults import HOLDOUT_START, SNAPSHOT
from tillhouse.sales import Sales
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sql import statement


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def relative_absolute_error(forecast_df):
    rows = forecast_df.collect()
    return sum(abs(r.qtd_prevista - r.qtd_real) for r in rows) / sum(
        abs(r.qtd_base - r.qtd_real) for r in rows
    )


def squared_distances(points, labels):
    """Return the squared Euclidean distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_have_lower_inertia_than_value_quintiles(spark, samples, scale):
    customers = (
        queries.customer_clusters(spark, samples(scale))
        .orderBy("valor_total", "cliente_id_hash")
        .toPandas()
    )
    monetary = customers.valor_total.astype(float).clip(lower=0)
    points = np.column_stack(
        [
            customers.recencia_dias,
            np.log(customers.frequencia_compras),
            np.log1p(monetary),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    indices = np.arange(len(points))
    clusters = customers.segmento.to_numpy()
    quintiles = indices * 5 // len(points)
    distances = squared_distances(points, clusters)
    assert set(clusters) == {0, 1, 2, 3, 4}
    assert (distances.argmin(axis=1) == clusters).mean() > 0.98
    assert (
        distances[indices, clusters].sum()
        < 0.9 * squared_distances(points, quintiles)[indices, quintiles].sum()
    )


@pytest.mark.parametrize(
    "totals, expected",
    [
        (["5.00"], ["0"]),
        ([None, "0.00", "-9.00"], ["0", "0", "0"]),
        ([None, "-9.00", "500.00", "500.00"], ["0", "0", "1", "1"]),
    ],
)
def test_customers_with_identical_features_share_cluster_on_small_inputs(
    spark, totals, expected
):
    orders = [
        (i, "2024-05-01", "FINALIZADO", str(i), total) for i, total in enumerate(totals)
    ]
    tables = make_tables(
        spark,
        pedido=records("id data status cliente_id_hash vlr_total", *orders, orders[0]),
    )
    assert (
        collect_as_lines(customer_clusters(Sales(tables), SNAPSHOT), "segmento")
        == expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_three_month_mean_baseline(spark, samples, scale):
    assert (
        relative_absolute_error(queries.category_demand_forecast(spark, samples(scale)))
        < 0.8
    )


@pytest.mark.parametrize("day", ["2023-11-20", "2024-01-10"])
def test_forecast_is_robust_to_bulk_order_outlier(spark, samples, day):
    tables = {
        name: ParquetFolder(spark, samples("sf0.01"))[name]
        for name in ("pedido", "pedido_item", "produto")
    }
    bulk_df = (
        tables["pedido_item"]
        .where("id % 2 = 0")
        .withColumns({"id": -F.col("id"), "id_pedido": F.lit(-1)})
    )
    tables["pedido_item"] = tables["pedido_item"].union(bulk_df)
    tables["pedido"] = tables["pedido"].union(
        make_dataframe(
            spark, "pedido", [{"id": -1, "data": day, "status": "FINALIZADO"}]
        )
    )
    assert (
        relative_absolute_error(category_demand_forecast(Sales(tables), HOLDOUT_START))
        < 0.8
    )


def test_forecast_learns_seasonality_and_trend(spark):
    months = [date(year, month, 9) for year in (2023, 2024) for month in range(1, 13)]
    units = [(300 if day.month == 11 else 100) * (day.year - 2022) for day in months]
    tables = make_tables(
        spark,
        produto=[{"id": 1}],
        pedido=records(
            "id data status",
            *((order_id, day, "FINALIZADO") for order_id, day in enumerate(months)),
        ),
        pedido_item=records(
            "id id_pedido id_produto flg_cancelado qtd_produto",
            *((i, i, 1, "N", qty) for i, qty in enumerate(units)),
        )
        * 2,
    )
    rows = (
        category_demand_forecast(Sales(tables), HOLDOUT_START)
        .orderBy("mes_ano")
        .collect()
    )
    assert [(row.id_categoria, row.qtd_real, row.qtd_base) for row in rows] == [
        (None, qty, 200) for qty in (200, 600, 200)
    ]
    assert [row.qtd_prevista for row in rows] == pytest.approx([200, 600, 200])


def test_forecast_is_valid_on_edge_case_data_and_ignores_holdout(spark, awkward_folder):
    sales = Sales.in_folder(spark, awkward_folder)
    full_forecast, train_only_forecast = (
        {
            row[:2]: row.qtd_prevista
            for row in category_demand_forecast(input_sales, HOLDOUT_START).collect()
        }
        for input_sales in (sales, sales.of_orders(F.col("data") < HOLDOUT_START))
    )
    assert full_forecast and full_forecast == train_only_forecast
    assert all(math.isfinite(units) and units >= 0 for units in full_forecast.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_performs_as_well_as_channel_rate_baseline(spark, samples, scale):
    baseline = run_sql(
        samples(scale),
        statement("""
        SELECT id, data,
               avg((status = 'CANCELADO')::INT) FILTER (data < '2024-10-01') OVER (PARTITION BY id_canal) AS rate
        FROM orders WHERE status IN ('CANCELADO', 'FINALIZADO') QUALIFY data >= '2024-10-01'
    """),
    ).to_pandas()
    scored = (
        queries.cancellation_risk(spark, samples(scale))
        .toPandas()
        .merge(baseline, how="outer", validate="1:1")
    )
    assert not scored.isna().any(axis=None)
    baseline_auc = area_under_curve(scored.rate, scored.cancelado)
    assert (
        area_under_curve(scored.probabilidade, scored.cancelado) > baseline_auc - 0.01
    )
    assert scored.probabilidade.mean() == pytest.approx(scored.rate.mean(), abs=0.03)


def test_risk_model_detects_high_risk_state_without_label_leakage(spark):
    rng, orders = random.Random(1), []
    for order_id in range(3000):
        state = rng.choice(["SP", "AM", None])
        is_holdout = order_id % 4 == 0
        orders.append(
            {
                "id": order_id,
                "data": HOLDOUT_START if is_holdout else date(2024, 9, 30),
                "status": (
                    "CANCELADO"
                    if rng.random() < (0.6 if state == "AM" else 0.05)
                    else "FINALIZADO"
                ),
                "sgl_uf_entrega": state,
                "id_canal": rng.choice([None, 1, 2 + is_holdout]),
                "vlr_frete": rng.choice([None, "-1.00", "10.00", "9999999999.99"]),
            }
        )
    relabeled = [
        order | {"status": "CANCELADO"} if order["data"] == HOLDOUT_START else order
        for order in orders
    ]
    scored, scored_relabeled = (
        cancellation_risk(Sales(make_tables(spark, pedido=rows)), HOLDOUT_START)
        .orderBy("id")
        .toPandas()
        for rows in (orders, relabeled * 2)
    )
    assert len(scored) == 750 and scored.probabilidade.between(0, 1).all()
    assert area_under_curve(scored.probabilidade, scored.cancelado) > 0.8
    assert list(scored_relabeled.probabilidade) == pytest.approx(
        list(scored.probabilidade), abs=1e-6
    )


@pytest.mark.parametrize(
    "earlier, probability",
    [([], "0.0"), (["FINALIZADO"], "0.0"), (["CANCELADO", "x"], "1.0")],
)
def test_risk_falls_back_to_base_rate_without_both_classes(spark, earlier, probability):
    orders = [
        (order_id, "2024-01-01", status) for order_id, status in enumerate(earlier)
    ]
    orders.append((9, "2042-01-01", "CANCELADO"))
    sales = Sales(make_tables(spark, pedido=records("id data status", *orders)))
    assert collect_as_lines(cancellation_risk(sales, HOLDOUT_START)) == [
        f"9,True,{probability}"
    ]
