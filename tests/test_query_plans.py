"""Test physical query plans under large-scale settings: scans, shuffles and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    collect_as_lines,
    make_dataframe,
    records,
    settings,
)
from tillhouse.analytics import queries as analytics
from tillhouse.marts import queries as marts
from tillhouse.operators.sizing import HOT_KEY_ROWS_CONF
from tillhouse.operators.versions import join_as_of
from tillhouse.quality import queries as quality
from tillhouse.sales import Sales


@pytest.fixture
def plan_of(spark, samples, capsys):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }

    def explain_query(query):
        with settings(spark, no_broadcast_conf):
            query(spark, samples("sf0.001")).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        marts.best_sellers_by_state,
        marts.brand_performance,
        marts.sales_kpis,
        marts.cancellation_analysis,
        marts.category_variation,
        marts.regional_sales,
        marts.regional_share,
        marts.national_best_sellers,
        quality.order_total_mismatches,
        quality.sales_anomalies,
        analytics.brand_penetration,
        analytics.target_attainment,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    plan_of, query
):
    assert not re.findall(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan_of(query)
    )


def test_order_lines_are_column_pruned_and_shuffled_only_by_order(plan_of):
    plan = plan_of(marts.brand_performance)
    assert plan.count("pedido_item.parquet") == 1
    assert "ReadSchema: struct<id:bigint,id_pedido:bigint,id_produto:bigint>" in plan
    assert not re.findall(r"hashpartitioning\(.*id_item", plan)


def test_orders_are_shuffled_once_and_all_marts_share_one_join(plan_of):
    plan = plan_of(
        lambda spark, data_dir: Sales.in_folder(spark, data_dir).lines_or_order(
            "vlr_total"
        )
    )
    assert [
        plan.count(token)
        for token in ("Join", "Exchange", "pedido.parquet", "pedido_item.parquet")
    ] == [1, 2, 1, 1]
    assert not re.findall(
        r"hashpartitioning\(id_pedido\S* \D", plan_of(marts.brand_performance)
    )


def test_brands_on_target_pushes_month_filter_down_to_scans(plan_of):
    plan = plan_of(marts.brands_on_target)
    assert (
        re.search(r"pedido\.parquet.*In\(data, \[", plan)
        and "GreaterThanOrEqual(id_pedido," in plan
    )


def test_target_attainment_aggregates_before_explode(plan_of):
    assert re.search(
        r"Generate explode\(array\(CASE.*\n.*HashAggregate",
        plan_of(analytics.target_attainment),
    )


def test_state_month_top_pushes_down_filters_and_limits_before_shuffle(plan_of):
    plan = plan_of(marts.state_month_top)
    for predicate in (
        "GreaterThanOrEqual(data,2024-01-01)",
        "LessThan(data,2024-02-01)",
        "EqualTo(sgl_uf_entrega,SP)",
    ):
        assert predicate in plan
    assert "GreaterThanOrEqual(id_pedido," in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_join_distributes_hot_order_lines_across_partitions(spark):
    id_col = F.col("id")
    lines_df = spark.range(9000).withColumns(
        {
            "id_pedido": F.when(id_col % 3 == 0, -1)
            .when(id_col % 3 == 1, -2)
            .otherwise(id_col % 1000),
            "id_produto": F.lit(1),
            "flg_cancelado": F.when(id_col % 3 == 1, "S").otherwise("N"),
        }
    )
    orders_df = make_dataframe(
        spark,
        "pedido",
        records("id data", *((order_id, "2024-01-01") for order_id in range(-2, 1000))),
    )
    no_aqe_conf = {
        HOT_KEY_ROWS_CONF: "100",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, LARGE_SCALE_CONF | no_aqe_conf):
        joined_df = Sales(
            {"pedido": orders_df, "pedido_item": lines_df.union(lines_df)}
        ).live_lines_or_order()
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert collect_as_lines(joined_df.where("id_item IS NULL"), "id_pedido") == [
            "-2"
        ]
    assert sum(partition_sizes) == 6001 and max(partition_sizes) < 600


@pytest.mark.parametrize("lookup", ["catalogue", "versions"])
def test_lookup_join_distributes_hot_key_rows_across_partitions(spark, lookup):
    id_col = F.col("id")
    lines_df = spark.range(9000).withColumn(
        "id_produto", F.when(id_col % 3 == 0, 0).otherwise(id_col % 1000)
    )
    sales = Sales(
        {
            "pedido_item": lines_df,
            "produto": spark.range(1000).withColumn("id_marca", id_col),
        }
    )
    no_aqe_conf = {
        HOT_KEY_ROWS_CONF: "100",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, LARGE_SCALE_CONF | no_aqe_conf):
        if lookup == "catalogue":
            joined_df = sales.with_products(
                lines_df.withColumn("id_item", id_col), "id_marca"
            )
        else:
            validity_cols = {
                "valid_from": F.lit("1900-01-01").cast("timestamp_ntz"),
                "valid_to": F.lit(None).cast("date"),
            }
            fact_df = lines_df.withColumn("data", F.current_date())
            versions_df = sales.products("id_marca").withColumns(validity_cols)
            joined_df = join_as_of(
                fact_df, versions_df, "id_produto", "data", heavy=sales.hot_products
            )
        rows = joined_df.select(
            F.spark_partition_id().alias("task"), "id_produto", "id_marca"
        ).collect()
    assert len(rows) == 9000 and all(row.id_produto == row.id_marca for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 1200
