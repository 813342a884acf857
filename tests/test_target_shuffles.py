"""Period targets minimize shuffle: only the aggregates a target needs are shuffled, each from about one task."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    collect_as_lines,
    make_tables,
    records,
    settings,
)
from tillhouse.analytics.targets import (
    _aggregate_daily_sales_by_scope,
    target_attainment,
)
from tillhouse.model import PERIOD_TARGETS
from tillhouse.operators.sizing import INPUT_PER_PARTITION_CONF
from tillhouse.sales import Sales
from tillhouse.sources.literal import create_literal_df

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
START_DATE = date(2024, 1, 1)
ORDER = "id data status id_canal id_geografia_entrega"
LINE_COLUMNS = "id id_pedido id_produto flg_cancelado qtd_produto vlr_unitario"
PRODUCTS = records("id id_marca id_categoria", (7, 1, None), (8, 2, 1))


def targets(spark, *rows):
    """Build targets with a value of 10 from (type, brand, category, channel, geography, start date, end date) rows."""
    return create_literal_df(
        spark,
        [(target_id, *row, Decimal(10)) for target_id, row in enumerate(rows)],
        PERIOD_TARGETS.schema,
    )


def make_daily_sales(spark, day_offsets):
    orders = [
        (order_id, START_DATE + timedelta(offset), "FINALIZADO", 1, order_id)
        for order_id, offset in enumerate(day_offsets)
    ]
    lines = [(order_id, order_id, 7, "N", 1, "2.00") for order_id in range(len(orders))]
    tables = make_tables(
        spark,
        pedido=records(ORDER, *orders),
        pedido_item=records(LINE_COLUMNS, *lines),
        produto=PRODUCTS,
    )
    return Sales(tables)


def test_sales_outside_targets_are_pruned_when_targets_exceed_broadcast_threshold(
    spark,
):
    sales = make_daily_sales(spark, range(700))
    one_week_target = targets(
        spark, (2, 1, None, None, None, START_DATE, START_DATE + timedelta(6))
    )
    with settings(spark, {BROADCAST_THRESHOLD: "1"}):
        assert (
            7 <= _aggregate_daily_sales_by_scope(sales, one_week_target).count() < 100
        )


def test_daily_sales_share_one_partition_unless_day_is_skewed(spark):
    sales = make_daily_sales(spark, [0] * 1000 + list(range(1, 101)) * 20)
    geo_targets = targets(
        spark,
        *(
            (2, None, None, None, geo_id, START_DATE, START_DATE + timedelta(100))
            for geo_id in range(3000)
        )
    )
    with settings(spark, LARGE_SCALE_CONF | {INPUT_PER_PARTITION_CONF: "50k"}):
        rows = (
            _aggregate_daily_sales_by_scope(sales, geo_targets)
            .select("data", F.spark_partition_id().alias("task"))
            .collect()
        )
    partition_ids = [row.task for row in rows]
    assert len(rows) == 3000 and max(map(partition_ids.count, set(partition_ids))) < 600
    assert len(set(rows)) < 101 + len(set(partition_ids))


@pytest.mark.parametrize(
    "threshold", ["10m", "1", "-1"], ids=["broadcast", "sifted", "shuffled"]
)
def test_all_join_strategies_handle_nulls_duplicates_and_edge_case_periods(
    spark, threshold
):
    later_date = START_DATE + timedelta(2048)
    all_time = (date(1600, 1, 1), date(9999, 12, 31))
    orders = [
        (1, START_DATE, "FINALIZADO", 1, None),
        (2, later_date, "FINALIZADO", -1, 1),
        (3, None, "FINALIZADO", 1, 1),
    ]
    lines = [
        (1, 1, 7, "N", 1, "2.50"),
        (2, 1, 8, "N", 2, None),
        (3, 1, 8, "N", None, "9.00"),
        (4, 2, 7, "N", 4, "1.00"),
        (5, 3, 7, "N", 8, "1.00"),
        (6, 1, None, "N", 16, "1.00"),
        (7, None, 7, "N", 32, "1.00"),
    ]
    sales = Sales(
        make_tables(
            spark,
            pedido=records(ORDER, *orders, *orders),
            pedido_item=records(LINE_COLUMNS, *lines, *lines),
            produto=PRODUCTS,
        )
    )
    period_targets = targets(
        spark,
        (2, None, None, None, None, *all_time),
        (2, 1, None, None, None, START_DATE, START_DATE),
        (2, 1, None, None, None, later_date, later_date),
        (None, None, None, 1, None, START_DATE, later_date),
        (2, None, None, -1, None, *all_time),
        (1, None, 1, None, None, *all_time),
        (2, None, None, None, None, later_date, START_DATE),
        (2, None, None, None, None, None, later_date),
    )
    with settings(spark, {BROADCAST_THRESHOLD: threshold}):
        assert collect_as_lines(
            target_attainment(sales, period_targets), "id", "realizado"
        ) == [
            "0,7.00",
            "1,1.00",
            "2,4.00",
            "3,2.50",
            "4,4.00",
            "5,0.00",
            "6,0.00",
            "7,0.00",
        ]
        assert (
            collect_as_lines(
                target_attainment(Sales(make_tables(spark)), period_targets),
                "realizado",
            )
            == ["0.00"] * 8
        )
        assert collect_as_lines(target_attainment(sales, targets(spark))) == []
