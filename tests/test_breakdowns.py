"""Tests for sales breakdowns by channel, season, brand, loss and campaign against hand-computed results."""

import pytest

from tests.small_shop import SHOP
from tests.support import collect_as_lines, to_sorted_lines, make_tables, records
from tillhouse.analytics import breakdowns
from tillhouse.analytics.campaigns import campaign_return
from tillhouse.sales import Sales

DETAILS = records(
    "cliente_id_hash id_canal id_campanha vlr_desconto vlr_frete",
    ("ana", 1, 7, "9.90", "5.00"),
    ("bia", 1, 7, None, None),
    ("ana", 1, None, None, "1.00"),
    ("bia", None, 8, "100.00", None),
    ("ana", 2, 7, None, None),
)
ORDERS = [order | details for order, details in zip(SHOP["pedido"], DETAILS)]


@pytest.fixture(scope="module")
def sales(spark):
    campaigns = records(
        "id_campanha data_inicio data_fim investimento",
        (7, "2024-01-15", "2024-01-31", "400.00"),
        (8, None, None, "0.00"),
        (9, None, None, "1.00"),
    )
    return Sales(make_tables(spark, **SHOP | {"pedido": ORDERS, "campanha": campaigns}))


def test_channel_and_campaign_sales_roll_up_to_quarter(sales):
    assert collect_as_lines(
        breakdowns.channel_campaign_sales(sales).drop("trimestre")
    ) == to_sorted_lines(
        """
        campanha,1,7,1,1,4,399.90,9.90,5.00
        campanha,1,,1,1,1,149.95,0.00,1.00
        campanha,,8,1,1,4,700.00,100.00,0.00
        canal,1,,2,1,5,549.85,9.90,6.00
        canal,,,1,1,4,700.00,100.00,0.00
        trimestre,,,3,2,9,1249.85,109.90,6.00
    """
    )


def test_seasonal_index_is_monthly_share_times_twelve(spark):
    orders = [
        order | {"data": "2023-07-01"} if order["id"] == 102 else order
        for order in ORDERS
    ]
    seasonality_df = breakdowns.product_seasonality(
        Sales(make_tables(spark, **SHOP | {"pedido": orders}))
    )
    assert collect_as_lines(seasonality_df) == [
        "10,Sudeste,1,2,8.00,True",
        "10,Sudeste,7,1,4.00,False",
        "11,Sudeste,1,2,12.00,True",
        "12,Outros,3,4,12.00,True",
    ]


def test_brand_penetration_reports_order_share_and_customer_share(spark):
    orders = [
        order | {"sgl_uf_entrega": "SP", "status": "FINALIZADO"} for order in ORDERS[:3]
    ]
    penetration_df = breakdowns.brand_penetration(
        Sales(make_tables(spark, **SHOP | {"pedido": orders}))
    )
    assert collect_as_lines(penetration_df) == [
        "2024-01-01,SP,1,2,1,66.67,50.00",
        "2024-01-01,SP,2,1,1,33.33,50.00",
    ]


def test_cancellation_losses_include_brand_and_state_loss_rates(sales):
    assert collect_as_lines(breakdowns.cancellation_losses(sales)) == to_sorted_lines(
        """
        1,SP,399.90,0.00,0.00,0.00,33.34
        1,RJ,149.95,0.00,0.00,0.00,80.01
        2,SP,200.00,200.00,100.00,53.33,33.34
        2,RJ,600.00,600.00,100.00,53.33,80.01
        2,,700.00,0.00,0.00,53.33,0.00
    """
    )


def test_campaign_return_counts_only_in_period_revenue_and_first_order_acquisitions(
    sales,
):
    assert collect_as_lines(campaign_return(sales).drop("nome", "tipo")) == [
        "7,400.00,1,1,399.90,9.90,1,0.98",
        "8,0.00,1,0,700.00,100.00,1,",
        "9,1.00,0,0,0.00,0.00,0,0.00",
    ]
