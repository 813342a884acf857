"""Monthly sales trends and forecasts. Each model needs only a few sums per series, so Spark fits all series at once."""

from __future__ import annotations

import statistics
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, sum_or_zero
from tillhouse.operators.relational import sum_by
from tillhouse.operators.staging import stage
from tillhouse.sales import Sales, line_value

# Unit volume at which a category's growth or seasonality has the same weight as the overall estimate.
CREDIBILITY_UNITS = 200

_MONTHS_PER_YEAR = 12
_BASELINE_MONTHS = 3


def brand_sales_trend(sales: Sales, first_month: date, months: int = 24) -> DataFrame:
    """Fit a least-squares trend to monthly sales per brand and state, and forecast one month ahead.

    Months are indexed from 0, and those without sales count as 0. They contribute nothing to
    either sum used by the fit, so the series needs no gap filling.
    """
    if months < 2:
        raise ValueError("a trend needs at least two months")
    lines = sales.in_months(first_month, months).sold_lines(
        "sgl_uf_entrega", "qtd_produto", "vlr_unitario"
    )
    # Double the offset from the middle month to make it an integer, which keeps the sum exact.
    centered_offset = _month_offset(first_month) * 2 - (months - 1)
    sums = sales.totals_by(
        "id_marca",
        lines,
        ["sgl_uf_entrega"],
        total=line_value(),
        momento=line_value() * centered_offset,
    )
    sums = sums.fillna(0, ["total", "momento"])
    slope = F.col("momento").cast("double") * 6 / (months * (months**2 - 1))
    intercept = F.col("total").cast("double") / months - slope * (months - 1) / 2
    return sums.select(
        "id_marca",
        "sgl_uf_entrega",
        cast_amount("total").alias("receita_total"),
        slope.alias("inclinacao"),
        intercept.alias("intercepto"),
        (intercept + slope * months).alias("previsao"),
    )


def category_demand_forecast(sales: Sales, start: date, horizon: int = 3) -> DataFrame:
    """Forecast units per category for ``horizon`` months from the month of ``start``, using only earlier sales.

    The forecast is the same month of the previous year times year-over-year growth. Both are shrunk
    toward the all-category estimate, more strongly for low-volume categories. Without a year of history
    it falls back to ``qtd_base``, the mean of the last three months. ``qtd_real`` holds the actuals.

    Bulk orders and outlier months do not predict next year's demand, so seasonality and growth are estimated from
    each order's mean line quantity. Overall growth and the factor that converts back to units are medians over months.
    """
    if not 1 <= horizon <= _MONTHS_PER_YEAR:
        raise ValueError("the horizon must be from 1 to 12 months")
    month = F.col("mes")
    units = F.col("qtd")
    signal = F.col("sinal")
    demand = stage(_aggregate_monthly_demand(sales, start))
    overall_signal = dict(
        demand.where(month.between(-2 * _MONTHS_PER_YEAR, -1) & (signal > 0))
        .groupBy("mes")
        .sum("sinal")
        .collect()
    )

    def observed_signal(months: list[int]) -> Column:
        return sum_or_zero(F.when(month.isin(months), signal))

    def expected_signal(months: list[int], reference_months: list[int]) -> Column:
        """Estimate a category's signal in ``months`` from its share of the overall signal in ``reference_months``."""
        return observed_signal(reference_months) * (
            sum(map(overall_signal.get, months))
            / sum(map(overall_signal.get, reference_months))
        )

    last_year = [m for m in overall_signal if m >= -_MONTHS_PER_YEAR]
    growth = F.lit(1.0)
    if yoy_months := [m for m in last_year if m - _MONTHS_PER_YEAR in overall_signal]:
        relative_growth = _smoothed_lift(
            observed_signal(yoy_months),
            expected_signal(yoy_months, [m - _MONTHS_PER_YEAR for m in yoy_months]),
        )
        growth = relative_growth * statistics.median(
            overall_signal[m] / overall_signal[m - _MONTHS_PER_YEAR] for m in yoy_months
        )
    units_per_signal = F.greatest(
        F.median(F.when(month < 0, F.try_divide(units, signal))), F.lit(0.0)
    )
    baseline = (
        sum_or_zero(F.when(month.between(-_BASELINE_MONTHS, -1), units))
        / _BASELINE_MONTHS
    )

    def forecast(step: int) -> Column:
        if step - _MONTHS_PER_YEAR not in overall_signal:
            return F.greatest(baseline, F.lit(0.0))
        expected = expected_signal([step - _MONTHS_PER_YEAR], last_year)
        return (
            expected
            * _smoothed_lift(observed_signal([step - _MONTHS_PER_YEAR]), expected)
            * growth
            * units_per_signal
        )

    monthly_forecasts = [
        F.struct(
            F.add_months(F.lit(start.replace(day=1)), step).alias("mes_ano"),
            sum_or_zero(F.when(month == step, units)).alias("qtd_real"),
            baseline.alias("qtd_base"),
            forecast(step).alias("qtd_prevista"),
        )
        for step in range(horizon)
    ]
    categories = demand.groupBy("id_categoria").agg(
        F.min(month).alias("inicio"), F.array(*monthly_forecasts).alias("meses")
    )
    return categories.where(F.col("inicio") < 0).select(
        "id_categoria", F.inline("meses")
    )


def _aggregate_monthly_demand(sales: Sales, start: date) -> DataFrame:
    """Sum units and per-order mean line quantities by category and month offset from ``start``."""
    lines = sales.with_products(sales.sold_lines("qtd_produto"), "id_categoria")
    orders = lines.groupBy(
        "id_categoria", _month_offset(start).alias("mes"), "id_pedido"
    ).agg(
        F.sum("qtd_produto").alias("qtd"),
        F.greatest(F.round(F.avg("qtd_produto")), F.lit(0)).alias("sinal"),
    )
    return sum_by(orders.drop("id_pedido"), ["id_categoria", "mes"])


def _month_offset(start: date) -> Column:
    return (
        (F.year("data") - start.year) * _MONTHS_PER_YEAR + F.month("data") - start.month
    )


def _smoothed_lift(observed: Column, expected: Column) -> Column:
    """Return ``observed / expected``, shrunk toward 1 when both are small."""
    return (observed + CREDIBILITY_UNITS) / (expected + CREDIBILITY_UNITS)
