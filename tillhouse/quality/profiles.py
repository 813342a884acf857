"""Informational data profiles with no pass/fail status: region ranking statistics and monthly anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, or_zero
from tillhouse.marts.regions import REGION_MONTH_KEYS, MONTH
from tillhouse.sales import Sales, line_value, order_month


def ranking_profile(ranking: DataFrame) -> DataFrame:
    """Return a single-row summary of the ranking's row count and its month and region coverage."""
    return (
        ranking.groupBy(*REGION_MONTH_KEYS)
        .count()
        .agg(
            or_zero(F.sum("count")).alias("total_linhas"),
            F.count_distinct(MONTH).alias("meses_distintos"),
            F.count_distinct("regiao").alias("regioes_distintas"),
            F.min(MONTH).alias("primeiro_mes"),
            F.max(MONTH).alias("ultimo_mes"),
        )
    )


def ranking_depth(ranking: DataFrame) -> DataFrame:
    """Return the maximum rank and row count per month and region, latest month first."""
    depth = ranking.groupBy(*REGION_MONTH_KEYS).agg(
        F.max("ranking").alias("max_ranking"), F.count("*").alias("qtd_produtos")
    )
    return depth.orderBy(F.desc(MONTH), "regiao")


def flag_anomalies(
    df: DataFrame,
    series_cols: Sequence[str],
    measure: str,
    lookback: int = 12,
    threshold: float = 3.0,
) -> DataFrame:
    """Add a rolling z-score per series (``z``) and an anomaly flag (``anomalia``) to a monthly mart.

    ``z`` uses the mean and sample standard deviation of the previous ``lookback`` rows. It is null
    if the window is incomplete or has zero variance. Later months never affect earlier rows.
    """
    window = (
        Window.partitionBy(*series_cols).orderBy("mes_ano").rowsBetween(-lookback, -1)
    )
    value = F.col(measure)
    can_score = (F.count(value).over(window) == lookback) & (
        F.min(value).over(window) < F.max(value).over(window)
    )
    deviation = (value * lookback - F.sum(value).over(window)).cast("double") / lookback
    scored = df.withColumn(
        "z",
        F.when(can_score, F.try_divide(deviation, F.stddev_samp(value).over(window))),
    )
    return scored.withColumn(
        "anomalia", F.coalesce(F.abs("z") > threshold, F.lit(False))
    )


def detect_sales_anomalies(sales: Sales, threshold: float = 3.0) -> DataFrame:
    """Return monthly revenue per brand and state, flagging months whose absolute z-score exceeds ``threshold``."""
    lines = sales.sold_lines("sgl_uf_entrega", "qtd_produto", "vlr_unitario").where(
        F.col("sgl_uf_entrega").isNotNull()
    )
    monthly_revenue = sales.totals_by(
        "id_marca", lines, ["sgl_uf_entrega", order_month()], receita=line_value()
    )
    monthly_revenue = monthly_revenue.withColumn(
        "receita", cast_amount(or_zero("receita"))
    )
    return flag_anomalies(
        monthly_revenue, ["id_marca", "sgl_uf_entrega"], "receita", threshold=threshold
    )
