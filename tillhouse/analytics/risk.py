"""Order cancellation probability model, trained on historical orders."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import or_zero, sum_or_zero
from tillhouse.operators.relational import join_groups
from tillhouse.operators.staging import stage
from tillhouse.sales import Sales, is_cancelled, is_completed

# Prior standard deviation, in log-odds, of a single state or campaign effect. The few dense
# (broad) features are scaled up so that the same L2 penalty barely regularizes them.
_NARROW_EFFECT = 0.15
_BROAD_SCALE = 10.0

# Pseudo-count of orders used to smooth each channel's cancellation rate toward the overall rate.
_CHANNEL_PRIOR_ORDERS = 10

_PROFILE_COLUMNS = ("id_canal", "campanha", "estado", "frete", "desconto")


def cancellation_risk(sales: Sales, start: date) -> DataFrame:
    """Score completed and cancelled orders from ``start`` onward with a model trained on earlier orders.

    The model is a logistic regression on channel, campaign, state, freight and discount. Orders
    with the same bucketed features are pre-aggregated into weighted profiles, so the cost of a
    training iteration depends on the number of profiles rather than the number of orders.
    """
    orders = sales.orders(
        "status",
        "id_canal",
        "id_campanha",
        "sgl_uf_entrega",
        "vlr_frete",
        "vlr_desconto",
        where=is_completed() | is_cancelled(),
    ).withColumns(
        {
            "cancelado": is_cancelled(),
            "campanha": F.col("id_campanha").cast("string"),
            "estado": F.col("sgl_uf_entrega"),
            "frete": _log_bucket("vlr_frete", steps=8),
            "desconto": _log_bucket("vlr_desconto", steps=1),
        }
    )
    holdout = orders.where(F.col("data") >= start)
    profiles = stage(
        orders.where(F.col("data") < start)
        .groupBy(*_PROFILE_COLUMNS, "cancelado")
        .count()
    )

    cancellations = sum_or_zero(F.when(F.col("cancelado"), F.col("count")))
    cancelled_count, total_count = profiles.agg(
        cancellations, sum_or_zero("count")
    ).first()
    if cancelled_count in (0, total_count):
        return _select_predictions(
            holdout, F.lit(cancelled_count / total_count if total_count else 0.0)
        )

    overall_rate = cancelled_count / total_count
    smoothed_rate = (cancellations + overall_rate * _CHANNEL_PRIOR_ORDERS) / (
        F.sum("count") + _CHANNEL_PRIOR_ORDERS
    )
    channel_rates = stage(
        profiles.groupBy("id_canal").agg(smoothed_rate.alias("taxa_canal"))
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (_NARROW_EFFECT**2 * total_count),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = regression.fit(
        _with_features(profiles, channel_rates, overall_rate).withColumn(
            "label", F.col("cancelado").cast("int")
        )
    )
    return _select_predictions(
        model.transform(_with_features(holdout, channel_rates, overall_rate)),
        vector_to_array("probability")[1],
    )


def _log_bucket(column: str, steps: int) -> Column:
    """Round ln(1 + amount) to the nearest ``1 / steps``. Negative amounts are clipped to 0 and nulls are preserved."""
    clipped = F.when(F.col(column) < 0, 0).otherwise(F.col(column))
    return F.round(F.log1p(clipped) * steps) / steps


def _with_features(
    df: DataFrame, channel_rates: DataFrame, overall_rate: float
) -> DataFrame:
    rate = F.coalesce("taxa_canal", F.lit(overall_rate))
    dense_features = {
        "canal": F.log(rate / (1 - rate)),
        "com_campanha": F.col("campanha").isNotNull(),
        "log_frete": or_zero("frete"),
        "log_frete_2": or_zero("frete") ** 2,
        "frete_nulo": F.col("frete").isNull(),
        "log_desconto": or_zero("desconto"),
    }
    enriched = join_groups(df, channel_rates, ["id_canal"], "left").withColumns(
        {
            name: value.cast("double") * _BROAD_SCALE
            for name, value in dense_features.items()
        }
    )
    # Feature hashing needs no vocabulary of states and campaigns; null or unseen values have no effect.
    hasher = FeatureHasher(
        inputCols=["campanha", "estado"], outputCol="estreitas", numFeatures=2**12
    )
    return VectorAssembler(
        inputCols=[*dense_features, "estreitas"], outputCol="features"
    ).transform(hasher.transform(enriched))


def _select_predictions(orders: DataFrame, probability: Column) -> DataFrame:
    return orders.select(
        F.col("id_pedido").alias("id"), "cancelado", probability.alias("probabilidade")
    )
