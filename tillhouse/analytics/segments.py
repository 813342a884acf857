"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.dimensions.customers import SNAPSHOT_DATE_COLUMN, customer_measures
from tillhouse.operators.staging import stage
from tillhouse.sales import Sales


def customer_clusters(
    sales: Sales, snapshot: date, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM measures and k-means cluster, numbered from 0 by ascending monetary value.

    Frequency and value are log-transformed. Otherwise the shop-counter account, an outlier, would get
    its own cluster and all other customers would collapse into one. All features are then standardized.
    """
    customers = stage(customer_measures(sales, [snapshot]).drop(SNAPSHOT_DATE_COLUMN))
    features = _standardize_features(
        customers,
        [
            F.col("recencia_dias").cast("double"),
            F.log("frequencia_compras"),
            F.log1p(F.greatest(F.col("valor_total").cast("double"), F.lit(0.0))),
        ],
    )
    if not features:
        return customers.withColumn("segmento", F.lit(0))

    with_features = customers.withColumn(
        "features", array_to_vector(F.array(*features))
    )
    model = KMeans(k=clusters, seed=seed, maxIter=50, tol=0.01).fit(with_features)
    centroids = [centroid.tolist()[::-1] for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(with_features).select(
        *customers.columns, segment_ids[F.col("prediction")].alias("segmento")
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale ``features`` to zero mean and unit variance, dropping any that are constant."""
    statistics = df.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, statistics)
        if has_variance
    ]
