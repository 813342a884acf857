"""Recency, frequency and monetary value (RFM) measures and score history for pseudonymized customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, or_zero, ratio
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.staging import stage, staging_scope
from tillhouse.operators.versions import merge_scd2
from tillhouse.sales import Sales, is_completed
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_DIMENSION = "dim_cliente"

CUSTOMER_KEY = "cliente_id_hash"
SNAPSHOT_DATE_COLUMN = "data_snapshot"
RFM_MEASURES = ("recencia_dias", "frequencia_compras", "valor_total")
SCORE_COLUMNS = ("score_rfm", "segmento")

NUM_SCORE_BANDS = 5
TOP_SEGMENT = "VIP"
OTHER_SEGMENT = "Regular"


def customer_measures(sales: Sales, snapshots: Sequence[date]) -> DataFrame:
    """Compute each customer's RFM measures from their completed orders as of each snapshot date.

    Orders are scanned once for all snapshots: each is aggregated into the earliest snapshot that
    includes it, and those few aggregates per customer are carried forward to later snapshots.
    """
    snapshot_dates = sorted(set(snapshots))
    is_eligible = (
        is_completed()
        & F.col(CUSTOMER_KEY).isNotNull()
        & (F.col("data") <= snapshot_dates[-1])
    )
    first_snapshot = F.coalesce(
        *(F.when(F.col("data") <= day, F.lit(day)) for day in snapshot_dates)
    )
    totals = (
        sales.orders(CUSTOMER_KEY, "vlr_total", where=is_eligible)
        .groupBy(CUSTOMER_KEY, first_snapshot.alias(SNAPSHOT_DATE_COLUMN))
        .agg(
            F.max("data").alias("ultima"),
            F.count("*").alias("pedidos"),
            F.sum("vlr_total").alias("valor"),
        )
    )
    if len(snapshot_dates) > 1:
        applicable_snapshots = F.explode(
            F.filter(
                F.lit(snapshot_dates), lambda day: day >= F.col(SNAPSHOT_DATE_COLUMN)
            )
        )
        totals = (
            totals.withColumn(SNAPSHOT_DATE_COLUMN, applicable_snapshots)
            .groupBy(CUSTOMER_KEY, SNAPSHOT_DATE_COLUMN)
            .agg(
                F.max("ultima").alias("ultima"),
                F.sum("pedidos").alias("pedidos"),
                F.sum("valor").alias("valor"),
            )
        )
    return totals.select(
        CUSTOMER_KEY,
        F.datediff(SNAPSHOT_DATE_COLUMN, "ultima").alias("recencia_dias"),
        F.col("pedidos").alias("frequencia_compras"),
        cast_amount(or_zero("valor")).alias("valor_total"),
        SNAPSHOT_DATE_COLUMN,
    )


def customer_rfm(sales: Sales, snapshots: Sequence[date]) -> DataFrame:
    """Return each customer's RFM measures, score from 1 to 5 and segment at each snapshot.

    Each measure scores one point, plus one for each fifth of the snapshot's customers that is
    strictly worse. This equals the number of exact quintile boundaries below it, which avoids
    ranking or sorting customers. The RFM score is the rounded mean of the three measures' points.
    """
    customers = stage(customer_measures(sales, snapshots))
    scoring_metrics = {"recencia_dias": -F.col("recencia_dias")} | {
        name: F.col(name) for name in RFM_MEASURES[1:]
    }
    unpivoted = customers.unpivot(
        SNAPSHOT_DATE_COLUMN,
        [cast_amount(v).alias(k) for k, v in scoring_metrics.items()],
        "medida",
        "merito",
    )
    quintiles = compute_exact_quantiles(
        unpivoted, [SNAPSHOT_DATE_COLUMN, "medida"], "merito", NUM_SCORE_BANDS
    )
    snapshot_quintiles = quintiles.groupBy(SNAPSHOT_DATE_COLUMN).agg(
        F.map_from_entries(F.collect_list(F.struct("medida", "cuts")))
    )

    points = sum(
        (metric > F.col("cuts")[name][i]).cast("int")
        for name, metric in scoring_metrics.items()
        for i in range(NUM_SCORE_BANDS - 1)
    )
    # The quintile boundaries are small enough to broadcast: one row per snapshot.
    scored = customers.join(
        F.broadcast(snapshot_quintiles.toDF(SNAPSHOT_DATE_COLUMN, "cuts")),
        SNAPSHOT_DATE_COLUMN,
    ).withColumn("score_rfm", 1 + F.round(points / len(scoring_metrics)).cast("int"))
    return scored.select(
        CUSTOMER_KEY,
        *RFM_MEASURES,
        ratio("valor_total", "frequencia_compras").alias("ticket_medio"),
        "score_rfm",
        F.when(F.col("score_rfm") == NUM_SCORE_BANDS, TOP_SEGMENT)
        .otherwise(OTHER_SEGMENT)
        .alias("segmento"),
        SNAPSHOT_DATE_COLUMN,
    )


@staging_scope()
def merge_customer_snapshots(
    warehouse: Warehouse, sales: Sales, snapshots: Sequence[date]
) -> DataFrame:
    """Merge ``snapshots`` into the stored SCD Type 2 customer dimension and return the dimension.

    A new version starts at a customer's first snapshot and whenever their score changes, and holds
    the measures from that snapshot. Snapshots must be merged in date order, or together in one call.
    """
    table = warehouse.refined(CUSTOMER_DIMENSION)
    scored = customer_rfm(sales, snapshots).withColumn(
        "valid_from", F.col(SNAPSHOT_DATE_COLUMN).cast("timestamp_ntz")
    )
    existing = table.read() if table.exists() else None
    return table.replace(
        merge_scd2(existing, stage(scored), CUSTOMER_KEY, SCORE_COLUMNS)
    ).read()
