"""Quality checks for the published star schema: SCD2 histories, dimension references and measure totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dimensions.fact import (
    FACT_MEASURES,
    SALES_FACT,
    ALLOCATED_AMOUNT_COLUMNS,
)
from tillhouse.dimensions.star import DIMENSIONS, UNKNOWN_MEMBER_KEY, PRODUCTS
from tillhouse.functions.logic import any_of
from tillhouse.model import STAR
from tillhouse.operators.relational import union_all
from tillhouse.quality.report import Report, count_violations, save_check_results
from tillhouse.sales import Sales, line_value, order_month
from tillhouse.sources.warehouse import Warehouse


def find_invalid_scd2_histories(versions: DataFrame, key: str) -> DataFrame:
    """Return keys whose validity intervals overlap, have gaps, are inverted, or don't end in one current version.

    In a valid history, exactly one version starts at every boundary and one ends at every boundary but the first.
    Counting starts and ends per boundary avoids sorting each key's versions.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    is_invalid_version = (valid_from >= valid_to) | ~F.col("is_current").eqNullSafe(
        valid_to.isNull()
    )
    boundary_events = union_all(
        [
            versions.select(
                key,
                valid_from.alias("time"),
                F.lit(1).alias("starts"),
                is_invalid_version.alias("odd"),
            ),
            versions.where(valid_to.isNotNull()).select(
                key, valid_to.alias("time"), F.lit(1).alias("ends")
            ),
        ]
    )
    boundaries = boundary_events.groupBy(key, "time").agg(
        ((F.count("starts") != 1) | (F.count("ends") > 1) | F.max("odd")).alias("odd"),
        F.count("ends").alias("ends"),
    )
    is_invalid_history = F.max("odd") | (F.count_if(F.col("ends") == 0) != 1)
    return (
        boundaries.groupBy(key)
        .agg(is_invalid_history.alias("broken"))
        .where("broken")
        .select(key)
    )


def find_invalid_version_references(
    fact: DataFrame, fact_key: str, versions: DataFrame
) -> DataFrame:
    """Return ``fact_key`` values that reference a missing dimension version or one not valid on the sale date."""
    sale_date = F.col("data").cast("timestamp_ntz")
    sale_date_ranges = fact.groupBy(F.col(fact_key).alias("id")).agg(
        F.min(sale_date).alias("first"), F.max(sale_date).alias("last")
    )
    joined = sale_date_ranges.join(
        versions.select("id", "valid_from", "valid_to"), "id", "left"
    )
    is_out_of_range = (F.col("first") < F.col("valid_from")) | (
        F.col("last") >= F.col("valid_to")
    )
    return joined.where(
        F.col("valid_from").isNull()
        | (is_out_of_range & (F.col("id") != UNKNOWN_MEMBER_KEY))
    ).select("id")


def find_unnamed_products(versions: DataFrame, sales: Sales) -> DataFrame:
    """Return the IDs of versions with a null name whose product exists in the catalogue."""
    unnamed_versions = versions.where(F.col("nome").isNull()).withColumnRenamed(
        PRODUCTS.natural_key, "id_produto"
    )
    return unnamed_versions.join(sales.products(), "id_produto", "left_semi").select(
        "id"
    )


def find_mismatched_months(fact: DataFrame, sales: Sales) -> DataFrame:
    """Return months where the fact's line count, units, value, discount or freight don't exactly match ``sales``."""
    lines = sales.live_lines(*ALLOCATED_AMOUNT_COLUMNS, "qtd_produto", "vlr_unitario")
    order_totals = lines.groupBy("id_pedido", "data", *ALLOCATED_AMOUNT_COLUMNS).agg(
        F.count("*").alias("linhas"),
        F.sum("qtd_produto").alias("qtd_vendida"),
        F.sum(line_value()).alias("vlr_total"),
    )
    measures = ["linhas", *FACT_MEASURES]
    negated_fact = fact.withColumn("linhas", F.lit(1)).select(
        "data", *((-F.col(name)).alias(name) for name in measures)
    )
    has_mismatch = any_of(F.sum(name) != 0 for name in measures)
    months = (
        union_all([order_totals, negated_fact])
        .groupBy(order_month())
        .agg(has_mismatch.alias("diverges"))
    )
    return months.where("diverges").select("mes_ano")


def validate_star(warehouse: Warehouse, sales: Sales, run_time: datetime) -> Report:
    """Validate the warehouse's star schema against its source, ``sales``, and save the results."""
    fact = warehouse.table(STAR, SALES_FACT).read()
    unnamed_products = find_unnamed_products(
        warehouse.table(STAR, PRODUCTS.table).read(), sales
    )
    checks = [
        count_violations(
            find_mismatched_months(fact, sales), "monthly_totals", SALES_FACT
        ),
        count_violations(unnamed_products, "described", PRODUCTS.table),
    ]
    for dimension in DIMENSIONS:
        table = dimension.table
        fact_key = dimension.fact_key
        versions = warehouse.table(STAR, table).read()
        checks += [
            count_violations(
                versions.groupBy("id").count().where(F.col("count") > 1),
                "unique",
                f"{table}.id",
            ),
            count_violations(
                find_invalid_scd2_histories(versions, dimension.natural_key),
                "history",
                table,
            ),
            count_violations(
                find_invalid_version_references(fact, fact_key, versions),
                "version",
                f"{SALES_FACT}.{fact_key}",
            ),
        ]
    return save_check_results(warehouse, STAR, union_all(checks), run_time)
