"""Sales attainment for targets that each define their own period and scope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, percentage, sum_or_zero
from tillhouse.functions.logic import all_of
from tillhouse.operators.relational import join_groups, sum_by, union_all
from tillhouse.operators.sieve import sifted
from tillhouse.operators.sizing import get_initial_partitions, estimate_partition_count
from tillhouse.operators.staging import stage
from tillhouse.sales import Sales, line_value

ATTAINMENT = "atingimento_metas"

# The columns that define a target's scope. Null matches any value.
SCOPE_COLUMNS = ("id_marca", "id_categoria", "id_canal", "id_geografia")

# The `id_tipo_meta` of targets measured in units. All other types are measured in revenue.
UNITS_TARGET = 2

# Sales are pre-filtered by date block. Block indexes wrap around, which caps the keys per target for any period length.
_DAYS_PER_BLOCK = 32
_BLOCKS = 64


def target_attainment(sales: Sales, targets: DataFrame) -> DataFrame:
    """Return the completed sales in each target's scope and period (inclusive), and its attainment percentage.

    Avoids joining order lines to targets, since one line can match any number of them. Instead,
    daily running totals are computed for each scope in use, and a target's sales are the total
    on its end date minus the total on the day before its start date.
    """
    targets = stage(targets)
    boundaries = F.array(
        F.struct(
            F.date_sub("periodo_inicio", 1).alias("data"), F.lit(-1).alias("sinal")
        ),
        F.struct(F.col("periodo_fim").alias("data"), F.lit(1).alias("sinal")),
    )
    target_boundaries = targets.select("*", F.inline(boundaries))

    # Add a row for each boundary date so that its running total can be looked up with an equi-join.
    boundary_dates = target_boundaries.select(
        *SCOPE_COLUMNS, "data", F.lit(1).alias("leituras")
    )
    daily_totals = sum_by(
        union_all([_aggregate_daily_sales_by_scope(sales, targets), boundary_dates]),
        [*SCOPE_COLUMNS, "data"],
    )
    scope_window = Window.partitionBy(*SCOPE_COLUMNS).orderBy("data")
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(scope_window) for name in ("qtd", "receita")}
    )
    running_totals = running_totals.where(F.col("leituras").isNotNull())

    total = F.when(F.col("id_tipo_meta") == UNITS_TARGET, F.col("qtd")).otherwise(
        F.col("receita")
    )
    signed_total = F.when(
        F.col("periodo_inicio") <= F.col("periodo_fim"), F.col("sinal") * total
    )
    actuals = (
        join_groups(target_boundaries, running_totals, [*SCOPE_COLUMNS, "data"])
        .groupBy("id", "valor")
        .agg(cast_amount(sum_or_zero(signed_total)).alias("realizado"))
    )
    return actuals.withColumn("perc_atingimento", percentage("realizado", "valor"))


def _aggregate_daily_sales_by_scope(sales: Sales, targets: DataFrame) -> DataFrame:
    """Return partial sums of units and revenue per scope and day covered by a target, plus some false positives.

    Lines are pre-aggregated by day and finest-grained scope, and only those sums are exploded to the broader scopes.
    Range partitioning by date lets each task combine a broader scope's daily sums before the next shuffle.
    The partitions are balanced: a day with too many lines is split by scope.
    """
    lines = sales.sold_lines(
        "id_canal", "id_geografia_entrega", "qtd_produto", "vlr_unitario"
    )
    base_totals = (
        sales.with_products(lines, "id_marca", "id_categoria")
        .withColumnRenamed("id_geografia_entrega", "id_geografia")
        .select(*SCOPE_COLUMNS, "data", "qtd_produto", "vlr_unitario")
        .repartitionByRange(_get_range_partition_count(sales), "data", *SCOPE_COLUMNS)
        .groupBy(*SCOPE_COLUMNS, "data")
        .agg(F.sum("qtd_produto").alias("qtd"), F.sum(line_value()).alias("receita"))
    )
    # Each mask flags the scope columns that a target filters on. There are at most 16, and a sum is emitted once per mask.
    scope_masks = (
        targets.select(
            *(F.col(column).isNotNull().alias(column) for column in SCOPE_COLUMNS)
        )
        .distinct()
        .collect()
    )
    scopes = [
        F.when(
            all_of(
                F.col(column).isNotNull() for column in SCOPE_COLUMNS if mask[column]
            ),
            F.struct(
                *(
                    F.when(F.lit(mask[column]), F.col(column)).alias(column)
                    for column in SCOPE_COLUMNS
                )
            ),
        )
        for mask in scope_masks or [dict.fromkeys(SCOPE_COLUMNS, False)]
    ]
    exploded = base_totals.select(
        F.explode(F.array(*scopes)).alias("escopo"), "data", "qtd", "receita"
    )
    scope_totals = exploded.where(F.col("escopo").isNotNull()).select(
        "escopo.*", "data", "qtd", "receita"
    )
    covered_keys = _get_covered_block_keys(targets)
    return sifted(
        scope_totals.withColumn("chave", _block_key(_block_index("data"))),
        covered_keys,
        covered_keys.count(),
    ).drop("chave")


def _get_range_partition_count(sales: Sales) -> int:
    """Return the partition count for aggregating lines. Without it, Spark would coalesce the small shuffle partitions."""
    orders = sales.tables["pedido"]
    lines = sales.tables["pedido_item"]
    spark = lines.sparkSession
    return max(
        estimate_partition_count(orders, lines) or get_initial_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )


def _get_covered_block_keys(targets: DataFrame) -> DataFrame:
    """Return the `_block_key` of each date block that overlaps a target's period."""
    first_block = _block_index("periodo_inicio")
    last_block = _block_index("periodo_fim")
    blocks = F.explode(
        F.sequence(first_block, F.least(last_block, first_block + _BLOCKS - 1))
    )
    target_blocks = targets.where(
        F.col("periodo_inicio") <= F.col("periodo_fim")
    ).withColumn("bloco", blocks)
    return target_blocks.select(_block_key(F.col("bloco")).alias("chave"))


def _block_index(date_column: str) -> Column:
    return F.floor(F.unix_date(date_column) / _DAYS_PER_BLOCK)


def _block_key(block: Column) -> Column:
    """Hash the row's scope and ``block``. Nulls become -1, as the hash skips them and brand 1 would collide with channel 1."""
    return F.xxhash64(
        F.pmod(block, _BLOCKS),
        *(F.coalesce(F.col(name).cast("bigint"), F.lit(-1)) for name in SCOPE_COLUMNS),
    )
