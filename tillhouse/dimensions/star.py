"""The star schema: six SCD Type 2 dimensions and the sales fact table, linked by surrogate keys.

A version's surrogate ``id`` is stable across runs. Every natural key referenced by a sale has a
member: keys missing from the master data get an inferred member with null attributes, and key 0 is
the unknown member. Every fact row therefore joins to exactly one row of each dimension.
Late-arriving attributes update the inferred member in place, keeping its id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dimensions.calendar import HOLIDAY_COLUMNS, build_covering_calendar
from tillhouse.dimensions.customers import (
    CUSTOMER_KEY,
    CUSTOMER_DIMENSION,
    SCORE_COLUMNS,
    customer_rfm,
)
from tillhouse.dimensions.fact import (
    FACT_MEASURES,
    SALES_FACT,
    ALLOCATED_AMOUNT_COLUMNS,
    allocate_order_amounts,
    list_order_months,
    store_fact,
)
from tillhouse.dimensions.histories import (
    PRODUCT_ATTRIBUTES,
    PRODUCT_DIMENSION,
    PRODUCT_KEY,
    product_observations,
)
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.logic import any_of
from tillhouse.ingest.updates import PRODUCT_UPDATE_COLUMNS
from tillhouse.model import CAMPAIGNS, CHANNELS, GEOGRAPHY, STAR, TableSpec
from tillhouse.operators.relational import union_all
from tillhouse.operators.sizing import can_broadcast, find_hot_keys
from tillhouse.operators.staging import stage, staging_scope
from tillhouse.operators.versions import join_as_of, merge_scd2
from tillhouse.sales import Sales
from tillhouse.session import run_concurrently
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.warehouse import Warehouse

UNKNOWN_MEMBER_KEY = 0

# Backdate each member's first version so that sales predating the first run still join to it.
MIN_VALID_FROM = datetime(1900, 1, 1)


class Dimension(NamedTuple):
    """The definition of a dimension and its link to the fact table.

    ``members`` returns a snapshot of the members at a run time. A dimension with a ``history`` takes its
    changes from it; otherwise, a new version is added whenever a run detects a change in a ``tracked`` column.
    In the fact table, ``fact_key`` replaces the sale's ``source_column``. The ``timeless`` columns hold their
    current value in all versions (SCD Type 1). In a ``computed`` dimension, all-null attributes are a valid
    version rather than an inferred member to backfill.
    """

    table: str
    natural_key: str
    tracked: tuple[str, ...]
    source_column: str
    fact_key: str
    members: Callable[[Sales, datetime], DataFrame]
    history: Callable[[Sales], DataFrame] | None = None
    timeless: tuple[str, ...] = ()
    computed: bool = False


def _build_date_members(sales: Sales, _: datetime) -> DataFrame:
    calendar = sales.tables["calendario"]
    days = build_covering_calendar(
        calendar.select("data").union(sales.tables["pedido"].select("data"))
    )
    # The calendar has no holiday columns until holidays have been delivered.
    empty_holidays = create_literal_df(
        calendar.sparkSession,
        [],
        "eh_feriado boolean, nome_feriado string, tipo_feriado string",
    )
    stored = union_all([calendar, empty_holidays]).select(
        "data", F.col("descricao").alias("rotulo"), *HOLIDAY_COLUMNS
    )
    labelled = days.join(stored, "data", "left").fillna({"eh_feriado": False})
    return labelled.withColumn("descricao", F.coalesce("rotulo", "descricao")).drop(
        "rotulo"
    )


def _make_master_data_dimension(
    table_name: str,
    spec: TableSpec,
    source_column: str,
    tracked_columns: Sequence[str] = (),
) -> Dimension:
    """Define a dimension for a master data table referenced by orders, tracking all non-key columns by default."""
    (key,), columns = spec.key, tuple(tracked_columns or spec.field_names[1:])

    def build_members(sales: Sales, _: datetime) -> DataFrame:
        members = sales.tables[spec.name].select(
            F.col(key).alias(f"{key}_trusted"), *columns
        )
        return _with_inferred_members(
            members, sales.tables["pedido"].select(source_column)
        )

    return Dimension(
        table_name, f"{key}_trusted", columns, source_column, key, build_members
    )


def _build_customer_members(sales: Sales, run_time: datetime) -> DataFrame:
    return _with_inferred_members(
        customer_rfm(sales, [run_time.date()]),
        sales.tables["pedido"].select(CUSTOMER_KEY),
    )


def _build_product_members(sales: Sales, _: datetime) -> DataFrame:
    members = sales.tables["produto"].select(
        F.col("id").alias(PRODUCT_KEY), *PRODUCT_UPDATE_COLUMNS
    )
    referenced_keys = union_all(
        sales.tables[name].select("id_produto")
        for name in ("pedido_item", "produto_alteracao")
    )
    return _with_inferred_members(members, referenced_keys)


def _build_product_history(sales: Sales) -> DataFrame:
    return product_observations(sales.tables["produto_alteracao"]).drop("id")


def _with_inferred_members(members: DataFrame, referenced_keys: DataFrame) -> DataFrame:
    """Add a row with null attributes for each referenced key missing from ``members``, whose first column is the key."""
    key = members.columns[0]
    return members.join(referenced_keys.toDF(key).distinct(), key, "full")


ORDER_DIMENSIONS = (
    Dimension(
        "dim_tempo",
        "data",
        ("descricao",),
        "data",
        "id_tempo",
        _build_date_members,
        timeless=HOLIDAY_COLUMNS,
    ),
    _make_master_data_dimension("dim_canal", CHANNELS, "id_canal"),
    _make_master_data_dimension("dim_campanha", CAMPAIGNS, "id_campanha"),
    _make_master_data_dimension(
        "dim_geografia", GEOGRAPHY, "id_geografia_entrega", ["cidade", "uf", "regiao"]
    ),
    Dimension(
        CUSTOMER_DIMENSION,
        CUSTOMER_KEY,
        SCORE_COLUMNS,
        CUSTOMER_KEY,
        "id_cliente",
        _build_customer_members,
        computed=True,
    ),
)
PRODUCTS = Dimension(
    PRODUCT_DIMENSION,
    PRODUCT_KEY,
    PRODUCT_ATTRIBUTES,
    "id_produto",
    "id_produto",
    _build_product_members,
    _build_product_history,
)
DIMENSIONS = (*ORDER_DIMENSIONS, PRODUCTS)


@staging_scope()
def publish_star(warehouse: Warehouse, sales: Sales, run_time: datetime) -> None:
    """Update the six dimensions, then rebuild the fact table against the versions valid on each order date."""
    run_concurrently(
        warehouse.spark,
        lambda dimension: _update_dimension(warehouse, dimension, sales, run_time),
        DIMENSIONS,
    )

    # Look up five of the surrogate keys at order grain, before the join fans out to order lines.
    lookup_columns = [dimension.source_column for dimension in ORDER_DIMENSIONS]
    orders = (
        sales.tables["pedido"]
        .select("id", *lookup_columns, *ALLOCATED_AMOUNT_COLUMNS)
        .distinct()
    )
    for dimension in ORDER_DIMENSIONS:
        orders = _with_surrogate_key(
            orders, warehouse, dimension, sales.tables["pedido"]
        )
    sales_with_keys = sales.with_orders(stage(orders))
    lines = allocate_order_amounts(
        sales_with_keys, *(dimension.fact_key for dimension in ORDER_DIMENSIONS)
    )
    fact = _with_surrogate_key(
        lines,
        warehouse,
        PRODUCTS,
        sales.tables["pedido_item"],
        list_order_months(sales),
    )
    fact_keys = [dimension.fact_key for dimension in DIMENSIONS]
    store_fact(
        warehouse,
        fact.select("id", "id_pedido", "data", *fact_keys, *FACT_MEASURES),
        STAR,
    )


def summarize_star_schema(warehouse: Warehouse) -> DataFrame:
    """Count the rows of each table and, per dimension, the current rows, matched facts and unknown-member facts."""
    fact = warehouse.table(STAR, SALES_FACT).read()
    summaries = [
        fact.agg(F.lit(SALES_FACT).alias("tabela"), F.count("*").alias("qtd_registros"))
    ]
    for dimension in DIMENSIONS:
        fact_counts = fact.groupBy(F.col(dimension.fact_key).alias("id")).count()
        summaries.append(
            warehouse.table(STAR, dimension.table)
            .read()
            .join(fact_counts, "id", "left")
            .agg(
                F.lit(dimension.table).alias("tabela"),
                F.count("*").alias("qtd_registros"),
                F.count_if("is_current").alias("qtd_atuais"),
                sum_or_zero("count").alias("qtd_fatos_ligados"),
                sum_or_zero(
                    F.when(F.col("id") == UNKNOWN_MEMBER_KEY, F.col("count"))
                ).alias("qtd_fatos_sem_membro"),
            )
        )
    return union_all(summaries)


def _update_dimension(
    warehouse: Warehouse, dimension: Dimension, sales: Sales, run_time: datetime
) -> None:
    table = warehouse.table(STAR, dimension.table)
    key = dimension.natural_key
    stored = (
        table.read().where(F.col("id") != UNKNOWN_MEMBER_KEY)
        if table.exists()
        else None
    )

    members = dimension.members(sales, run_time).where(F.col(key).isNotNull())
    if stored is None:
        observations = members.withColumn(
            "valid_from", timestamp_ntz_literal(MIN_VALID_FROM)
        )
    else:
        is_populated = (
            any_of(F.col(column).isNotNull() for column in dimension.tracked)
            | dimension.computed
        )
        initial_versions = stored.where(
            (F.col("valid_from") == timestamp_ntz_literal(MIN_VALID_FROM))
            & is_populated
        )
        existing_keys = initial_versions.select(
            key, timestamp_ntz_literal(run_time).alias("valid_from")
        )
        dated_members = members.join(existing_keys, key, "left")
        dated_members = (
            dated_members.where(F.col("valid_from").isNull())
            if dimension.history
            else dated_members
        )
        observations = dated_members.withColumn(
            "valid_from",
            F.coalesce("valid_from", timestamp_ntz_literal(MIN_VALID_FROM)),
        )
    if dimension.history:
        observations = union_all([dimension.history(sales), observations])

    versions = merge_scd2(stored, stage(observations), key, dimension.tracked)
    if dimension.timeless:
        current_values = members.select(key, *dimension.timeless)
        versions = (
            versions.drop(*dimension.timeless)
            .join(current_values, key, "left")
            .select(*versions.columns)
        )
    unknown_member = create_literal_df(
        warehouse.spark,
        [(UNKNOWN_MEMBER_KEY, MIN_VALID_FROM, True)],
        "id bigint, valid_from timestamp_ntz, is_current boolean",
    )
    table.replace(union_all([versions, unknown_member]))


def _with_surrogate_key(
    df: DataFrame,
    warehouse: Warehouse,
    dimension: Dimension,
    source: DataFrame,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key with an as-of join. Hot keys are detected in the stored ``source`` of ``df``."""
    versions = (
        warehouse.table(STAR, dimension.table)
        .read()
        .select(
            F.col(dimension.natural_key).alias(dimension.source_column),
            F.col("id").alias("_id"),
            "valid_from",
            "valid_to",
        )
    )
    hot_keys = (
        None
        if can_broadcast(versions)
        else find_hot_keys(source, dimension.source_column)
    )
    joined = join_as_of(df, versions, dimension.source_column, "data", months, hot_keys)
    return joined.withColumn(
        dimension.fact_key, F.coalesce("_id", F.lit(UNKNOWN_MEMBER_KEY))
    ).drop("_id")
