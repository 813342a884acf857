"""History tables derived from the update feeds: order statuses, list prices and the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import ceil_to_date
from tillhouse.ingest.updates import PRODUCT_UPDATE_COLUMNS, UPDATE_ORDER
from tillhouse.operators.ordering import SkewAwareWindow
from tillhouse.operators.relational import latest_per_key
from tillhouse.operators.sizing import find_hot_keys
from tillhouse.operators.staging import stage, staging_scope
from tillhouse.operators.versions import (
    VALIDITY_COLUMNS,
    build_scd2_versions,
    preserve_surrogate_keys,
)
from tillhouse.sources.warehouse import Warehouse

STATUS_HISTORY = "pedido_status_historico"
PRICE_HISTORY = "produto_preco_historico"
PRODUCT_DIMENSION = "dim_produto"
MERGED_UPDATES = "dim_produto_alteracoes"

PRODUCT_KEY = "id_produto_trusted"
PRODUCT_ATTRIBUTES = (*PRODUCT_UPDATE_COLUMNS, "preco_sugerido")


def status_changes(updates: DataFrame) -> SkewAwareWindow:
    """Return the updates that change each order's status, with ``status_anterior`` (null for its first status)."""
    deduplicated = updates.select("id_pedido", *UPDATE_ORDER, "status").distinct()
    return (
        SkewAwareWindow.of(
            deduplicated, "id_pedido", UPDATE_ORDER, find_hot_keys(updates, "id_pedido")
        )
        .with_previous("status_anterior", "status")
        .where(~F.col("status").eqNullSafe(F.col("status_anterior")))
    )


def order_status_history(updates: DataFrame) -> DataFrame:
    """Build the log of order status changes, ignoring updates that change only other columns."""
    changes = status_changes(updates).rows.withColumnsRenamed(
        {"status": "status_novo", "alterado_em": "data_mudanca"}
    )
    return changes.select(
        "id", "id_pedido", "status_anterior", "status_novo", "data_mudanca"
    )


def product_price_history(updates: DataFrame) -> DataFrame:
    """Build each product's list-price periods from its end-of-day prices; ``data_fim`` is exclusive.

    Updates are deduplicated to one per product and day first, so each window partition is bounded by the number of days.
    """
    price_updates = updates.where(F.col("preco_sugerido").isNotNull()).select(
        "id_produto",
        F.col("alterado_em").cast("date").alias("data_inicio"),
        *UPDATE_ORDER,
        "preco_sugerido",
    )
    daily_prices = latest_per_key(
        price_updates, ["id_produto", "data_inicio"], UPDATE_ORDER
    )
    product_window = Window.partitionBy("id_produto").orderBy("data_inicio")
    with_previous_price = daily_prices.select(
        "id_produto",
        "data_inicio",
        F.lag("preco_sugerido").over(product_window).alias("preco_anterior"),
        F.col("preco_sugerido").alias("preco_novo"),
    )
    changes = with_previous_price.where(
        ~F.col("preco_novo").eqNullSafe(F.col("preco_anterior"))
    )
    return changes.withColumn("data_fim", F.lead("data_inicio").over(product_window))


def start_of_day_product_versions(updates: DataFrame) -> DataFrame:
    """Return the product versions in effect at the start of each day, the only ones that date-grain facts can match."""
    dated_updates = updates.select(
        "id_produto", *UPDATE_ORDER, *PRODUCT_ATTRIBUTES[1:]
    ).withColumn("valid_from", ceil_to_date(F.col("alterado_em")).cast("timestamp_ntz"))
    daily_versions = latest_per_key(
        dated_updates, ["id_produto", "valid_from"], UPDATE_ORDER
    ).drop(*UPDATE_ORDER)
    product_window = Window.partitionBy("id_produto").orderBy("valid_from")
    return daily_versions.withColumn(
        "valid_to", F.lead("valid_from").over(product_window)
    )


def product_observations(updates: DataFrame) -> DataFrame:
    """Return each product's state at each update timestamp, keeping the update with the highest ``id`` on ties."""
    renamed = updates.withColumnsRenamed(
        {"id_produto": PRODUCT_KEY, "alterado_em": "valid_from"}
    )
    observations = renamed.select("id", PRODUCT_KEY, *PRODUCT_ATTRIBUTES, "valid_from")
    return latest_per_key(observations, [PRODUCT_KEY, "valid_from"], ["id"])


def product_versions(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product dimension. A version's surrogate key is the ``id`` of the update that created it."""
    hot_keys = find_hot_keys(updates, "id_produto")
    versions = build_scd2_versions(
        product_observations(updates), PRODUCT_KEY, PRODUCT_ATTRIBUTES, hot_keys
    )
    return versions.select("id", PRODUCT_KEY, *PRODUCT_ATTRIBUTES, *VALIDITY_COLUMNS)


@staging_scope()
def merge_product_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge ``updates``, including late-arriving ones, into the stored product dimension and return the dimension.

    The stored versions are not enough to apply a late update: if it falls between two identical updates,
    the second must now start a new version. Updates are therefore kept in a deduplicated log, and the
    affected products are rebuilt from it. Versions that still exist keep their surrogate keys.
    """
    update_log = warehouse.refined(MERGED_UPDATES)
    dimension = warehouse.refined(PRODUCT_DIMENSION)
    update_log.create(updates.schema).append_new(updates, "id")
    if not dimension.exists():
        return dimension.replace(product_versions(update_log.read())).read()

    existing = dimension.read()
    affected_keys = stage(updates.select("id_produto").distinct())
    rebuilt = product_versions(
        stage(update_log.read().join(affected_keys, "id_produto", "left_semi"))
    )
    unaffected = existing.join(
        affected_keys.toDF(PRODUCT_KEY), PRODUCT_KEY, "left_anti"
    )
    return dimension.replace(
        preserve_surrogate_keys(rebuilt, existing, PRODUCT_KEY).unionByName(unaffected)
    ).read()
