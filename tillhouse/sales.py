"""Joined and deduplicated views of orders and order lines, the base of every analysis."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.model import (
    CANCELLED,
    CANCELLED_FLAG,
    COMPLETED,
    ORDER_LINES,
    ACTIVE_FLAG,
)
from tillhouse.operators.relational import build_salt_columns, union_all
from tillhouse.operators.sizing import (
    can_broadcast,
    fits_single_task,
    find_hot_keys,
    estimate_partition_count,
)
from tillhouse.operators.staging import stage
from tillhouse.sources.parquet import ParquetFolder, TableSource

# Fallback label for orders whose delivery location or region is unknown.
OTHER_REGIONS = "Outros"

_ORDER_MARKER_COLUMN = "_stands_for_order"


def is_completed() -> Column:
    return F.col("status") == COMPLETED


def is_cancelled() -> Column:
    return F.col("status") == CANCELLED


def is_active_line() -> Column:
    return F.col("flg_cancelado") == ACTIVE_FLAG


def is_line_or_order_cancelled() -> Column:
    """Return a condition that is true if the line or its order was cancelled."""
    return is_cancelled() | (F.col("flg_cancelado") == CANCELLED_FLAG)


def line_value() -> Column:
    return F.col("qtd_produto") * F.col("vlr_unitario")


def order_month() -> Column:
    return truncate_to_month("data").alias("mes_ano")


def region_label() -> Column:
    return F.coalesce("regiao", F.lit(OTHER_REGIONS)).alias("regiao")


class Sales:
    """Views over the sales data in ``tables``.

    Every view includes ``id_pedido`` and ``data``; line-level views add ``id_item`` and ``id_produto``.
    Callers list any other columns they need, and only those are read and shuffled. An instance
    derived from an ``origin`` with the same lines reuses its hot keys instead of recomputing them.
    """

    def __init__(self, tables: TableSource, origin: Sales | None = None) -> None:
        self.tables = tables
        self._origin = origin

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Sales:
        return cls(ParquetFolder(spark, folder))

    @cached_property
    def huge_orders(self) -> list[int]:
        """The ids of skewed orders, which have too many lines or duplicates for one task."""
        if self._origin:
            return self._origin.huge_orders
        ids = (
            self.tables["pedido_item"]
            .select("id_pedido")
            .union(self.tables["pedido"].select("id"))
        )
        return [] if fits_single_task(ids) else find_hot_keys(ids, "id_pedido")

    @cached_property
    def hot_products(self) -> list[int]:
        """The ids of skewed products, which have too many lines for one task."""
        if self._origin:
            return self._origin.hot_products
        ids = self.tables["pedido_item"].select("id_produto")
        return [] if fits_single_task(ids) else find_hot_keys(ids, "id_produto")

    def with_orders(self, orders: DataFrame) -> Sales:
        """Return a copy that uses ``orders`` in place of the stored order table."""
        return Sales(ChainMap({"pedido": orders}, self.tables), self)

    def of_orders(self, condition: Column) -> Sales:
        """Filter sales to the orders matching ``condition``, which is pushed down to the scan.

        Lines have no date column to filter on. Order ids increase over time, though, so filtering
        on the selected orders' id range prunes most non-matching lines before the join's shuffle.
        """
        orders = self.tables["pedido"].where(condition)
        min_id, max_id = map(F.lit, orders.agg(F.min("id"), F.max("id")).first())
        lines = self.tables["pedido_item"].where(
            F.col("id_pedido").between(min_id, max_id)
        )
        return Sales(ChainMap({"pedido": orders, "pedido_item": lines}, self.tables))

    def in_months(self, start_month: date, months: int = 1) -> Sales:
        """Filter sales to ``months`` calendar months, beginning with the month of ``start_month``."""
        start = F.lit(start_month.replace(day=1))
        return self.of_orders(
            (F.col("data") >= start) & (F.col("data") < F.add_months(start, months))
        )

    def orders(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return deduplicated orders."""
        return self._order_rows(
            columns, F.lit(True) if where is None else where
        ).distinct()

    def lines(self, *columns: str) -> DataFrame:
        """Return all lines with a matching order, including cancelled ones."""
        return self._joined(columns, F.lit(True), F.lit(True))

    def live_lines(self, *columns: str) -> DataFrame:
        """Return active (non-cancelled) lines, regardless of order status."""
        return self._joined(columns, F.lit(True), is_active_line())

    def sold_lines(self, *columns: str) -> DataFrame:
        """Return the active lines of completed orders."""
        return self._joined(columns, is_completed(), is_active_line())

    def live_lines_or_order(self, *columns: str) -> DataFrame:
        """Return active lines, plus one row with null line columns for each order that has none."""
        return self._joined(columns, F.lit(True), is_active_line(), keep_orders=True)

    def with_order_columns(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Join additional order ``columns`` onto ``lines`` from one of the views.

        Adding wide columns late keeps them out of earlier shuffles, which would carry them once per line.
        """
        orders = self._order_rows(columns, F.lit(True)).withColumnRenamed(
            "data", "_day"
        )
        is_skewed = self._is_huge()
        joined_dfs = [
            lines.where(~is_skewed).join(self._ordinary_once(orders), "id_pedido")
        ]
        if self.huge_orders:
            joined_dfs.append(
                lines.where(is_skewed).join(
                    F.broadcast(orders.where(is_skewed).distinct()), "id_pedido"
                )
            )
        # If an order id is stored under two dates, its lines appear once per date. Spark would turn
        # a plain date equality into a second join key and reshuffle both sides.
        is_same_day = F.coalesce(
            F.datediff("data", "_day") == 0, F.coalesce("data", "_day").isNull()
        )
        return union_all(joined_dfs).where(is_same_day).drop("_day")

    def products(self, *columns: str) -> DataFrame:
        """Return the product table keyed by ``id_produto``, with ``nome`` renamed to ``nome_produto``."""
        products = self.tables["produto"].withColumnsRenamed(
            {"id": "id_produto", "nome": "nome_produto"}
        )
        return products.select("id_produto", *columns)

    def with_products(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Inner join ``lines`` to the product table to add ``columns``.

        If the product table is too large to broadcast, hot product keys are salted.
        """
        products = self.products(*columns)
        if can_broadcast(products) or not self.hot_products:
            return lines.join(products, "id_produto")
        line_salt, product_salt = build_salt_columns(
            lines, "id_produto", self.hot_products, "id_item"
        )
        salted_df = lines.withColumn("_salt", line_salt).join(
            products.withColumn("_salt", product_salt), ["id_produto", "_salt"]
        )
        return salted_df.drop("_salt")

    def brands(self) -> DataFrame:
        return self.tables["marca"].select(
            F.col("id").alias("id_marca"), F.col("nome").alias("nome_marca")
        )

    def with_place(self, df: DataFrame) -> DataFrame:
        """Add the ``regiao`` and ``uf`` of the delivery location to ``df``, or nulls if it is unknown."""
        locations = self.tables["geografia"].select(
            F.col("id_geografia").alias("id_geografia_entrega"), "regiao", "uf"
        )
        return df.join(locations, "id_geografia_entrega", "left")

    def totals_by(
        self,
        attribute: str,
        lines: DataFrame,
        keys: Sequence[Column | str],
        **measures: Column,
    ) -> DataFrame:
        """Sum ``measures`` by product ``attribute`` and ``keys``, over the lines with a matching product.

        Lines are pre-aggregated by product, so a hot key contributes only a few rows to the product join.
        """
        product_totals = lines.groupBy("id_produto", *keys).agg(
            *(F.sum(expr).alias(name) for name, expr in measures.items())
        )
        key_names = product_totals.columns[1 : 1 + len(keys)]
        enriched_df = product_totals.join(self.products(attribute), "id_produto")
        return enriched_df.groupBy(attribute, *key_names).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def shared(self, *columns: str) -> Sales:
        """Eagerly stage the join of orders and lines for reuse. ``columns`` must cover every job that reads it."""
        return _StagedSales(self, stage(self.lines_or_order(*columns)))

    def lines_or_order(self, *columns: str) -> DataFrame:
        """Left join orders to all their lines, leaving line columns null for orders that have none.

        For each order with no active line, exactly one row is flagged in `_ORDER_MARKER_COLUMN`.
        """
        orders, lines = self._sides(
            [*columns, "status", "flg_cancelado"], F.lit(True), F.lit(True)
        )
        is_active = is_active_line().eqNullSafe(True)
        is_first = (
            F.row_number().over(
                Window.partitionBy("id_pedido").orderBy(is_active.desc())
            )
            == 1
        )
        joined_dfs = [
            self._join_ordinary(orders, lines, "left").withColumn(
                _ORDER_MARKER_COLUMN, is_first & ~is_active
            )
        ]
        if self.huge_orders:
            unmatched_orders = self._huge_without(
                orders, lines.where(is_active)
            ).withColumn(_ORDER_MARKER_COLUMN, F.lit(True))
            joined_dfs += [self._join_huge(orders, lines), unmatched_orders]
        return union_all(joined_dfs)

    def _joined(
        self,
        columns: Sequence[str],
        order_filter: Column,
        line_filter: Column,
        keep_orders: bool = False,
    ) -> DataFrame:
        orders, lines = self._sides(columns, order_filter, line_filter)
        joined_dfs = [
            self._join_ordinary(orders, lines, "left" if keep_orders else "inner")
        ]
        if self.huge_orders:
            joined_dfs.append(self._join_huge(orders, lines))
            if keep_orders:
                joined_dfs.append(self._huge_without(orders, lines))
        return union_all(joined_dfs)

    def _order_rows(self, columns: Sequence[str], condition: Column) -> DataFrame:
        # Spark adds the not-null filter below inner joins. Applying it everywhere lets all uses share one shuffle.
        orders = self.tables["pedido"].where(F.col("id").isNotNull() & condition)
        return orders.select(F.col("id").alias("id_pedido"), "data", *columns)

    def _sides(
        self, columns: Sequence[str], order_filter: Column, line_filter: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the filtered orders and lines, each with its subset of ``columns``, without deduplicating."""
        line_columns = [
            column for column in columns if column in ORDER_LINES.field_names
        ]
        lines = self.tables["pedido_item"].where(line_filter)
        return (
            self._order_rows(
                [column for column in columns if column not in line_columns],
                order_filter,
            ),
            lines.select(
                "id_pedido", F.col("id").alias("id_item"), "id_produto", *line_columns
            ),
        )

    def _join_ordinary(
        self, orders: DataFrame, lines: DataFrame, how: str
    ) -> DataFrame:
        """Join non-skewed orders to their lines. Deduplication reuses the join's one shuffle per side by order id."""
        return (
            self._ordinary_once(orders)
            .join(lines.where(~self._is_huge()), "id_pedido", how)
            .distinct()
        )

    def _ordinary_once(self, orders: DataFrame) -> DataFrame:
        """Deduplicate the non-skewed ``orders`` and set the partitioning for the join with their lines.

        A task holds all its lines in memory to deduplicate them, so large tables get an explicit partition
        count that scales with their size. Spark neither caps it at the session default nor coalesces it.
        """
        non_skewed_orders = orders.where(~self._is_huge())
        if self._join_tasks <= orders.sparkSession.sparkContext.defaultParallelism:
            return non_skewed_orders.repartition("id_pedido").distinct()
        return non_skewed_orders.repartition(self._join_tasks, "id_pedido").distinct()

    @cached_property
    def _join_tasks(self) -> int:
        return estimate_partition_count(
            self.tables["pedido"], self.tables["pedido_item"]
        )

    def _join_huge(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Broadcast join the skewed orders (always under 4,096) so that their lines stay spread across tasks."""
        skewed_orders = orders.where(self._is_huge()).distinct()
        return (
            lines.where(self._is_huge())
            .distinct()
            .join(F.broadcast(skewed_orders), "id_pedido")
        )

    def _huge_without(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        ids_with_lines = lines.where(self._is_huge()).select("id_pedido").distinct()
        return (
            orders.where(self._is_huge())
            .join(F.broadcast(ids_with_lines), "id_pedido", "left_anti")
            .distinct()
        )

    def _is_huge(self) -> Column:
        return F.col("id_pedido").isin(self.huge_orders)


class _StagedSales(Sales):
    """Sales whose line-level views all read the same staged result of `Sales.lines_or_order`."""

    def __init__(self, origin: Sales, staged_df: DataFrame) -> None:
        super().__init__(origin.tables, origin)
        self._staged = staged_df

    def _joined(
        self,
        columns: Sequence[str],
        order_filter: Column,
        line_filter: Column,
        keep_orders: bool = False,
    ) -> DataFrame:
        is_matching_line = line_filter & F.col("id_item").isNotNull()
        df = self._staged.where(order_filter)
        if keep_orders:
            line_columns = [
                "id_item",
                "id_produto",
                *(column for column in columns if column in ORDER_LINES.field_names),
            ]
            df = df.where(is_matching_line | F.col(_ORDER_MARKER_COLUMN))
            df = df.withColumns(
                {
                    column: F.when(is_matching_line, F.col(column))
                    for column in line_columns
                }
            )
        else:
            df = df.where(is_matching_line)
        return df.select("id_pedido", "data", "id_item", "id_produto", *columns)
