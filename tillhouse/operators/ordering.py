"""Order-dependent operations that avoid sorting a whole table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizing import find_hot_keys
from tillhouse.operators.staging import stage
from tillhouse.session import apply_session_defaults
from tillhouse.sources.literal import create_literal_df

_SLICE = "_slice"
_POSITION = "_position"


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, adding each row's partition id and position.

    Spark resamples the range boundaries on every evaluation, so the result is staged to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order``, which must uniquely identify each row.

    Each partition is numbered independently. Only one summary row per partition is collected to the driver.
    """
    partitioned = _range_partition(df, order)
    offsets = []
    for partition_id, min_position, row_count in sorted(
        partitioned.groupBy(_SLICE).agg(F.min(_POSITION), F.count("*")).collect()
    ):
        offsets.append((partition_id, start - min_position))
        start += row_count
    with_offsets = partitioned.join(
        create_literal_df(df.sparkSession, offsets, f"{_SLICE} int, _shift bigint"),
        _SLICE,
    )
    return with_offsets.withColumn(output_col, F.col(_POSITION) + F.col("_shift")).drop(
        _SLICE, _POSITION, "_shift"
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """Per-key window operations that tolerate data skew.

    ``light`` holds the rows of regular keys, usually all of them, and uses a standard window. ``heavy`` holds
    the range-partitioned rows of hot keys; only their boundary rows or partial aggregates go to a single task.
    """

    key: str
    order: Sequence[str]
    light: DataFrame
    heavy: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order: Sequence[str], hot_keys: list | None = None
    ) -> SkewAwareWindow:
        """Create a window over ``df`` partitioned by a non-null ``key``. ``order`` must be unique within each key.

        Pass ``hot_keys`` if they are already known or cheaper to detect elsewhere, such as in the raw source of ``df``.
        """
        apply_session_defaults(df.sparkSession)
        hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(key, order, df, None)
        is_hot_key = F.col(key).isin(hot_keys)
        return cls(
            key,
            order,
            df.where(~is_hot_key),
            _range_partition(df.where(is_hot_key), [key, *order]).drop(_POSITION),
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.light
            if self.heavy is None
            else self.light.unionByName(self.heavy.drop(_SLICE))
        )

    def where(self, condition: Column) -> SkewAwareWindow:
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> SkewAwareWindow:
        return self._each(lambda df: df.withColumns(columns))

    def with_previous(self, output_col: str, value: Column | str) -> SkewAwareWindow:
        """Add ``value`` from the previous row (lag), or null for the first row of each key."""
        return self._with_neighbour(output_col, value, 1)

    def with_next(self, output_col: str, value: Column | str) -> SkewAwareWindow:
        """Add ``value`` from the next row (lead), or null for the last row of each key."""
        return self._with_neighbour(output_col, value, -1)

    def with_totals(self, **aggregates: Column) -> SkewAwareWindow:
        """Add aggregates computed over all rows of each key."""
        key_window = Window.partitionBy(self.key)

        def add_totals_by_window(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: agg_expr.over(key_window)
                    for name, agg_expr in aggregates.items()
                }
            )

        def add_totals_by_join(df: DataFrame) -> DataFrame:
            totals = df.groupBy(self.key).agg(
                *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
            )
            # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
            return df.join(F.broadcast(totals), self.key)

        return self._each(add_totals_by_window, add_totals_by_join)

    def _with_neighbour(
        self, output_col: str, value: Column | str, offset: int
    ) -> SkewAwareWindow:
        key_window = Window.partitionBy(self.key).orderBy(*self.order)
        partition_window = Window.partitionBy(self.key, _SLICE).orderBy(*self.order)

        def add_lag(df: DataFrame) -> DataFrame:
            return df.withColumn(output_col, F.lag(value, offset).over(key_window))

        def add_lag_across_partitions(df: DataFrame) -> DataFrame:
            # A row at a partition boundary takes its value from the opposite boundary of the adjacent partition.
            flagged = df.withColumns(
                {
                    output_col: F.lag(value, offset).over(partition_window),
                    "_seeks": F.lag(_SLICE, offset).over(partition_window).isNull(),
                    "_sought": F.lag(_SLICE, -offset).over(partition_window).isNull(),
                }
            )
            needs_lookup = F.col("_seeks")
            boundary_rows = add_lag(flagged.where(needs_lookup | F.col("_sought")))
            return (
                flagged.where(~needs_lookup)
                .unionByName(boundary_rows.where(needs_lookup))
                .drop("_seeks", "_sought")
            )

        return self._each(add_lag, add_lag_across_partitions)

    def _each(
        self,
        transform: Callable[[DataFrame], DataFrame],
        hot_key_transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> SkewAwareWindow:
        hot_key_rows = (
            None if self.heavy is None else (hot_key_transform or transform)(self.heavy)
        )
        return replace(self, light=transform(self.light), heavy=hot_key_rows)
