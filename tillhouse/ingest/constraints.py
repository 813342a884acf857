"""Enforce foreign key, primary key and unique constraints on parsed records before they are written.

Records are staged once. The constraint checks read only the key columns, compare distinct keys,
and stage the IDs of rejected records. There are usually few of these, in which case Spark
broadcasts them and the full records are never shuffled.

Scans of existing tables are limited to the delivery's key range. IDs increase over time, so this
skips most historical data. When the range is wide, as it always is for pseudonyms, an approximate
membership filter on the incoming keys drops nearly all non-matching keys before the shuffle.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_of
from tillhouse.governance.pseudonyms import pseudonymize
from tillhouse.ingest.records import (
    DUPLICATE,
    REJECTION_REASON,
    RECORD_ID,
    UNKNOWN_PARENT,
    is_valid_record,
)
from tillhouse.model import CUSTOMERS, PSEUDONYMS, ForeignKey, TableSpec
from tillhouse.operators.hierarchy import ancestors
from tillhouse.operators.relational import join_groups, union_all
from tillhouse.operators.sieve import sifted
from tillhouse.operators.sizing import can_broadcast, can_broadcast_keys
from tillhouse.operators.staging import stage
from tillhouse.sources.parquet import TableSource
from tillhouse.sources.warehouse import Warehouse

# Every customer has a standard pseudonym, whether or not one was delivered for them.
STANDARD_PSEUDONYMS = "cliente_hash"

_LOOKUP_RESULT = "_finding"


@dataclass(frozen=True)
class Delivery:
    """An incoming batch for one table: staged ``records``, row ``count``, and each key column's min and max."""

    records: DataFrame
    count: int
    spans: dict[str, list]

    @classmethod
    def staged(
        cls, parsed_df: DataFrame, spec: TableSpec, staging_dir: str | None = None
    ) -> Delivery:
        """Stage ``parsed_df`` and compute its row count and key ranges."""
        records_df = stage(parsed_df, staging_dir)
        key_columns = _get_key_columns(spec)
        # An Observation would avoid this job, but Spark 4.1 can't serialize a session's ML models after using one.
        count, *key_ranges = records_df.agg(
            F.count("*"),
            *(F.array(F.min(column), F.max(column)) for column in key_columns),
        ).first()
        return cls(records_df, count, dict(zip(key_columns, key_ranges)))

    def stored_keys(self, existing_keys_df: DataFrame) -> DataFrame:
        """Return the distinct incoming keys that are present in ``existing_keys_df``."""
        key_columns = existing_keys_df.columns
        incoming_keys_df = self.records.select(*key_columns)
        if self._is_small:
            matched_df = self._in_range(existing_keys_df).join(
                F.broadcast(incoming_keys_df), key_columns, "left_semi"
            )
        else:
            matched_df = self._candidates(existing_keys_df).join(
                incoming_keys_df.distinct(), key_columns, "left_semi"
            )
        return self.as_findings(
            matched_df.distinct().withColumn(_LOOKUP_RESULT, F.lit(True))
        )

    def missing_keys(self, existing_keys_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return a lookup table and a post-join predicate that flags keys missing from ``existing_keys_df``.

        When both sides are large, nearly all keys match, so only the missing ones are joined back to the records.
        """
        key_columns = existing_keys_df.columns
        is_missing = F.col(*key_columns).isNotNull() & F.col(_LOOKUP_RESULT).isNull()
        if self._is_small:
            return self.stored_keys(existing_keys_df), is_missing
        candidates_df = (
            self._candidates(existing_keys_df)
            .distinct()
            .withColumn(_LOOKUP_RESULT, F.lit(True))
        )
        if can_broadcast(existing_keys_df):
            return candidates_df, is_missing
        # Use a left outer join because Spark would push an anti join down below `distinct`.
        missing_df = (
            self.records.select(*key_columns)
            .dropna()
            .distinct()
            .join(candidates_df, key_columns, "left")
            .where(F.isnull(_LOOKUP_RESULT))
        )
        return missing_df.withColumn(_LOOKUP_RESULT, F.lit(True)), F.col(_LOOKUP_RESULT)

    def as_findings(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``lookup_df`` (at most one row per record) if the delivery is small."""
        return F.broadcast(lookup_df) if self._is_small else lookup_df

    def _in_range(self, existing_keys_df: DataFrame) -> DataFrame:
        return existing_keys_df.where(
            all_of(
                F.col(column).between(*self.spans[column])
                for column in existing_keys_df.columns
            )
        )

    def _candidates(self, existing_keys_df: DataFrame) -> DataFrame:
        """Prefilter existing keys to possible matches. Small key sets skip the membership filter, which costs a scan."""
        in_range_df = self._in_range(existing_keys_df)
        incoming_keys_df = self.records.select(*existing_keys_df.columns)
        return (
            in_range_df
            if can_broadcast(existing_keys_df)
            else sifted(in_range_df, incoming_keys_df, self.count)
        )

    @cached_property
    def _is_small(self) -> bool:
        return can_broadcast_keys(self.records.sparkSession, self.count)


def with_standard_pseudonyms(warehouse: Warehouse) -> ChainMap:
    """Return the warehouse tables plus `STANDARD_PSEUDONYMS`. Each part of the customer table is hashed only once."""
    customers_table, pseudonyms_table = (
        warehouse.table(CUSTOMERS.layer, name)
        for name in (CUSTOMERS.name, STANDARD_PSEUDONYMS)
    )
    customer_parts = customers_table.parts
    processed_parts = pseudonyms_table.create(PSEUDONYMS.schema).parts
    for name, folder in customer_parts.items():
        if folder not in processed_parts:
            pseudonyms_table.put(folder, pseudonymize(customers_table.read([name])))
    return ChainMap(
        {STANDARD_PSEUDONYMS: pseudonyms_table.read(customer_parts.values())}, warehouse
    )


def enforce_key_constraints(
    delivery: Delivery,
    spec: TableSpec,
    tables: TableSource,
    repeats_allowed: bool = False,
) -> DataFrame:
    """Return all incoming records, adding a rejection reason to otherwise valid ones that violate a key constraint.

    Every non-null foreign key must reference a parent in ``tables``. Unless ``repeats_allowed`` is set,
    primary and unique keys must not already exist in the target table or in an earlier accepted record.
    """
    keys_df = delivery.records.where(is_valid_record()).select(
        RECORD_ID, REJECTION_REASON, *_get_key_columns(spec)
    )
    self_referencing_keys = [
        key for key in spec.foreign_keys if key.parent == spec.name
    ]
    for key in spec.foreign_keys:
        if key not in self_referencing_keys:
            keys_df = _reject_violations(
                keys_df,
                *delivery.missing_keys(_get_parent_keys(tables, key)),
                UNKNOWN_PARENT,
            )

    unique_keys = (
        []
        if repeats_allowed
        else [list(spec.key), *([column] for column in spec.unique)]
    )
    pre_dedup_df = keys_df
    for key in unique_keys:
        keys_df = _reject_violations(
            keys_df,
            delivery.stored_keys(tables[spec.name].select(*key)),
            F.col(_LOOKUP_RESULT),
            DUPLICATE,
        )
    for key in unique_keys:
        # In a hierarchy, acceptance depends on which record is the parent, so use the first valid record per key.
        first_occurrences_df = delivery.as_findings(
            _find_first_per_duplicate_key(
                pre_dedup_df if self_referencing_keys else keys_df, key
            )
        )
        keys_df = _reject_violations(
            keys_df,
            first_occurrences_df,
            F.col(RECORD_ID) > F.col(_LOOKUP_RESULT),
            DUPLICATE,
        )
    for key in self_referencing_keys:
        keys_df = stage(keys_df)
        keys_df = _reject_violations(
            keys_df,
            _find_unrooted_nodes(
                keys_df.where(is_valid_record()), tables[spec.name], key
            ),
            F.col(_LOOKUP_RESULT),
            UNKNOWN_PARENT,
        )

    rejected_df = stage(
        keys_df.where(~is_valid_record()).select(
            RECORD_ID, F.col(REJECTION_REASON).alias(_LOOKUP_RESULT)
        )
    )
    joined_df = delivery.records.join(rejected_df, RECORD_ID, "left")
    return joined_df.withColumn(
        REJECTION_REASON, F.coalesce(REJECTION_REASON, _LOOKUP_RESULT)
    ).drop(_LOOKUP_RESULT)


def _get_key_columns(spec: TableSpec) -> list[str]:
    return list(
        dict.fromkeys(
            [*spec.key, *spec.unique, *(key.column for key in spec.foreign_keys)]
        )
    )


def _get_parent_keys(tables: TableSource, foreign_key: ForeignKey) -> DataFrame:
    parent_tables = [foreign_key.parent] + [STANDARD_PSEUDONYMS] * (
        foreign_key.parent == PSEUDONYMS.name
    )
    return union_all(
        tables[name].select(foreign_key.parent_column) for name in parent_tables
    ).toDF(foreign_key.column)


def _find_first_per_duplicate_key(keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each ``key`` value shared by multiple valid records, with the ID of its first occurrence."""
    valid_df = keys_df.where(is_valid_record()).dropna(subset=key)
    key_counts_df = valid_df.groupBy(*key).agg(
        F.min(RECORD_ID).alias(_LOOKUP_RESULT), F.count("*").alias("_claims")
    )
    return key_counts_df.where(F.col("_claims") > 1).drop("_claims")


def _find_unrooted_nodes(
    incoming_df: DataFrame, existing_df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Flag incoming nodes that are orphaned or part of a cycle, along with their incoming descendants.

    An existing node counts as a valid parent even if it is itself orphaned or part of a cycle.
    """
    node_column = foreign_key.parent_column
    parent_column = foreign_key.column
    nodes_df = stage(
        union_all(
            [
                existing_df.select(
                    node_column, parent_column, F.lit(True).alias("is_stored")
                ),
                incoming_df.select(node_column, parent_column),
            ]
        )
    )
    ancestors_df = ancestors(nodes_df, node_column, parent_column).join(
        nodes_df.withColumnRenamed(node_column, "ancestor"), "ancestor"
    )
    is_in_cycle = F.bool_or(F.col(parent_column) == F.col(node_column))
    is_orphan = (F.max("steps") == 0) & (F.count(parent_column) > 0)
    node_status_df = ancestors_df.groupBy(F.col(node_column).alias("ancestor")).agg(
        (is_in_cycle | is_orphan).alias("is_broken")
    )
    ancestors_by_node = (
        join_groups(ancestors_df, node_status_df, ["ancestor"])
        .where(F.col("is_stored") | F.col("is_broken"))
        .groupBy(node_column)
    )
    return ancestors_by_node.agg(
        F.min_by(F.col("is_stored").isNull(), "steps").alias(_LOOKUP_RESULT)
    )


def _reject_violations(
    keys_df: DataFrame, lookup_df: DataFrame, is_violation: Column, reason: str
) -> DataFrame:
    """Join ``lookup_df`` by key and set ``reason`` on records matching ``is_violation``, keeping any existing reason."""
    joined_df = join_groups(
        keys_df, lookup_df, lookup_df.drop(_LOOKUP_RESULT).columns, "left"
    )
    return joined_df.withColumn(
        REJECTION_REASON, F.coalesce(REJECTION_REASON, F.when(is_violation, reason))
    ).drop(_LOOKUP_RESULT)
