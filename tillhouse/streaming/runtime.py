"""Shared streaming utilities: deduplication, micro-batch execution and incremental table updates.

Rows can arrive arbitrarily late, so no watermarks are used. Each write is keyed by its micro-batch
id and skipped if already committed, which makes replaying a batch after a restart idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.relational import filter_by_keys
from tillhouse.operators.staging import stage, staging_scope
from tillhouse.session import apply_session_defaults
from tillhouse.sources.warehouse import (
    BatchId,
    StoredTable,
    Warehouse,
    collect_partitions,
)

# Deduplication state grows with the stream, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of ``stream`` once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )
    return flagged_df.where("_new").drop("_new")


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream`` to ``process_batch``, resuming from the warehouse's checkpoint ``name``.

    The query stops after processing all available data, unless a ``trigger_interval`` such as
    '1 minute' is given. Batches are staged first so that ``process_batch`` can read them repeatedly
    and its queries are planned in the caller's session, where Spark can split skewed joins.
    """
    spark = warehouse.spark

    def stage_and_process(batch_df: DataFrame, batch_number: int) -> None:
        with staging_scope():
            process_batch(stage(batch_df, reader=spark), BatchId(name, batch_number))

    writer = stream.writeStream.outputMode("update").foreachBatch(stage_and_process)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK, _temporary_session_defaults(spark, _STATE_STORE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
        ).start()


@dataclass(frozen=True)
class IncrementalTable:
    """A partitioned, incrementally updated table. ``combine`` merges existing and new rows with the same schema."""

    table: StoredTable
    partition: Column
    combine: Callable[[DataFrame], DataFrame]

    def absorb(self, changes: DataFrame, batch: BatchId) -> list[str]:
        """Merge ``changes`` once per ``batch``. Rewrite only the affected partitions and return their names."""
        affected_partitions = collect_partitions(changes, self.partition)
        existing_df = self.table.create(changes.schema).read(affected_partitions)
        self.table.replace_partitions(
            self.combine(existing_df.unionByName(changes)),
            self.partition,
            affected_partitions,
            batch,
        )
        return affected_partitions


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table where each batch appends only its own rows, sorted by ``key``, to be merged with older rows on read.

    Compaction is tiered: every ``fan_in`` batches are compacted into one part, every ``fan_in`` of
    those into a larger one, and so on. This keeps both the part count and write amplification low.
    """

    table: StoredTable
    key: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def read(self) -> DataFrame:
        return self.combine(self.table.read())

    def absorb(self, changes: DataFrame, batch: BatchId) -> DataFrame:
        """Append ``changes`` once per ``batch`` and return the stored rows."""
        if not self.table.holds(batch):
            self._merge_parts_before(batch)
        return self.table.append(
            self.combine(changes).sortWithinPartitions(self.key), batch
        )

    def revisions(
        self, changes: DataFrame, batch: BatchId
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``changes`` with `absorb` and return staged before and after rows for the affected keys only."""
        appended_df = self.absorb(changes, batch)
        existing_df = self.table.read(self.table.parts.keys() - {batch.name})
        before_df = stage(
            self.combine(filter_by_keys(existing_df, appended_df.select(self.key)))
        )
        return before_df, (
            appended_df
            if before_df.isEmpty()
            else stage(self.combine(before_df.unionByName(appended_df)))
        )

    def _merge_parts_before(self, batch: BatchId) -> None:
        span = 1
        while batch.number and batch.number % (span * self.fan_in) == 0:
            span *= self.fan_in
        # A part's name ends in the number of its last batch.
        parts_to_compact = [
            name
            for name in self.table.parts
            if int(name.rpartition("-")[2]) >= batch.number - span
        ]
        if len(parts_to_compact) > 1:
            merged_df = self.combine(self.table.read(parts_to_compact))
            sorted_df = merged_df.repartitionByRange(
                self.key, F.hash(*merged_df.columns)
            ).sortWithinPartitions(self.key)
            self.table.append(
                sorted_df,
                BatchId("merged", batch.number - 1),
                instead_of=parts_to_compact,
            )


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are unset. A query clones the session on start, so it retains them."""
    applied_keys = apply_session_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
