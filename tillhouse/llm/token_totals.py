"""Token totals per source, language and tokenizer version, updated incrementally from batches of changes.

Only changed texts are tokenized. Each batch is written to a ledger as signed deltas that retract a document's
previous counts and add its new ones. The deltas are then aggregated into the stored totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.llm.expressions import clean_text
from tillhouse.llm.joins import join_by_id
from tillhouse.llm.token_counting import Tokenizer
from tillhouse.operators.staging import stage, staging_scope
from tillhouse.sources.warehouse import BatchId, Warehouse

GROUP = ("source", "lang", "tokenizer")
_BASE_MEASURES = ("documents", "tokens", "bytes")
_CHANGE_TYPES = ("inserted", "revised", "deleted")
_MEASURES = (
    *_BASE_MEASURES,
    *(f"{change_type}_tokens" for change_type in _CHANGE_TYPES),
)
_WRITER = "changes"


class TokenTotals:
    """Token totals and their ledger, stored under ``directory``, or in the shared scratch directory if it is None."""

    def __init__(
        self,
        spark: SparkSession,
        directory: str | None,
        tokenizers: Sequence[Tokenizer],
    ) -> None:
        if not tokenizers or len({tokenizer.version for tokenizer in tokenizers}) < len(
            tokenizers
        ):
            raise ValueError("give at least one tokenizer, and no version twice")
        self._tokenizers = tokenizers
        warehouse = Warehouse.at(spark, directory)
        self._ledger = warehouse.table("tokens", "ledger").create(
            _schema([*GROUP, "change"], ["doc_id", *_BASE_MEASURES])
        )
        self._totals = warehouse.table("tokens", "totals").create(
            _schema(GROUP, _MEASURES)
        )

    @property
    def next_batch(self) -> int:
        return self._totals.last_batch(_WRITER).next.number

    def read(self) -> DataFrame:
        """Return ``documents``, ``tokens`` and UTF-8 ``bytes`` per `GROUP`, including null sources and languages.

        ``inserted_tokens``, ``revised_tokens`` and ``deleted_tokens`` are the signed sums per change type, and
        add up to ``tokens``. A group with no remaining documents is retained with zero counts.
        """
        return self._totals.read().select(*GROUP, *_MEASURES)

    @staging_scope()
    def commit(self, changes: DataFrame, batch_number: int) -> None:
        """Apply a batch of changes, numbered consecutively from 0. Also usable as a ``foreachBatch`` callback.

        Each row of ``changes`` upserts the full ``text``, ``source`` and ``lang`` of a ``doc_id``, or deletes it if
        the optional ``deleted`` column is true. Its counts under other tokenizer versions are also retracted.

        Commits are idempotent: replaying a committed batch is a no-op, and retrying an interrupted one completes it.
        Rows are deduplicated by id, keeping the highest value of the optional ``revision`` column; ties prefer a
        deletion, then the longer text. Deleting an unknown id is a no-op. A null text has zero tokens. Rows with a
        null id are all inserted and can't be changed later. Other columns are ignored, as are a non-boolean
        ``deleted`` and a non-numeric ``revision``.
        """
        batch_id = BatchId(_WRITER, batch_number)
        if self._totals.holds(batch_id):
            return
        if batch_number != self.next_batch:
            raise ValueError(
                f"batch {self.next_batch} must be committed before batch {batch_number}"
            )
        if not self._ledger.holds(batch_id):
            self._ledger.append(
                self._entries(stage(self._counted(changes))).sortWithinPartitions(
                    "doc_id"
                ),
                batch_id,
            )
        deltas = self._ledger.read([batch_id.name]).withColumns(
            {
                f"{change_type}_tokens": F.when(
                    F.col("change") == change_type, F.col("tokens")
                ).otherwise(0)
                for change_type in _CHANGE_TYPES
            }
        )
        totals = (
            deltas.select(*GROUP, *_MEASURES)
            .unionByName(self.read())
            .groupBy(*GROUP)
            .agg(*_sums(_MEASURES))
        )
        self._totals.append(totals, batch_id, instead_of=self._totals.parts)

    def _counted(self, changes: DataFrame) -> DataFrame:
        """Count tokens and return each change's ``doc_id`` and target ``state``, with fields in precedence order."""
        return changes.select(
            F.col("doc_id").cast("long"),
            F.struct(
                _column_or_default(changes, "revision", NumericType, F.lit(0)).alias(
                    "revision"
                ),
                _column_or_default(changes, "deleted", BooleanType, F.lit(False)).alias(
                    "deleted"
                ),
                F.octet_length(clean_text()).cast("long").alias("bytes"),
                F.array(
                    *(tokenizer.count(clean_text()) for tokenizer in self._tokenizers)
                ).alias("counts"),
                F.col("source").cast("string").alias("source"),
                F.col("lang").cast("string").alias("lang"),
            ).alias("state"),
        )

    def _entries(self, doc_states: DataFrame) -> DataFrame:
        """Build the batch's signed ledger entries, omitting those whose deltas are all zero."""
        has_id = F.col("doc_id").isNotNull()
        latest = (
            doc_states.where(has_id)
            .groupBy("doc_id")
            .agg(F.max("state").alias("state"))
        )
        upserts = (
            latest.unionByName(doc_states.where(~has_id))
            .where(~F.col("state.deleted"))
            .select("doc_id", "state.*")
        )
        versions = F.lit([tokenizer.version for tokenizer in self._tokenizers])
        additions = upserts.select(
            "doc_id",
            "source",
            "lang",
            "bytes",
            F.lit(1).alias("documents"),
            F.explode(F.map_from_arrays(versions, "counts")).alias(
                "tokenizer", "tokens"
            ),
        )
        retractions = self._balances(doc_states.select("doc_id")).withColumns(
            {name: -F.col(name) for name in _BASE_MEASURES}
        )

        doc_delta = F.col("documents")
        deltas = (
            additions.unionByName(retractions)
            .groupBy("doc_id", *GROUP)
            .agg(
                *_sums(_BASE_MEASURES),
                F.bool_or(doc_delta < 0).alias("was"),
                F.bool_or(doc_delta > 0).alias("is"),
            )
        )
        existed_before, exists_now = (
            F.bool_or(name).over(Window.partitionBy("doc_id", "tokenizer"))
            for name in ("was", "is")
        )
        classified = deltas.withColumn(
            "change",
            F.when(~existed_before, "inserted")
            .when(exists_now, "revised")
            .otherwise("deleted"),
        )
        return classified.where(F.greatest(*map(F.abs, _BASE_MEASURES)) > 0).drop(
            "was", "is"
        )

    def _balances(self, doc_ids: DataFrame) -> DataFrame:
        """Return the current counts for ``doc_ids``, pushing their range down to the scan and summing only their entries."""
        min_id, max_id = doc_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        entries = self._ledger.read().where(F.col("doc_id").between(min_id, max_id))
        matched_entries = join_by_id(entries, doc_ids.distinct(), "left_semi")
        return (
            matched_entries.groupBy("doc_id", *GROUP)
            .agg(*_sums(_BASE_MEASURES))
            .where(F.col("documents") != 0)
        )


def _column_or_default(
    df: DataFrame, name: str, expected_type: type[DataType], default: Column
) -> Column:
    has_valid_column = name in df.columns and isinstance(
        df.schema[name].dataType, expected_type
    )
    return F.coalesce(name, default) if has_valid_column else default


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _schema(string_columns: Sequence[str], long_columns: Sequence[str]) -> StructType:
    column_types = dict.fromkeys(string_columns, StringType()) | dict.fromkeys(
        long_columns, LongType()
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
