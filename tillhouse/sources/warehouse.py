"""Table storage for the jobs: Parquet folders with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are durable, and a retried
append duplicates its rows. Spark therefore writes every change to a new folder, and a small
versioned manifest then lists the folders that make up the table. Readers use the latest
manifest, so they never see a failed write. This module never deletes data.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.model import LAYERS, REFINED, SPECS, TRUSTED, WAREHOUSE_TABLES
from tillhouse.operators.relational import filter_by_keys
from tillhouse.operators.sizing import scale_initial_partitions
from tillhouse.session import apply_session_defaults, scratch_root
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.parquet import ParquetFolder

# Name of the single part in a table that was last overwritten without partitioning.
DEFAULT_PARTITION = "all"

_PARTITION_COLUMN = "particao"
_SHARDS_PER_PARTITION = 16

# Serializes commits, because concurrent jobs append to the same log tables.
_MANIFEST_LOCK = threading.Lock()


class MissingTable(LookupError):
    """Raised when reading a table that has never been written."""


class PendingWrite(NamedTuple):
    """Data that has been written to disk but not yet committed to its table."""

    schema: StructType
    folder: str


class BatchId(NamedTuple):
    """Idempotency key for a write. Each writer's batch numbers increase from 0."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.number}"

    @property
    def next(self) -> BatchId:
        return BatchId(self.writer, self.number + 1)

    @property
    def names_so_far(self) -> list[str]:
        """The names of the writer's batches, up to and including this one."""
        return [BatchId(self.writer, number).name for number in range(self.number + 1)]


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


def partition_name(partition: Column) -> Column:
    """Convert a date or integer partition value to its stored partition name."""
    return F.coalesce(partition.cast("string"), F.lit("none"))


def collect_partitions(rows: DataFrame, partition: Column) -> list[str]:
    """Collect the distinct partition names in ``rows``. Tables are partitioned by month or a fixed bucket count."""
    return sorted(
        row[0] for row in rows.select(partition_name(partition)).distinct().collect()
    )


class StoredTable:
    """A table made of named parts (appended batches or partitions). Only one application may write at a time."""

    def __init__(self, spark: SparkSession, fs: HadoopFileSystem, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = fs
        self._last_read = (0, "{}")

    @property
    def version(self) -> int:
        """The number of commits made to the table."""
        return self._manifest().version

    @property
    def schema(self) -> StructType:
        return self.read([]).schema

    @property
    def parts(self) -> dict[str, str]:
        """A mapping from part name to data folder."""
        return self._manifest().parts

    def exists(self) -> bool:
        return self._files.exists(self._manifest_path(1))

    def last_batch(self, writer: str) -> BatchId:
        """Return the latest batch committed by ``writer``, numbered -1 if there is none."""
        return BatchId(writer, self._manifest().last_batches.get(writer, -1))

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return (
            batch is not None and self.last_batch(batch.writer).number >= batch.number
        )

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``parts``. Later writes don't affect the result."""
        manifest = self._manifest()
        if manifest.schema is None:
            raise MissingTable(f"{self.folder} has never been written")
        schema = StructType.fromJson(manifest.schema)
        selected_parts = manifest.parts if parts is None else set(parts)
        folders = [
            folder for name, folder in manifest.parts.items() if name in selected_parts
        ]
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def parts_holding(self, keys: DataFrame) -> list[str]:
        """Return the names of the parts that contain a row matching any of ``keys``."""
        key_locations = self.read().select(
            *keys.columns, F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        )
        folders_df = (
            key_locations.join(keys, keys.columns, "left_semi")
            .drop(*keys.columns)
            .distinct()
        )
        matched_folders = {row[0] for row in folders_df.collect()}
        return [
            name
            for name, folder in self.parts.items()
            if folder.rpartition("/")[2] in matched_folders
        ]

    def create(
        self, schema: StructType, initial_data: str | None = None
    ) -> StoredTable:
        """Create the table if it doesn't exist, either empty or referencing existing Parquet data in place."""
        if not self.exists():
            self._publish(schema, {"initial": initial_data} if initial_data else {})
        return self

    def append(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        instead_of: Iterable[str] = (),
    ) -> DataFrame:
        """Append ``rows`` as one part and return the stored rows, with missing columns filled with nulls.

        The parts listed in ``instead_of`` are removed in the same commit.
        """
        name = batch.name if batch else uuid.uuid4().hex
        if not self.holds(batch):
            schema, folder = self.draft(rows)
            self._publish(schema, {name: folder}, dropped=instead_of, batch=batch)
        return self.read([name])

    def draft(self, rows: DataFrame) -> PendingWrite:
        """Write ``rows`` for `adopt` to commit, so tables can be written concurrently and committed in order.

        Missing columns are filled with nulls, so a reader can infer the full table schema from any single file.
        """
        manifest = self._manifest()
        columns = StructType.fromJson(manifest.schema) if manifest.parts else []
        if missing_columns := [
            column for column in columns if column.name not in rows.columns
        ]:
            rows = rows.withColumns(
                {
                    column.name: F.lit(None).cast(column.dataType)
                    for column in missing_columns
                }
            )
        return PendingWrite(rows.schema, self._write(rows))

    def adopt(self, pending_write: PendingWrite, batch: BatchId) -> None:
        """Commit a pending write from `draft` as an append, unless ``batch`` is already committed."""
        if not self.holds(batch):
            self._publish(
                pending_write.schema, {batch.name: pending_write.folder}, batch=batch
            )

    def append_new(self, rows: DataFrame, key: str) -> None:
        """Append the distinct ``rows`` whose ``key`` is not already in the table."""
        existing_keys = filter_by_keys(self.read().select(key), rows.select(key))
        self.append(rows.distinct().join(existing_keys, key, "left_anti"))

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite the part ``name`` with ``rows`` and return the stored rows."""
        schema, folder = self.draft(rows)
        self._publish(schema, {name: folder}, dropped=[name])
        return self.read([name])

    def retire(self, name: str) -> None:
        """Remove the part ``name`` from the table, if present, without deleting its files."""
        if name in self.parts:
            self._publish(self.schema, {}, dropped=[name])

    def replace(
        self,
        rows: DataFrame,
        partition: Column | None = None,
        order: Sequence[str] = (),
        together: Sequence[str] = (),
    ) -> StoredTable:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Without ``partition``, all rows go to `DEFAULT_PARTITION`. Otherwise each file is sorted by ``order``, and rows
        in a partition with equal ``together`` values are colocated in one file, unless there are too many for one task.
        """
        if partition is None:
            parts = {DEFAULT_PARTITION: self._write(rows)}
        else:
            parts = self._write_partitions(rows, partition, order, together)
        self._publish(rows.schema, parts, dropped=self.parts)
        return self

    def replace_partitions(
        self,
        rows: DataFrame,
        partition: Column,
        names: Iterable[str],
        batch: BatchId | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions in ``names`` with ``rows``. Any that receive no rows become empty."""
        if not self.holds(batch):
            self._publish(
                rows.schema,
                self._write_partitions(rows, partition, order),
                dropped=names,
                batch=batch,
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders (old versions, failed or in-progress writes) for a retention policy."""
        referenced_folders = {
            folder.partition(f"/{_PARTITION_COLUMN}=")[0]
            for folder in self.parts.values()
        }
        data_folders = (
            f"{self.folder}/data/{name}"
            for name in self._files.names_in(f"{self.folder}/data")
        )
        return [folder for folder in data_folders if folder not in referenced_folders]

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{self.folder}/data/{uuid.uuid4().hex}"
        rows.write.parquet(folder, partitionBy=partition_by)
        return folder

    def _write_partitions(
        self,
        rows: DataFrame,
        partition: Column,
        order: Sequence[str],
        together: Sequence[str] = (),
    ) -> dict[str, str]:
        # Hash each partition into a few shards. Rebalancing coalesces small shards and splits large ones.
        shard = F.pmod(
            F.hash(*(together or rows.columns)), F.lit(_SHARDS_PER_PARTITION)
        )
        sharded_df = rows.withColumns(
            {_PARTITION_COLUMN: partition_name(partition), "_shard": shard}
        )
        rebalanced_df = sharded_df.hint("rebalance", _PARTITION_COLUMN, "_shard").drop(
            "_shard"
        )
        folder = self._write(
            rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *order),
            _PARTITION_COLUMN,
        )
        prefix = f"{_PARTITION_COLUMN}="
        partition_folders = (
            name for name in self._files.names_in(folder) if name.startswith(prefix)
        )
        return {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_folders
        }

    def _publish(
        self,
        schema: StructType,
        added: dict[str, str],
        dropped: Iterable[str] = (),
        batch: BatchId | None = None,
    ) -> None:
        with _MANIFEST_LOCK:
            manifest = self._manifest()
            for name in dropped:
                manifest.parts.pop(name, None)
            if conflicts := manifest.parts.keys() & added.keys():
                raise ValueError(
                    f"{self.folder} already has the parts {sorted(conflicts)}"
                )
            if manifest.parts and not _get_column_signatures(
                schema
            ) <= _get_column_signatures(StructType.fromJson(manifest.schema)):
                raise ValueError(
                    f"{schema.simpleString()} are not all columns of {self.folder}"
                )
            if not manifest.parts:
                manifest.schema = schema.toNullable().jsonValue()
            if batch:
                manifest.last_batches[batch.writer] = batch.number
            manifest.parts.update(added)
            manifest.version += 1
            self._files.create_text(
                self._manifest_path(manifest.version), json.dumps(asdict(manifest))
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:010d}.json"

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so a binary search from the cached one finds it."""
        cached_version, manifest_json = self._last_read
        low, high = cached_version, cached_version + 1
        while self._files.exists(self._manifest_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high)
                if self._files.exists(self._manifest_path(mid))
                else (low, mid)
            )
        if low > cached_version:
            _, manifest_json = self._last_read = low, self._files.read_text(
                self._manifest_path(low)
            )
        return _Manifest(**json.loads(manifest_json))


def _get_column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}


class Warehouse:
    """Tables organized into layers under one root folder. ``warehouse[name]`` reads a table from the data model."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        apply_session_defaults(spark)
        self.spark = spark
        self._files = HadoopFileSystem(spark, str(root))
        self.root = self._files.absolute(str(root))
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, or a new one in the shared scratch folder if no root is given."""
        return cls(spark, root or f"{scratch_root(spark)}/warehouse-{uuid.uuid4().hex}")

    def __getitem__(self, name: str) -> DataFrame:
        return scale_initial_partitions(self.table(SPECS[name].layer, name).read())

    def table(self, layer: str, name: str) -> StoredTable:
        folder = f"{self.root}/{layer}/{name}"
        return self._tables.setdefault(
            folder, StoredTable(self.spark, self._files, folder)
        )

    def trusted(self, name: str) -> StoredTable:
        return self.table(TRUSTED, name)

    def refined(self, name: str) -> StoredTable:
        return self.table(REFINED, name)

    def table_names(self, layer: str) -> list[str]:
        return [
            name
            for name in self._files.names_in(f"{self.root}/{layer}")
            if self.table(layer, name).exists()
        ]

    def create_layers(self, seed_source: ParquetFolder | None = None) -> Warehouse:
        """Create any layers and data model tables that don't exist yet.

        A table found in ``seed_source`` is initialized as a shallow clone. It references the source
        files, so no data is copied regardless of table size, and later writes don't modify them.
        """
        for layer in LAYERS:
            self._files.make_folder(f"{self.root}/{layer}")
        for spec in WAREHOUSE_TABLES:
            self.table(spec.layer, spec.name).create(
                spec.schema, seed_source and seed_source.find(spec.name)
            )
        return self
