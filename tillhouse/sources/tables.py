"""Versioned Parquet tables using the write-audit-publish pattern.

Overwriting Parquet in place deletes the old data before the new data is committed. Instead, new
data goes to a new ``version=<n>`` folder, and the catalog is updated once the write completes. A
manifest in that folder marks it as published and lets later sessions find the table without a
persistent metastore. The manifest also stores commit metadata (``note``), so a job's progress is
committed atomically with its data.

Use :class:`MultiTableCommit` to publish several tables atomically.

Each table supports one writer at a time. Obsolete folders are retained because readers may still
be using them; :meth:`Table.unused_folders` lists them for a retention job.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import conform, with_defaults
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.parquet import COMPACT_WRITE_OPTIONS, unsorted_writes
from tillhouse.runtime.threads import map_concurrently
from tillhouse.sources import catalog

_VERSION_PREFIX = "version="
_MANIFEST_FILE = "_published.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMetadata = Mapping[str, Any]

# Version folders written by this process, which are the only ones it may delete.
_written_here: set[str] = set()


@dataclass(frozen=True)
class MultiTableCommit:
    """Hides new table versions until a single commit marker makes them all visible atomically.

    Attributes:
        folder: location of the commit markers.
        name: the commit that writes belong to, whose pending versions are visible to its writer.
            If None, writes are visible as soon as published and only committed versions are read.
    """

    folder: Folder
    name: str | None = None

    def is_open(self, name: str | None) -> bool:
        return name is None or (self.folder / f"released-{name}").exists()

    def open(self) -> None:
        self.folder.create_text(f"released-{self.name}", "")


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata for one table version. ``partitions`` maps partition folders to their version."""

    number: int
    schema: dict | None
    partition_by: str | None = None
    partitions: dict[str, int] = field(default_factory=dict)
    note: dict = field(default_factory=dict)
    gate: str | None = None


@dataclass(frozen=True)
class Database:
    """A Spark database stored under one folder and created lazily with its first table."""

    name: str
    folder: Folder
    gate: MultiTableCommit = field(compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def table(self, name: str) -> Table:
        return Table(self, name)

    def tables(self) -> list[Table]:
        """List the published tables found in storage."""
        return [
            table for table in map(self.table, self.folder.children()) if table.exists()
        ]

    def copy_from(self, source_db: str) -> None:
        """Deep-copy all tables from a catalog database and drop any tables not in the source."""
        table_names = catalog.list_tables(self.spark, source_db)

        def copy_table(name: str) -> None:
            self.table(name).replace(catalog.read_table(self.spark, source_db, name))

        map_concurrently(self.spark, copy_table, table_names)
        for table in self.tables():
            if table.name not in table_names:
                table.drop()


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table whose previous version stays readable if a write fails."""

    database: Database
    name: str

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def folder(self) -> Folder:
        return self.database.folder / self.name

    def exists(self) -> bool:
        return self._latest() is not None

    def version(self) -> int:
        """Return the version number, which increases on each publish; 0 if there is no table."""
        manifest = self._latest()
        return manifest.number if manifest else 0

    def note(self) -> dict[str, Any]:
        """Return the current version's commit metadata; empty if there is no table."""
        manifest = self._latest()
        return manifest.note if manifest else {}

    def partition_column(self) -> str | None:
        return self._current().partition_by

    def partition_values(self) -> list[str | None]:
        """Return the table's partition values as strings, with None for the null partition."""
        return [_parse_partition_value(folder) for folder in self._current().partitions]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later changes to the table."""
        return self._read(self._current())

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self._publish(
            _VersionManifest(self._next_version(), schema.jsonValue(), partition_by)
        )

    def create_if_missing(
        self, schema: StructType, partition_by: str | None = None
    ) -> None:
        if not self.exists():
            self.create(schema, partition_by)

    def draft(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        note: CommitMetadata | None = None,
    ) -> StagedVersion:
        """Stage new data and commit metadata without publishing them."""
        version, partitions = self._write(df, partition_by)
        schema = df.schema.jsonValue()
        return StagedVersion(
            self,
            _VersionManifest(
                version, schema, partition_by, partitions, dict(note or {})
            ),
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        note: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite all data and commit metadata, and return the stored rows."""
        staged = self.draft(df, partition_by, note)
        staged.publish()
        return staged.read()

    def draft_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        values: Iterable,
        note: CommitMetadata | None = None,
    ) -> StagedVersion:
        """Stage an overwrite of the partitions in ``values`` and any others present in ``df``.

        All other partitions are left untouched, and ``note`` is merged into the commit metadata.
        """
        previous = self._latest() or _VersionManifest(
            0, df.schema.jsonValue(), partition_by
        )
        if previous.partition_by != partition_by:
            raise ValueError(f"{self.name} is not partitioned by {partition_by}")
        schema = StructType.fromJson(previous.schema)
        version, written = self._write(
            conform(df.select(*schema.names), schema), partition_by
        )
        replaced_values = {_format_partition_value(value) for value in values}
        retained = {
            folder: data_version
            for folder, data_version in previous.partitions.items()
            if _parse_partition_value(folder) not in replaced_values
        }
        metadata = {**previous.note, **(note or {})}
        return StagedVersion(
            self,
            _VersionManifest(
                version, previous.schema, partition_by, retained | written, metadata
            ),
        )

    def annotate(self, note: CommitMetadata) -> None:
        """Merge ``note`` into a partitioned table's commit metadata without rewriting data."""
        current = self._current()
        if not current.partition_by:
            raise ValueError(f"{self.name} is not partitioned")
        self._publish(
            replace(current, number=self._next_version(), note={**current.note, **note})
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by position and casting them to the table schema."""
        current = self._current()
        if current.partition_by:
            raise ValueError(
                f"{self.name} is partitioned; write whole partitions instead"
            )
        typed_df = conform(df, StructType.fromJson(current.schema))
        folder = self._version_folder(current.number)
        typed_df.write.options(**COMPACT_WRITE_OPTIONS).mode("append").parquet(
            folder.path
        )
        self._register(current)

    def append_by_name(self, df: DataFrame, load_time: datetime | None = None) -> None:
        """Append rows, matching columns by name and filling missing columns with defaults."""
        self.append(
            with_defaults(df, StructType.fromJson(self._current().schema), load_time)
        )

    def truncate(self) -> None:
        """Remove all rows, keeping the schema."""
        current = self._current()
        self._publish(
            _VersionManifest(self._next_version(), current.schema, current.partition_by)
        )

    def drop(self) -> None:
        """Mark the table as dropped in storage and remove it from the catalog."""
        self._publish(_VersionManifest(self._next_version(), schema=None))

    def attach(self) -> None:
        """Register the table in this session's catalog."""
        self._register(self._current())

    def unused_folders(self) -> list[str]:
        """List old version and partition folders that the current version does not reference."""
        current, unused = self._current(), []
        for version in self._versions():
            folder = self._version_folder(version)
            referenced = {
                name
                for name, data_version in current.partitions.items()
                if data_version == version
            }
            if referenced:
                names = folder.children(f"{current.partition_by}=")
                unused += [
                    (folder / name).path for name in names if name not in referenced
                ]
            elif version < current.number:
                unused.append(folder.path)
        return unused

    def remove_own_unused_folders(self) -> list[str]:
        """Delete unused folders written by this process and return the remaining unused paths."""
        skipped_paths = []
        for path in self.unused_folders():
            if {path, path.rpartition("/")[0]} & _written_here:
                folder = Folder(self.spark, path)
                folder.file_system.delete(folder.hadoop_path, True)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def _versions(self) -> list[int]:
        names = self.folder.children(_VERSION_PREFIX)
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"{_VERSION_PREFIX}{version}"

    def _next_version(self) -> int:
        return max(self._versions(), default=0) + 1

    def _latest(self) -> _VersionManifest | None:
        commit = self.database.gate
        for version in reversed(self._versions()):
            manifest_json = self._version_folder(version).read_text(_MANIFEST_FILE)
            manifest = manifest_json and _VersionManifest(**json.loads(manifest_json))
            if manifest and (
                manifest.gate == commit.name or commit.is_open(manifest.gate)
            ):
                return manifest if manifest.schema else None
        return None

    def _current(self) -> _VersionManifest:
        manifest = self._latest()
        if manifest is None:
            raise LookupError(f"no table has been published in {self.folder.path}")
        return manifest

    def _partition_paths(self, manifest: _VersionManifest) -> dict[str | None, str]:
        return {
            _parse_partition_value(folder): (
                self._version_folder(version) / folder
            ).path
            for folder, version in manifest.partitions.items()
        }

    def _read(self, manifest: _VersionManifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.schema(schema)
        if not manifest.partitions:
            return reader.parquet(self._version_folder(manifest.number).path)
        paths = self._partition_paths(manifest).values()
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _write(
        self, df: DataFrame, partition_by: str | None
    ) -> tuple[int, dict[str, int]]:
        """Write an unpublished version and return its number and partition folders."""
        version = self._next_version()
        folder = self._version_folder(version)
        with unsorted_writes(df.sparkSession) if partition_by else nullcontext():
            df.write.options(**COMPACT_WRITE_OPTIONS).parquet(
                folder.path, partitionBy=partition_by
            )
        _written_here.add(folder.path)
        partition_folders = folder.children(f"{partition_by}=") if partition_by else []
        return version, dict.fromkeys(partition_folders, version)

    def _publish(self, manifest: _VersionManifest) -> None:
        commit = self.database.gate
        manifest_json = json.dumps(asdict(replace(manifest, gate=commit.name)))
        self._version_folder(manifest.number).create_text(_MANIFEST_FILE, manifest_json)
        if commit.is_open(commit.name):
            self._register(manifest)

    def _register(self, manifest: _VersionManifest) -> None:
        database = self.database
        catalog.create_database(self.spark, database.name, database.folder.path)
        catalog.drop_external_table(self.spark, database.name, self.name)
        if manifest.schema:
            catalog.register_table(
                self.spark,
                database.name,
                self.name,
                StructType.fromJson(manifest.schema),
                self._version_folder(manifest.number).path,
                manifest.partition_by,
                self._partition_paths(manifest),
            )


@dataclass(frozen=True)
class StagedVersion:
    """A table version that has been written but is not yet visible to readers."""

    table: Table
    version: _VersionManifest

    def read(self) -> DataFrame:
        return self.table._read(self.version)

    def publish(self) -> None:
        self.table._publish(self.version)


def _parse_partition_value(folder: str) -> str | None:
    text = folder.partition("=")[2]
    return None if text == _NULL_PARTITION else unquote(text)


def _format_partition_value(value: object) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)
