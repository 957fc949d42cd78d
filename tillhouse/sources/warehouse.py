"""Warehouse layers and their storage locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from tillhouse.model.specs import Entity
from tillhouse.operators.lookups import Lookup
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import new_scratch_folder
from tillhouse.runtime.threads import map_concurrently
from tillhouse.sources.extracts import extract_name
from tillhouse.sources.landing import LandingArea
from tillhouse.sources.layouts import KeyPartitionedTable
from tillhouse.sources.tables import Database, MultiTableCommit, Table

_LANDING = "landing"
_EXTRACTS = "extracts"
_STREAMS = "streams"
_BUILDS = "builds"


class Warehouse:
    """Provides access to all tables and files that jobs store under one root folder.

    Each layer is a Spark database named ``<name>_<layer>``. The default name is derived from the
    root path. The object is stateless, so any session can open the same root and resume work.

    Attributes:
        source: a typed copy of the source system's tables.
        staging: loaded extracts, typed but otherwise unchanged.
        work: validated rows with their parents' surrogate keys.
        target: the dimension, sales fact and bridge tables.
        quarantine: rejected rows and lines, with the rejection reason.
        reports: reporting tables published for analysts.
        models: trained models and their predictions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        gate: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.name = (
            name
            or f"tillhouse_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        self.gate = MultiTableCommit(self.builds, gate)
        self.source = self.layer("source")
        self.staging = self.layer("staging")
        self.work = self.layer("work")
        self.target = self.layer("target")
        self.quarantine = self.layer("quarantine")
        self.reports = self.layer("reports")
        self.models = self.layer("models")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, isolated warehouse under the cluster's shared scratch folder."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path)

    def behind(self, gate: str) -> Warehouse:
        """Return a handle whose writes are hidden from others until commit ``gate`` completes."""
        return Warehouse(self.spark, self.root.path, self.name, gate)

    def layer(self, name: str) -> Database:
        return Database(f"{self.name}_{name}", self.root / name, self.gate)

    def stored_tables(self) -> list[Table]:
        """List the published tables in all layers."""
        non_layer_folders = (_LANDING, _EXTRACTS, _STREAMS, _BUILDS)
        layers = [
            self.layer(name)
            for name in self.root.children()
            if name not in non_layer_folders
        ]
        return sum(map_concurrently(self.spark, Database.tables, layers), [])

    def attach(self) -> None:
        """Register all stored tables in this session's catalog so they can be queried with SQL."""
        map_concurrently(self.spark, Table.attach, self.stored_tables())

    @property
    def extracts(self) -> Folder:
        """Output folder for plain CSV extracts."""
        return self.root / _EXTRACTS

    @property
    def builds(self) -> Folder:
        """Folder for each build's start and commit markers."""
        return self.root / _BUILDS

    def stream_checkpoint(self, name: str) -> Folder:
        """Return the checkpoint folder for a streaming job."""
        return self.root / _STREAMS / name

    def landed_extract(self, entity: Entity) -> Folder:
        """Return the landing folder for the entity's full extract."""
        return self.root / _LANDING / extract_name(entity.name)

    def landing_area(self, name: str) -> LandingArea:
        """Return the landing area for the named file feed."""
        return LandingArea(self.root / _LANDING / name)

    def target_of(self, entity: Entity) -> KeyPartitionedTable:
        return KeyPartitionedTable(
            self.target.table(entity.name), entity.key, entity.id
        )

    def lookups(self, entity: Entity) -> list[Lookup]:
        """Build a lookup from the target table of each of the entity's parents."""
        return [
            Lookup(parent, self.target_of(parent.entity).read())
            for parent in entity.parents
        ]
