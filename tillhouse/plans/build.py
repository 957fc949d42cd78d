"""The resumable full warehouse build, from source tables to targets and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, sum_or_zero
from tillhouse.model.retail import (
    DIMENSIONS,
    FULL_EXTRACT_TIME,
    LOCATION_HIERARCHY,
    SALES,
    WAREHOUSE_ENTITIES,
)
from tillhouse.model.specs import MONEY, Entity, Parent, with_ancestors
from tillhouse.operators.frames import conform, union_all, empty_strings_to_null
from tillhouse.operators.lookups import Lookup
from tillhouse.plans.bridge import derive_bridge
from tillhouse.plans.load import land_entity, replace_target, stage_entity
from tillhouse.reports.monthly import (
    MONTHLY_SALES,
    STORE_PRODUCT_MONTH_SALES,
    monthly_totals,
    build_store_product_month_report,
)
from tillhouse.runtime.scratch import new_scratch_folder, scratch_scope
from tillhouse.runtime.sizing import repartition_to_all_cores
from tillhouse.runtime.threads import Submit, side_by_side
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import MonthPartitionedTable
from tillhouse.sources.tables import CommitMetadata, Table
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_BUILD_PREFIX = "build-"


@dataclass(frozen=True)
class Build:
    """A single warehouse build, which may span several runs.

    A build is recorded under the warehouse root when it starts, and each completed table is
    published with the build name in its commit metadata. A resumed run skips those tables, which
    preserves their surrogate keys. A new build has a new name and replaces everything.

    A build reassigns all surrogate keys, so its tables are consistent only with each other. Readers
    therefore see the previous tables until the build is released, then switch atomically. The first
    build has no previous tables to conflict with, so each table is visible as soon as it completes.
    """

    warehouse: Warehouse
    source: SourceFolder
    load_time: datetime
    name: str

    @classmethod
    def start(
        cls, warehouse: Warehouse, source: SourceFolder, load_time: datetime
    ) -> Build:
        """Start a new build."""
        records = warehouse.builds
        name = f"{_BUILD_PREFIX}{len(records.children(_BUILD_PREFIX)) + 1:06d}"
        records.create_text(
            name, json.dumps({"source": source.path, "at": load_time.isoformat()})
        )
        gated_warehouse = warehouse.behind(name)
        if not warehouse.target.tables():
            gated_warehouse.gate.open()
        return cls(gated_warehouse, source, load_time, name)

    @classmethod
    def resume(cls, warehouse: Warehouse, load_time: datetime) -> Build:
        """Resume the warehouse's latest build using its original source."""
        records = warehouse.builds
        names = records.children(_BUILD_PREFIX)
        if not names:
            raise LookupError(f"no build was started in {warehouse.root.path}")
        source_dir = json.loads(records.read_text(names[-1]))["source"]
        source = SourceFolder(warehouse.spark, source_dir)
        return cls(warehouse.behind(names[-1]), source, load_time, names[-1])

    def run(self) -> None:
        """Build all nine targets and both reports, then release them."""
        with side_by_side(self.warehouse.spark) as submit:
            submit(self.report_months)
            futures = self._submit_loads(
                submit, WAREHOUSE_ENTITIES, through_extracts=True
            )
            futures[SALES].result()
            self.report_stores_and_products()
        self.release()

    def load(self, *entities: Entity, through_extracts: bool = True) -> None:
        """Prepare and release the given targets, for a warehouse that needs only that subset."""
        self.prepare(*entities, through_extracts=through_extracts)
        self.release()

    def release(self) -> None:
        """Switch readers to this build's tables.

        Raises:
            ValueError: if an existing target would keep stale parent keys from a previous build.
        """
        targets = {e: self.warehouse.target.table(e.name) for e in WAREHOUSE_ENTITIES}
        rebuilt = {
            entity for entity, table in targets.items() if self._has_finished(table)
        }
        for entity in targets.keys() - rebuilt:
            if targets[entity].exists() and any(
                p.entity in rebuilt for p in entity.parents
            ):
                raise ValueError(
                    f"{self.name} has renumbered parents of {entity.name} without it"
                )
        if not self.warehouse.gate.is_open(self.name):
            # Update the catalog first, so the next run recovers from a failure between these steps.
            self.warehouse.attach()
            self.warehouse.gate.open()

    def prepare(self, *entities: Entity, through_extracts: bool = True) -> None:
        """Load the targets of the given entities and all their dependencies.

        If ``through_extracts`` is false, source tables are validated directly, without staging.
        """
        with side_by_side(self.warehouse.spark) as submit:
            self._submit_loads(submit, entities, through_extracts)

    @scratch_scope()
    def stage(self, entity: Entity) -> DataFrame:
        """Export, land and stage an entity once per build, and return the staged rows."""
        table = self.warehouse.staging.table(entity.name)
        if self._has_finished(table):
            return table.read()
        land_entity(self.warehouse, entity, self._rows_to_export(entity))
        return stage_entity(self.warehouse, entity, self._note)

    def report_months(self) -> None:
        """Build the monthly sales report from the source, unless already built."""
        table = self.warehouse.reports.table(MONTHLY_SALES)
        if not self._has_finished(table):
            table.replace(monthly_totals(self.source.table(SALES)), note=self._note)

    def report_stores_and_products(self) -> None:
        """Build the store/product/month report from the sales work table, unless already built."""
        table = self.warehouse.reports.table(STORE_PRODUCT_MONTH_SALES)
        if not self._has_finished(table):
            sales = self.warehouse.work.table(SALES.name).read()
            report = build_store_product_month_report(sales, self.load_time)
            MonthPartitionedTable(table, clustered=True).replace(report, self._note)

    @property
    def _note(self) -> CommitMetadata:
        return {"build": self.name}

    def _has_finished(self, table: Table) -> bool:
        return table.note().get("build") == self.name

    def _rows_to_export(self, entity: Entity) -> DataFrame:
        if entity == LOCATION_HIERARCHY:
            # The bridge must handle ids like the entity loads, which treat empty strings as null.
            return derive_bridge(lambda e: empty_strings_to_null(self.source.table(e)))
        return repartition_to_all_cores(self.source.table(entity))

    def _unstaged_rows(self, entity: Entity) -> DataFrame:
        if entity == LOCATION_HIERARCHY:
            return conform(derive_bridge(self.source.table), entity.schema)
        return self.source.table(entity)

    def _submit_loads(
        self, submit: Submit, entities: Sequence[Entity], through_extracts: bool
    ) -> dict[Entity, Future]:
        """Stage all entities concurrently, and load each as soon as its parents are loaded."""
        futures: dict[Entity, Future] = {}

        def wait_for_lookup(parent: Parent) -> Lookup:
            futures[parent.entity].result()
            return Lookup(parent, self.warehouse.target_of(parent.entity).read())

        def load_entity(entity: Entity) -> None:
            if self._has_finished(self.warehouse.target.table(entity.name)):
                logger.info("%s: %s is already loaded", self.name, entity.name)
                return
            staged = (
                self.stage(entity) if through_extracts else self._unstaged_rows(entity)
            )
            lookups = map(wait_for_lookup, entity.parents)
            replace_target(
                self.warehouse, entity, staged, self.load_time, lookups, self._note
            )
            logger.info("%s: loaded %s", self.name, entity.name)

        for entity in with_ancestors(*entities):
            futures[entity] = submit(load_entity, entity)
        return futures


def build(
    spark: SparkSession, source_dir: str, root: str, load_time: datetime
) -> Warehouse:
    """Build a full warehouse under ``root``, replacing the tables of any previous build."""
    warehouse = Warehouse(spark, root)
    Build.start(warehouse, SourceFolder(spark, source_dir), load_time).run()
    return warehouse


def measure_build(warehouse: Warehouse) -> DataFrame:
    """Return control totals for each target and report: row count, foreign key sum and amount."""

    def get_control_totals(
        table: Table, parent_keys: list[str], amount_column: str | None
    ) -> DataFrame:
        key_sum = sum(map(sum_or_zero, parent_keys), F.lit(0).cast("bigint"))
        total = money_sum(amount_column) if amount_column else F.lit(None).cast(MONEY)
        return _totals(
            table, key_sum.alias("parent_key_sum"), total.alias("total_amount")
        )

    amount_columns = {SALES: "amount"}
    targets = [
        get_control_totals(
            warehouse.target.table(entity.name),
            entity.parent_keys,
            amount_columns.get(entity),
        )
        for entity in WAREHOUSE_ENTITIES
    ]
    by_month = warehouse.reports.table(MONTHLY_SALES)
    by_store_and_product = warehouse.reports.table(STORE_PRODUCT_MONTH_SALES)
    reports = [
        get_control_totals(by_month, [], "total_sales_amount"),
        get_control_totals(
            by_store_and_product, ["store_key", "product_key"], "total_amount"
        ),
    ]
    return union_all([*targets, *reports])


def measure_targets(warehouse: Warehouse) -> DataFrame:
    """Return the row count, surrogate key sum and load time of each target."""
    return union_all(
        _totals(
            warehouse.target.table(entity.name),
            sum_or_zero(entity.key).alias("key_sum"),
            F.max("created_at").alias("loaded_at"),
        )
        for entity in WAREHOUSE_ENTITIES
    )


def _totals(table: Table, *aggs: Column) -> DataFrame:
    table_name = F.lit(table.name).alias("table_name")
    row_count = F.count("*").alias("row_count")
    return table.read().agg(table_name, row_count, *aggs)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a full warehouse and return the control totals of its targets and reports."""
    root = new_scratch_folder(spark, "warehouse").path
    return measure_build(build(spark, source_dir, root, FULL_EXTRACT_TIME))


def resume_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a warehouse in two runs and report which run loaded each target.

    The first run loads the dimensions but only stages sales. The second resumes an hour later,
    given only the warehouse root.
    """
    warehouse = Warehouse.fresh(spark)
    first_run = Build.start(
        warehouse, SourceFolder(spark, source_dir), FULL_EXTRACT_TIME
    )
    with side_by_side(spark) as submit:
        submit(first_run.stage, SALES)
        first_run.prepare(*DIMENSIONS)

    reopened = Warehouse(spark, warehouse.root.path)
    Build.resume(reopened, FULL_EXTRACT_TIME + timedelta(hours=1)).run()
    return measure_targets(reopened)
