"""Customer data erasure: delete customers from a stored warehouse and anonymize their sales."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.model.retail import CUSTOMER, FULL_EXTRACT_TIME, SALES
from tillhouse.model.specs import Entity
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.build import Build
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.sizing import fits_lookup_budget
from tillhouse.runtime.threads import run_concurrently
from tillhouse.sources.extracts import extract_name, read_extract, write_extract
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import isin_null_safe
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

_CUSTOMER_ID = "customer_id"
_REWRITING = "rewriting"


@scratch_scope()
def erase_customers(warehouse: Warehouse, ids: DataFrame) -> list[str]:
    """Erase the customers in ``ids``, a single-column DataFrame, from all extracts and tables.

    Customer records are deleted, along with their rows in reports and models. Their sales are kept
    with a null ``customer_id`` and ``customer_key``. Surrogate keys are not reassigned, only
    affected partitions are rewritten, and the operation is idempotent. Text that is not linked to
    an id is not erased: raw delivered lines, and the names in the wide sales table until it is
    republished. If a run is interrupted, rerun it to recover any partially rewritten extract.

    Returns:
        The folders of superseded versions that may still contain the customers. Folders written by
        this run are removed automatically; the operator must remove those from earlier runs.
    """
    erased = materialize(ids.toDF("id").dropna().distinct())
    extracts = _list_extracts(warehouse)
    recovery_tables = [extract.spare for extract in extracts]
    candidates = (
        table for table in warehouse.stored_tables() if table not in recovery_tables
    )
    tables = [table for table in candidates if _find_customer_id_column(table.read())]
    run_concurrently(
        warehouse.spark,
        *(partial(_erase_in_table, table, erased) for table in tables),
        *(partial(extract.erase, erased) for extract in extracts),
    )
    tables += filter(Table.exists, recovery_tables)
    return [folder for table in tables for folder in table.remove_own_unused_folders()]


def measure_customers(warehouse: Warehouse) -> DataFrame:
    """Compute customer and sales control totals for the landing, staging and target layers."""

    def compute_totals(layer: str, entity: Entity, df: DataFrame) -> DataFrame:
        sums = {
            CUSTOMER.key: F.sum(CUSTOMER.key).alias("customer_key_sum"),
            "amount": money_sum("amount").alias("total_amount"),
        }
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(entity.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count(_find_customer_id_column(df)).alias("identified_rows"),
            *(total for name, total in sums.items() if name in df.columns),
        )

    readers = {
        "target": lambda entity: warehouse.target_of(entity).read(),
        "staging": lambda entity: warehouse.staging.table(entity.name).read(),
        "landing": lambda entity: read_extract(
            warehouse.landed_extract(entity), entity.schema
        ),
    }
    return union_all(
        compute_totals(layer, entity, read(entity))
        for layer, read in readers.items()
        for entity in (SALES, CUSTOMER)
    )


def _find_customer_id_column(df: DataFrame) -> str | None:
    """Return the name of the customer id column, or None if there is none."""
    if set(CUSTOMER.columns) <= set(df.columns):
        return "id"
    return _CUSTOMER_ID if _CUSTOMER_ID in df.columns else None


def _join_erased(df: DataFrame, erased: DataFrame, how: str) -> DataFrame:
    join_key = _find_customer_id_column(df)
    return lookup_join(df, _flag_erased_ids(erased, join_key), [join_key], how)


def _flag_erased_ids(erased: DataFrame, id_col: str) -> DataFrame:
    return erased.select(F.col("id").alias(id_col), F.lit(True).alias("_erased"))


def _apply_erasure(df: DataFrame, erased: DataFrame) -> DataFrame:
    if not {"id", _CUSTOMER_ID} <= set(df.columns):
        return _join_erased(df, erased, "left_anti").select(*df.columns)
    customer_cols = [
        name for name in df.columns if name.endswith((_CUSTOMER_ID, CUSTOMER.key))
    ]
    masked_cols = {
        name: F.when(F.isnull("_erased"), F.col(name)) for name in customer_cols
    }
    return _join_erased(df, erased, "left").withColumns(masked_cols).select(*df.columns)


def _erase_in_table(table: Table, erased: DataFrame) -> None:
    df = table.read()
    partition_col = table.partition_column()
    affected = _join_erased(df, erased, "left_semi")
    if partition_col is None:
        if not affected.isEmpty():
            table.replace(_apply_erasure(df, erased), note=table.note())
    elif values := [
        value for (value,) in affected.select(partition_col).distinct().collect()
    ]:
        cleaned = _apply_erasure(
            df.where(isin_null_safe(partition_col, values)), erased
        )
        if not fits_lookup_budget(_flag_erased_ids(erased, "id")):
            # Rebalance after a shuffle join, or every task would write to every table partition.
            cleaned = cleaned.hint("rebalance", partition_col)
        table.draft_partitions(cleaned, partition_col, values).publish()


@dataclass(frozen=True)
class _Extract:
    """An extract overwritten in place, with its new rows saved to ``spare`` first for recovery."""

    entity: Entity
    folder: Folder
    compress: bool
    spare: Table

    def erase(self, erased: DataFrame) -> None:
        if self.spare.note().get(_REWRITING):
            self._recover()
        if not self.folder.exists():
            return
        df = read_extract(self.folder, self.entity.schema)
        if not _join_erased(df, erased, "left_semi").isEmpty():
            cleaned = self.spare.replace(
                _apply_erasure(df, erased), note={_REWRITING: True}
            )
            write_extract(cleaned, self.folder, self.compress)
            self.spare.truncate()

    def _recover(self) -> None:
        """Restore an incomplete extract. Keep a complete one, as it may postdate the failure."""
        if not (self.folder / "_SUCCESS").exists():
            write_extract(self.spare.read(), self.folder, self.compress)
        self.spare.truncate()


def _list_extracts(warehouse: Warehouse) -> list[_Extract]:
    get_table = warehouse.layer("erasure").table
    extracts = []
    for entity in (CUSTOMER, SALES):
        exported = warehouse.extracts / extract_name(entity.name)
        landed = warehouse.landed_extract(entity)
        extracts.append(
            _Extract(entity, exported, False, get_table(f"exported_{entity.name}"))
        )
        extracts.append(
            _Extract(entity, landed, True, get_table(f"landed_{entity.name}"))
        )
    return extracts


def erase_deleted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase customers missing from the later extract and return control totals for each layer."""
    warehouse = Warehouse.fresh(spark)
    source = SourceFolder(spark, source_dir)
    Build.start(warehouse, source, FULL_EXTRACT_TIME).load(SALES)
    before, after = (
        read(CUSTOMER).select("id") for read in (source.table, source.later_table)
    )
    erase_customers(
        warehouse, before.distinct().join(after.distinct(), "id", "left_anti")
    )
    return measure_customers(warehouse)
