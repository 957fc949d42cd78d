"""Derive loadable rows and their surrogate keys directly from the source, without a warehouse.

Used by jobs that need dimension keys but do not maintain the dimension tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.specs import Entity, Parent
from tillhouse.operators.identity import deduplicate_rows
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize, materialize_if_large
from tillhouse.runtime.threads import map_concurrently
from tillhouse.sources.folder import SourceFolder


def read_valid_rows(source: SourceFolder, entity: Entity) -> DataFrame:
    """Read the entity's rows, deduplicated by id, without checking foreign keys."""
    return deduplicate_rows(source.table(entity))


def read_hierarchy_levels(
    source: SourceFolder, *entities: Entity
) -> list[tuple[str, DataFrame]]:
    """Read the valid rows of each hierarchy level, ready for flattening."""
    return [(entity.name, read_valid_rows(source, entity)) for entity in entities]


def read_loadable_rows(source: SourceFolder, entity: Entity) -> DataFrame:
    """Read the entity's deduplicated rows whose required parents are also loadable."""
    source_df = source.table(entity)
    df = deduplicate_rows(source_df)
    for parent in entity.required_parents:
        parent_ids = read_loadable_rows(source, parent.entity).select(
            F.col("id").alias(parent.column)
        )
        df = skew_join(
            df, parent_ids, [parent.column], "left_semi", keys_like=source_df
        )
    return df.select(*entity.columns)


def build_surrogate_key_map(source: SourceFolder, entity: Entity) -> DataFrame:
    """Map each loadable id to the surrogate key that a full load would assign."""
    ids = materialize_if_large(read_loadable_rows(source, entity).select("id"))
    return number_rows(ids, entity.key, ["id"])


def source_lookup(source: SourceFolder, parent: Parent, reused: bool = False) -> Lookup:
    """Build a lookup of full-load surrogate keys, materialized if ``reused`` across jobs."""
    key_map = build_surrogate_key_map(source, parent.entity)
    return Lookup(parent, materialize(key_map) if reused else key_map)


def build_source_lookups(
    source: SourceFolder, parents: Sequence[Parent], reused: bool = False
) -> list[Lookup]:
    """Build a :func:`source_lookup` for each parent concurrently."""
    return map_concurrently(
        source.spark, lambda parent: source_lookup(source, parent, reused), parents
    )
