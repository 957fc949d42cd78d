"""Surrogate key lookups by natural id, and hierarchy flattening."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.specs import ARRIVED_AT, EXTRACTED_AT, Parent
from tillhouse.operators.bitmaps import build_key_bitmaps, with_bitmap_keys
from tillhouse.operators.frames import union_all, drop_null_rows
from tillhouse.operators.skew import lookup_join, skew_join
from tillhouse.runtime.sizing import (
    count_if_large,
    fits_lookup_budget,
    get_rows_per_task,
)


@dataclass(frozen=True)
class Lookup:
    """A foreign key and the parent's loaded members, one row per id, including inactive members."""

    parent: Parent
    members: DataFrame

    @property
    def key(self) -> str:
        return self.parent.entity.key

    def keys_by_id(self, *extra_columns: str) -> DataFrame:
        """Select member ids and surrogate keys, aliasing the id to the child's foreign key."""
        member_id = F.col(self.parent.entity.id).alias(self.parent.column)
        return self.members.select(member_id, self.key, *extra_columns)


def attach_keys(
    df: DataFrame, lookups: Sequence[Lookup], keys_like: DataFrame | None = None
) -> DataFrame:
    """Add each parent's surrogate key after its id column. Null or unmatched ids get a null key.

    Lookups for delivered rows are point-in-time: a member that arrived after the delivery does not
    match. Multiple deliveries can therefore be resolved in one pass.

    Args:
        keys_like: a stored table to sample for hot keys, if ``df`` is expensive to compute.
    """
    key_source = df if keys_like is None else keys_like
    keyed, columns = df, list(df.columns)
    for lookup in lookups:
        join_key = lookup.parent.column
        members = _select_members(df, lookup)
        keyed = _join_members(keyed, members, key_source)
        if ARRIVED_AT in members.columns:
            has_arrived = F.expr(
                f"{ARRIVED_AT} IS NULL OR {ARRIVED_AT} <= {EXTRACTED_AT}"
            )
            keyed = keyed.withColumn(
                lookup.key, F.when(has_arrived, F.col(lookup.key))
            ).drop(ARRIVED_AT)
        columns.insert(columns.index(join_key) + 1, lookup.key)
    return keyed.select(*columns)


def can_broadcast_lookup(df: DataFrame, lookup: Lookup) -> bool:
    """Return whether :func:`attach_keys` broadcasts this parent, as a table or as bitmaps."""
    members = _select_members(df, lookup)
    return fits_lookup_budget(members) or _build_member_bitmaps(df, members) is not None


def resolve_keys(
    df: DataFrame, lookups: Sequence[Lookup], keys_like: DataFrame | None = None
) -> DataFrame:
    """Attach surrogate keys and drop rows with an unresolved required parent."""
    required_keys = [lookup.key for lookup in lookups if lookup.parent.required]
    return drop_null_rows(attach_keys(df, lookups, keys_like), *required_keys)


def missing_parent_reason(lookups: Sequence[Lookup]) -> Column:
    """Return ``no_<parent>`` for the first unresolved required parent. Keys must be attached."""
    reasons = [
        F.when(F.isnull(lookup.key), f"no_{lookup.parent.entity.name}")
        for lookup in lookups
        if lookup.parent.required
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def attach_keys_with_padding(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Attach surrogate keys and add a key-only row for each unreferenced member.

    Equivalent to a chain of full outer joins. Those support neither broadcasting nor splitting hot
    keys, so the padding rows come from anti joins against the distinct referenced ids.
    """
    return union_all(
        [
            attach_keys(df, lookups),
            *(find_unused_keys(df, lookup) for lookup in lookups),
        ]
    )


def find_unused_keys(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the surrogate keys of members that ``df`` does not reference."""
    join_key = lookup.parent.column
    return (
        lookup.keys_by_id()
        .join(df.select(join_key).distinct(), join_key, "left_anti")
        .drop(join_key)
    )


def flatten_levels(
    levels: Sequence[tuple[str, DataFrame]], how: str = "inner"
) -> DataFrame:
    """Join the levels of a hierarchy, leaf level first, into one row per leaf member.

    A level is a name and a table with a unique ``id``, which becomes ``<name>_id``. ``inner`` keeps
    complete paths only; ``left`` keeps every member, with nulls from the first missing ancestor up.
    """
    (name, leaf_members), *ancestors = levels
    flattened = leaf_members.withColumnRenamed("id", f"{name}_id")
    for name, members in ancestors:
        flattened = skew_join(
            flattened,
            members.withColumnRenamed("id", f"{name}_id"),
            [f"{name}_id"],
            how,
        )
    return flattened


def _select_members(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Select a parent's ids and keys, plus member arrival times when resolving delivered rows."""
    is_point_in_time = (
        EXTRACTED_AT in df.columns and ARRIVED_AT in lookup.members.columns
    )
    return lookup.keys_by_id(ARRIVED_AT) if is_point_in_time else lookup.keys_by_id()


def _join_members(df: DataFrame, members: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Add a parent's key and extra columns, broadcasting a large parent as bitmaps if possible."""
    join_key, surrogate_key = members.columns[:2]
    bitmaps = _build_member_bitmaps(df, members)
    if bitmaps is not None:
        return with_bitmap_keys(df, bitmaps, join_key, surrogate_key)
    return lookup_join(df, members, [join_key], keys_like=keys_like)


def _build_member_bitmaps(df: DataFrame, members: DataFrame) -> DataFrame | None:
    join_key, surrogate_key, *extra_columns = members.columns
    has_bigint_ids = dict(df.dtypes)[join_key] == "bigint"
    if has_bigint_ids and count_if_large(members) > get_rows_per_task(df.sparkSession):
        return build_key_bitmaps(members, join_key, surrogate_key, extra_columns)
    return None
