"""Validate staged rows and split them into accepted rows and rejected rows with a reason."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.identity import find_duplicate_keys, deduplicate_rows
from tillhouse.operators.lookups import (
    Lookup,
    attach_keys,
    can_broadcast_lookup,
    missing_parent_reason,
    resolve_keys,
)
from tillhouse.operators.sieves import fits_bloom_filter, bloom_filter_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import is_cheap_to_shuffle, is_small

NULL_ID = "null_id"
CONFLICTING_ID = "conflicting_id"

_FLAG_COLUMNS = ("conflicting", "may_load", "is_staged")


class ValidationResult(NamedTuple):
    """The accepted and rejected rows produced by validation.

    Attributes:
        accepted: one row per key that passes id validation and has its required parents, with
            parent keys attached.
        rejected: all staged rows of the remaining keys, including duplicates, with a ``reason``.
    """

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    staged: DataFrame, key: Sequence[str], lookups: Iterable[Lookup]
) -> ValidationResult:
    """Split staged rows into accepted and rejected, classifying each once so that none is lost.

    The rejection reason is the first match among ``null_id``, ``conflicting_id`` and
    ``no_<parent>``. A large table is joined only to its duplicate keys and its parents. If those
    can be broadcast, even as a Bloom filter or bitmaps, the table is not shuffled and each output
    is a scan. Otherwise the validated rows are materialized and shared by both outputs. Optional
    parents do not affect validation, so they are joined only to accepted rows.

    ``lookups`` is consumed only after id validation, so parent tables may still be loading.
    """
    # On smaller inputs any key fits in one task, and a window saves two passes.
    is_large = not is_cheap_to_shuffle(staged)
    duplicates = materialize(find_duplicate_keys(staged, key)) if is_large else None
    flagged = (
        _flag_duplicates_by_join(staged, key, duplicates)
        if is_large
        else _flag_duplicates_by_window(staged, key)
    )
    lookups = list(lookups)
    required = [lookup for lookup in lookups if lookup.parent.required]
    optional = [lookup for lookup in lookups if not lookup.parent.required]
    with_keys = attach_keys(flagged, required, keys_like=staged)
    reason = F.when(F.isnull(key[0]), NULL_ID).when(
        F.col("conflicting"), CONFLICTING_ID
    )
    validated = with_keys.withColumn(
        "reason", reason.otherwise(missing_parent_reason(lookups))
    )
    broadcastable = (can_broadcast_lookup(staged, lookup) for lookup in required)
    if is_large and not (
        fits_bloom_filter(duplicates.select(*key)) and all(broadcastable)
    ):
        validated = materialize(validated, compact=True)
    accepted = validated.where("may_load AND reason IS NULL").drop(
        *_FLAG_COLUMNS, "reason"
    )
    return ValidationResult(
        attach_keys(accepted, optional, keys_like=staged),
        validated.where("is_staged AND reason IS NOT NULL").select(
            *staged.columns, "reason"
        ),
    )


def get_accepted_rows(
    staged: DataFrame, key: Sequence[str], lookups: Sequence[Lookup]
) -> DataFrame:
    """Return the rows :func:`validate_rows` accepts as one lazy plan, with no quarantine output."""
    return resolve_keys(deduplicate_rows(staged, key), lookups, keys_like=staged)


def with_rejection_reason(
    df: DataFrame, id_column: str, lookups: Sequence[Lookup]
) -> DataFrame:
    """Add a ``reason`` column for row-level failures: ``null_id`` or ``no_<parent>``."""
    required = [lookup for lookup in lookups if lookup.parent.required]
    reason = F.when(F.isnull(id_column), NULL_ID).otherwise(
        missing_parent_reason(required)
    )
    return attach_keys(df, required).select(*df.columns, reason.alias("reason"))


def _flag_duplicates_by_join(
    staged: DataFrame, key: Sequence[str], duplicates: DataFrame
) -> DataFrame:
    """Flag all staged duplicates as not loadable; add one loadable row per non-conflicting key."""
    flagged = bloom_filter_join(
        staged, duplicates.select(*key, "conflicting"), key, "left"
    ).selectExpr(
        *staged.columns,
        "conflicting",
        "conflicting IS NULL AS may_load",
        "true AS is_staged",
    )
    deduplicated = duplicates.where("NOT conflicting").selectExpr(
        *staged.columns, "conflicting", "true AS may_load", "false AS is_staged"
    )
    return flagged.union(deduplicated)


def _flag_duplicates_by_window(staged: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag conflicting keys and mark one arbitrary row per key as loadable."""
    key_window = f"PARTITION BY {', '.join(key)} ORDER BY {key[0]}"
    full_window = (
        f"({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    record = f"struct({', '.join(staged.columns)})"
    return (staged.coalesce(1) if is_small(staged) else staged).selectExpr(
        "*",
        f"min({record}) OVER {full_window} != max({record}) OVER {full_window} AS conflicting",
        f"row_number() OVER ({key_window}) = 1 AS may_load",
        "true AS is_staged",
    )
