"""Change detection, SCD Type 2 history and as-of joins for a dimension.

Changes must have one row per id and delivery, so the size of a window partitioned by id is bounded
by the number of deliveries.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import load_timestamp
from tillhouse.model.specs import EXTRACTED_AT, TIME
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import skew_join


def classify_changes(
    current: DataFrame, changes: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compare each change with the previous change for its id, or else its row in ``current``.

    Adds ``change_type`` (``new``, ``changed`` or ``unchanged``) and, for changed rows, a
    comma-separated list of differing attributes in ``changed_columns``. Comparisons are null-safe.
    """
    window = Window.partitionBy("id").orderBy(F.asc_nulls_first(EXTRACTED_AT))
    baseline = current.select("id", *attributes).join(changes, "id", "left_semi")
    with_previous = (
        union_all([baseline, changes])
        .withColumn("before", F.lag(F.struct(*attributes)).over(window))
        .where(F.isnotnull(EXTRACTED_AT))
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(F.expr(f"NOT `{name}` <=> before.`{name}`"), name)
            for name in attributes
        ),
    )
    change_type = (
        F.when(F.isnull("before"), "new")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return with_previous.select(
        *changes.columns,
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def initialize_history(df: DataFrame, valid_from: datetime) -> DataFrame:
    """Create a history in which each row is the active first version of its id."""
    return df.select(
        "*",
        F.lit(1).alias("version_no"),
        load_timestamp(valid_from).alias("valid_from"),
        F.lit(None).cast(TIME).alias("valid_to"),
        F.lit(True).alias("active_flag"),
    )


def extend_history(
    history: DataFrame, changes: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add a version for each new or changed row and close the previous version."""
    active_versions = history.where("active_flag")
    new_versions = (
        classify_changes(active_versions, changes, attributes)
        .where("change_type != 'unchanged'")
        .select("id", *attributes, F.col(EXTRACTED_AT).alias("valid_from"))
    )
    window = Window.partitionBy("id").orderBy(
        F.asc_nulls_last("version_no"), "valid_from"
    )
    base_version = F.coalesce(F.first("version_no").over(window), F.lit(1))
    valid_to = F.lead("valid_from").over(window)
    updated = union_all(
        [active_versions.join(changes, "id", "left_semi"), new_versions]
    ).withColumns(
        {
            "version_no": base_version + F.row_number().over(window) - 1,
            "valid_to": valid_to,
            "active_flag": valid_to.isNull(),
        }
    )
    unchanged = active_versions.join(changes, "id", "left_anti")
    return union_all([history.where("NOT active_flag"), unchanged, updated])


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    event_time: str,
    valid_from: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version of its ``on`` key that was valid at ``event_time``.

    A version starts at ``valid_from``, inclusive; null means no lower bound. Each input row is
    returned exactly once, with null values if no version was valid or its event time is null.
    """
    value_columns = [name for name in versions.columns if name not in (on, valid_from)]
    window = Window.partitionBy(on).orderBy(F.asc_nulls_first(valid_from))
    intervals = versions.select(
        on,
        *value_columns,
        F.col(valid_from).alias("_from"),
        F.lead(valid_from).over(window).alias("_to"),
        (F.row_number().over(window) == 1).alias("_first"),
    )
    # Rows outside every interval match their id's first version so that they are not dropped.
    in_interval = F.expr(
        f"{event_time} >= coalesce(_from, {event_time}) AND ({event_time} < _to OR _to IS NULL)"
    )
    is_unmatched = F.expr(
        f"_first IS NULL OR _first AND ({event_time} IS NULL OR {event_time} < _from)"
    )
    joined = skew_join(df, intervals, [on], keys_like=key_source).where(
        in_interval | is_unmatched
    )
    effective_values = [
        F.when(in_interval, F.col(name)).alias(name) for name in value_columns
    ]
    return joined.select(*df.columns, *effective_values)
