"""Select the rows to insert into an append-only table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import load_timestamp
from tillhouse.model.specs import EXTRACTED_AT
from tillhouse.operators.frames import drop_null_rows
from tillhouse.operators.skew import skew_join


def select_new_rows(
    deliveries: DataFrame, existing: DataFrame, id_column: str = "id"
) -> DataFrame:
    """For each non-null id not in ``existing``, return all its rows from its earliest delivery.

    This is the single-pass equivalent of appending new ids one delivery at a time.
    """
    non_null = drop_null_rows(deliveries, id_column)
    first_seen = non_null.groupBy(id_column).agg(
        F.min(EXTRACTED_AT).alias(EXTRACTED_AT)
    )
    existing_ids = skew_join(
        existing.select(id_column), first_seen, [id_column], "left_semi"
    ).distinct()
    new_ids = first_seen.join(existing_ids, id_column, "left_anti")
    new_rows = skew_join(non_null, new_ids, [id_column, EXTRACTED_AT], "left_semi")
    return new_rows.select(*deliveries.columns)


def select_new_rows_not_in(
    deliveries: DataFrame, existing: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Like :func:`select_new_rows`, but with the null semantics of SQL's ``id NOT IN (...)``.

    An empty table accepts the whole first delivery, including null ids, and a table containing a
    null id accepts nothing. Spark's own ``NOT IN`` broadcasts the existing ids regardless of size,
    so these two cases are checked explicitly and an anti join handles the rest.
    """
    if existing.isEmpty():
        min_extracted_at = deliveries.agg(F.min(EXTRACTED_AT)).first()[0]
        if min_extracted_at is None:
            return deliveries
        first_batch = deliveries.where(
            F.col(EXTRACTED_AT) == load_timestamp(min_extracted_at)
        )
        return first_batch.unionByName(
            select_new_rows_not_in(deliveries, first_batch, id_column)
        )
    if not existing.where(F.isnull(id_column)).isEmpty():
        return deliveries.where(F.lit(False))
    return select_new_rows(deliveries, existing, id_column)
