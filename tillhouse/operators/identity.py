"""Deduplication for tables whose primary key is not enforced.

Exact duplicates collapse to one row. Rows with a null id are dropped, as are all rows of an id with
conflicting values, because there is no way to tell which is correct.

An id's rows are identical if and only if their minimum equals their maximum. Deduplication is thus
a single aggregation with fixed-size partial results, however many rows share an id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.specs import EXTRACTED_AT
from tillhouse.operators.bitmaps import bit_mask, word_index
from tillhouse.operators.frames import drop_null_rows
from tillhouse.operators.sieves import bloom_filter_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import is_cheap_to_shuffle


def summarize_keys(df: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Return each non-null key's minimum row, row count (``copies``) and ``conflicting`` flag."""
    row_struct = F.struct(*(name for name in df.columns if name not in key))
    return (
        drop_null_rows(df, *key)
        .groupBy(*key)
        .agg(
            F.min(row_struct).alias("least"),
            F.max(row_struct).alias("greatest"),
            F.count("*").alias("copies"),
        )
        .withColumn("conflicting", F.expr("copies > 1 AND least != greatest"))
        .select(*key, "least.*", "copies", "conflicting")
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Return the :func:`summarize_keys` rows for keys that occur more than once.

    Duplicates are rare, so keys alone are counted first and only candidate rows are compared.
    """
    candidates = materialize(
        _find_candidate_duplicate_keys(drop_null_rows(df, *key), key)
    )
    return summarize_keys(
        bloom_filter_join(df, candidates, key, "left_semi"), key
    ).where("copies > 1")


def deduplicate_rows(
    df: DataFrame, key: Sequence[str] = ("id",), stored: bool = False
) -> DataFrame:
    """Return one row per key, dropping null keys and keys with conflicting rows.

    A large ``stored`` table is scanned several times so that only duplicate rows are shuffled.
    """
    if not stored or is_cheap_to_shuffle(df):
        return summarize_keys(df, key).where("NOT conflicting").select(*df.columns)
    duplicates = materialize(find_duplicate_keys(df, key))
    unique_rows = bloom_filter_join(
        drop_null_rows(df, *key), duplicates.select(*key), key, "left_anti"
    )
    exact_duplicates = duplicates.where("NOT conflicting")
    return unique_rows.select(*df.columns).union(exact_duplicates.select(*df.columns))


def deduplicate_per_delivery(deliveries: DataFrame, id_column: str = "id") -> DataFrame:
    """Deduplicate by id within each delivery."""
    return deduplicate_rows(deliveries, (id_column, EXTRACTED_AT))


def get_latest_rows(deliveries: DataFrame, id_column: str = "id") -> DataFrame:
    """Return each id's row from its latest delivery, breaking ties by taking the maximum row."""
    value_columns = [
        name for name in deliveries.columns if name not in (id_column, EXTRACTED_AT)
    ]
    latest = deliveries.groupBy(id_column).agg(
        F.max(F.struct(EXTRACTED_AT, *value_columns)).alias("row")
    )
    return latest.select(id_column, "row.*").select(*deliveries.columns)


def get_current_rows(extract: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the current snapshot by applying deliveries to the extract, deduplicating both."""
    updates = get_latest_rows(deduplicate_per_delivery(deliveries)).drop(EXTRACTED_AT)
    return (
        deduplicate_rows(extract).join(updates, "id", "left_anti").unionByName(updates)
    )


def _find_candidate_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key once, possibly with false positives from the same bitmap word.

    Ids are aggregated into 64-bit words. Ids that occur an even number of times cancel out in the
    XOR of their bits. If one extra row for each accounts for the row count, no other id repeats.
    """
    id_column, *group_columns = key
    if dict(df.dtypes)[id_column] != "bigint":
        return df.groupBy(*key).count().where("count > 1").drop("count")
    seen_bits = F.bit_or(bit_mask(id_column))
    odd_bits = F.bit_xor(bit_mask(id_column))
    even_bits = seen_bits.bitwiseXOR(odd_bits)
    count_matches = F.count("*") == F.bit_count(seen_bits) + F.bit_count(even_bits)
    words = df.groupBy(word_index(id_column).alias("word"), *group_columns).agg(
        F.when(count_matches, even_bits).otherwise(seen_bits).alias("bits")
    )
    bit_positions = words.where("bits != 0").withColumn(
        "place", F.expr("explode(sequence(0, 63))")
    )
    candidates = bit_positions.where("getbit(bits, place) = 1")
    return candidates.select(
        F.expr("shiftleft(word, 6) | place").alias(id_column), *group_columns
    )
