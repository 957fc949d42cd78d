"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase, collapse whitespace and trim. Return null if the result is empty."""
    return empty_to_null(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))
