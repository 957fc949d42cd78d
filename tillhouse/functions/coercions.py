"""Strict casts to the warehouse's types. An invalid value fails the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

from tillhouse.model.specs import MONEY, TIME


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a column, raising on invalid values instead of returning null, even with ANSI off."""
    message = F.concat(
        F.lit(f"not a valid {data_type.simpleString()}: "), value.cast("string")
    )
    return F.coalesce(
        value.try_cast(data_type), F.when(value.isNotNull(), F.raise_error(message))
    )


def to_money(value: Column) -> Column:
    """Cast to a decimal with two places, rounding half away from zero."""
    return strict_cast(value, MONEY)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, allowing surrounding whitespace and single-digit fields."""
    return strict_cast(text, TIME)


def parse_flag(text: Column) -> Column:
    """Parse a boolean from ``Y``/``N``, yes/no, true/false or 1/0."""
    return strict_cast(text, BooleanType())
