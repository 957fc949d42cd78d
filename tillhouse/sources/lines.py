"""Strict, line-by-line parsing of incoming CSV files.

Spark's CSV reader is too permissive for external files (it accepts ``1e3`` as money and a date as
a timestamp), and cannot report which field of which line is invalid. This module validates each
line independently against the entity's schema, so a malformed line never affects other lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_to_null
from tillhouse.model.specs import INTEGER, MONEY, TEXT, TIME, Entity, Field

FIELD_COUNT = "field_count"
MISSING_VALUE = "missing_value"
BAD_VALUE = "bad_value"

# Accepted format for each type. Timestamps must also be valid calendar dates and times.
_VALUE_PATTERNS = {
    INTEGER: r"-?[0-9]{1,18}",
    MONEY: r"-?[0-9]{1,17}(\.[0-9]+)?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}",
}

# Matches a field that is fully quoted or has no quotes. Possessive quantifiers prevent
# backtracking, which would cost stack space and time on long fields.
_QUOTABLE_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'


def parse_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse and validate CSV lines, skipping each file's header.

    Fields are matched by position, and empty fields become null. If the entity has text fields,
    quoting is allowed and whitespace is preserved. Otherwise lines are split on every comma and
    spaces are trimmed. Money is rounded to cents, with ties rounded away from zero.

    Returns:
        The columns of ``lines``, the entity's typed columns and, for invalid lines, the error
        ``reason`` and the ``column_name`` of the first invalid field.
    """
    return _validate_lines(lines, entity).select(
        *lines.columns, *entity.columns, "_fault.*"
    )


def get_valid_raw_fields(
    lines: DataFrame, entity: Entity, as_written: bool = False
) -> DataFrame:
    """Return the fields of valid lines as strings, with upper-case names matching the header.

    Padding and quotes are stripped unless ``as_written`` is set. Empty fields become null.
    """

    def get_raw_value(position: int, field: Field) -> Column:
        value = F.col(_raw_column_name(field))
        return (
            F.when(value.isNotNull(), F.get("_fields", position))
            if as_written
            else value
        )

    raw_cols = [
        get_raw_value(*item).alias(item[1].name.upper())
        for item in enumerate(entity.fields)
    ]
    return (
        _validate_lines(lines, entity)
        .where("_fault IS NULL")
        .select("file_name", "line_no", *raw_cols)
    )


def get_valid_lines(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the typed columns of the valid lines."""
    return parsed_df.where("reason IS NULL").select(
        "file_name", "line_no", *entity.columns
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and validation errors."""
    invalid_df = parsed_df.where("reason IS NOT NULL")
    return invalid_df.select(
        "file_name", "line_no", "line_text", "reason", "column_name"
    )


def _validate_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    has_text = any(field.type == TEXT for field in entity.fields)
    split_fields = _split_quoted if has_text else _split_plain
    raw_df = split_fields(lines.where("line_no > 1"), entity)
    typed_df = raw_df.withColumns(
        {field.name: _cast_field(field) for field in entity.fields}
    )
    error = F.coalesce(
        F.when(F.isnull("_fields"), _fault(FIELD_COUNT, None)),
        *(_field_error(field) for field in entity.fields),
    )
    # Wrap the error in explode() so it is evaluated once. With a plain column, Spark would inline
    # the whole parsing expression into any filter on it.
    return typed_df.withColumn("_fault", F.explode(F.array(error)))


def _split_plain(lines: DataFrame, entity: Entity) -> DataFrame:
    fields_or_null = F.when(F.size("_fields") == len(entity.fields), F.col("_fields"))
    split_df = lines.withColumn("_fields", F.split("line_text", ",")).withColumn(
        "_fields", fields_or_null
    )
    return split_df.withColumns(
        {
            _raw_column_name(field): empty_to_null(F.trim(F.get("_fields", position)))
            for position, field in enumerate(entity.fields)
        }
    )


def _split_quoted(lines: DataFrame, entity: Entity) -> DataFrame:
    terminated_line = F.concat("line_text", F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{_QUOTABLE_FIELD}),){{{len(entity.fields)}}}\z"
    )
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_QUOTABLE_FIELD}),"))
    return lines.withColumn("_fields", F.when(is_well_formed, fields)).withColumns(
        {
            _raw_column_name(field): empty_to_null(_unquote(F.get("_fields", position)))
            for position, field in enumerate(entity.fields)
        }
    )


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.startswith('"'), unquoted).otherwise(text)


def _raw_column_name(field: Field) -> str:
    return f"_raw_{field.name}"


def _cast_field(field: Field) -> Column:
    text = F.col(_raw_column_name(field))
    if field.type == TEXT:
        return text
    return F.when(
        text.rlike(rf"\A{_VALUE_PATTERNS[field.type]}\z"), text.try_cast(field.type)
    )


def _field_error(field: Field) -> Column:
    is_empty = F.isnull(_raw_column_name(field))
    error = F.when(~is_empty & F.isnull(field.name), _fault(BAD_VALUE, field.name))
    return (
        error.when(is_empty, _fault(MISSING_VALUE, field.name))
        if field.required
        else error
    )


def _fault(reason: str, column_name: str | None) -> Column:
    column = F.lit(column_name).cast("string")
    return F.struct(F.lit(reason).alias("reason"), column.alias("column_name"))
