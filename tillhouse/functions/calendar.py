"""Calendar expressions for timezone-naive timestamps.

Spark's ``date_trunc`` and ``date_format`` first convert these timestamps to the session time zone,
which shifts values in a daylight-saving gap. These expressions are independent of the time zone.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.model.specs import TIME

_MICROSECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")


def month_start_date(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_start_timestamp(timestamp: Column | str) -> Column:
    """Return midnight on the first day of the month."""
    return month_start_date(timestamp).cast(TIME)


def year_month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(month_start_date(timestamp), "yyyy-MM")


def month_number(timestamp: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast(TIME) + F.make_dt_interval(hours=F.hour(timestamp))


def is_before(timestamp_col: str, day: date) -> Column:
    """Test whether a timestamp precedes ``day``. Supports Parquet predicate pushdown."""
    return F.col(timestamp_col) < F.lit(day.isoformat()).cast(TIME)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, appending six-digit microseconds if nonzero."""
    text = timestamp.cast("string")
    has_fraction = F.extract(F.lit("second"), timestamp) != F.second(timestamp)
    return F.when(has_fraction, F.rpad(text, _MICROSECONDS_LENGTH, "0")).otherwise(text)


def current_load_time() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def load_timestamp(load_time: datetime | None = None) -> Column:
    """Return the load time as a literal, so it is consistent across tables and task retries."""
    return F.lit((load_time or current_load_time()).isoformat()).cast(TIME)
