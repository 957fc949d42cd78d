import zlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.samples import DST_GAP_TIMESTAMP
from tests.support import assert_rows_equal, frame, settings
from tillhouse.functions import calendar
from tillhouse.functions.checksums import combined_crc32
from tillhouse.functions.coercions import parse_flag, parse_timestamp, to_money
from tillhouse.functions.measures import money_sum
from tillhouse.functions.text import normalize_text


def apply_conversion(spark, convert, texts):
    df = frame(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(convert(F.col("text"))).collect()]


def test_calendar_functions_ignore_session_time_zone(spark):
    timestamps_df = frame(
        spark,
        [(DST_GAP_TIMESTAMP.replace(microsecond=500),), (None,)],
        "t timestamp_ntz",
    )
    result_df = timestamps_df.select(
        calendar.month_start_date("t"),
        calendar.month_start_timestamp("t"),
        calendar.year_month_label("t"),
        calendar.hour_start("t"),
        calendar.format_timestamp(F.col("t")),
    )
    month = datetime(2023, 3, 1)
    hour = datetime(2023, 3, 12, 2)
    expected = (date(2023, 3, 1), month, "2023-03", hour, "2023-03-12 02:30:00.000500")
    assert_rows_equal(result_df, [expected, (None,) * 5])


def test_load_timestamp_is_fixed_at_expression_creation(spark):
    before = calendar.current_load_time()
    timestamps_df = spark.range(2).select(calendar.load_timestamp())
    after = calendar.current_load_time()
    assert all(before <= row[0] <= after for row in timestamps_df.collect())


def test_parses_timestamps_flags_and_money_from_strings(spark):
    timestamps = apply_conversion(spark, parse_timestamp, [" 2020-1-2 3:4:5 "])
    assert timestamps == [datetime(2020, 1, 2, 3, 4, 5)]
    assert apply_conversion(spark, parse_flag, ["Y", "N", None]) == [True, False, None]
    amounts = apply_conversion(spark, to_money, ["1.005", "-1.005", "2"])
    assert amounts == [Decimal("1.01"), Decimal("-1.01"), 2]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sum_raises_on_decimal_overflow(spark, ansi):
    amounts_df = frame(spark, [(Decimal("9" * 18),)] * 2, "amount decimal(20,2)")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="not a valid decimal"):
            amounts_df.agg(money_sum("amount")).collect()


def test_normalize_text_changes_only_case_and_ascii_whitespace(spark):
    texts = [" É\t a\r\n", "a\u00a0b", " \t", None]
    assert apply_conversion(spark, normalize_text, texts) == [
        "é a",
        "a\u00a0b",
        None,
        None,
    ]


def test_combined_crc32_matches_checksum_of_concatenated_parts(spark):
    parts = [b"first\n", b"", b"\x00" * 100_000, "läst".encode()]
    rows = [
        (zlib.crc32(part), sum(map(len, parts[i + 1 :])))
        for i, part in enumerate(parts)
    ]
    checksums_df = frame(spark, rows, "crc bigint, after bigint")
    combined_df = checksums_df.agg(combined_crc32(F.col("crc"), F.col("after")))
    assert_rows_equal(combined_df, [(zlib.crc32(b"".join(parts)),)])
