"""Tests for CSV extracts, the landing area and line parsing. The malformed lines are synthetic."""

import csv
import gzip
import zlib
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import (
    EDGE_CASE_TEXTS,
    DST_GAP_TIMESTAMP,
    LINES_SCHEMA,
    make_file_lines,
    make_sale,
)
from tests.support import Stopped, assert_rows_equal, frame, collect_sorted, settings
from tillhouse.model.retail import COUNTRY, CUSTOMER, SALES
from tillhouse.plans.ingest import land_extracts
from tillhouse.runtime.filesystem import Folder
from tillhouse.sources.extracts import read_extract, split_extract, write_extract
from tillhouse.sources.landing import LandingArea, read_lines
from tillhouse.sources.lines import parse_lines, get_valid_raw_fields
from tillhouse.streaming.extracts import ExtractIngest


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "files"))


def test_extract_round_trips_edge_case_text(spark, folder, tmp_path):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "\r", "\n", "\t", '""', "\ufeffmark", "nul\0"])
    )
    write_extract(frame(spark, rows, COUNTRY.schema).coalesce(1), folder, compress=True)
    assert_rows_equal(
        read_extract(folder, COUNTRY.schema), [(id, text or None) for id, text in rows]
    )

    (part_file,) = (tmp_path / "files").glob("*.gz")
    with gzip.open(part_file, "rt", encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["ID", "COUNTRY_DESC"]
    assert records == [[str(id), text or ""] for id, text in rows]


def test_extract_round_trips_timestamps_and_decimals(spark, folder):
    rows = [
        make_sale(1, time=DST_GAP_TIMESTAMP, amount="9" * 18 + ".99", discount="-0.05"),
        make_sale(-(2**63), time=datetime(1500, 1, 1, 0, 0, 0, 10), amount="0"),
        (None,) * 8,
    ]
    write_extract(frame(spark, rows, SALES.schema), folder)
    assert_rows_equal(read_extract(folder, SALES.schema), rows)


def test_malformed_records_fail_read_or_are_split_from_valid_rows(spark, tmp_path):
    (tmp_path / "some.csv").write_bytes(
        b"ANY,NAMES\r\n1,ok\r\nx,word\r\n2\r\n3,a,b\r\n"
    )
    extract = Folder(spark, str(tmp_path))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_extract(extract, COUNTRY.schema).collect()
    valid_df, malformed_df = split_extract(extract, COUNTRY.schema)
    assert_rows_equal(valid_df, [(1, "ok")])
    assert_rows_equal(
        malformed_df, [("some.csv", record) for record in ("x,word", "2", "3,a,b")]
    )


def expected_file_stats(name, texts):
    content = "".join(f"{text}\n" for text in texts).encode()
    return (name, content.count(b"\n"), len(content), zlib.crc32(content))


def test_landing_area_round_trips_multipart_files(spark, folder):
    texts = [
        "\ufeffHEAD",
        "",
        " é ",
        "",
        *(f"line {number}\r" for number in range(8)),
        "",
    ]
    files = {name: texts for name in ("plain.csv", "", "007", "../up", "a b+c%2F=[*]é")}
    lines = [line for name in files for line in make_file_lines(name, texts)]
    landing_area = LandingArea(folder, lines_per_part=4)
    landing_area.land(frame(spark, reversed(lines), LINES_SCHEMA))
    assert_rows_equal(landing_area.read().select(*LINES_SCHEMA.names), lines)
    assert_rows_equal(
        landing_area.measure(), [expected_file_stats(name, texts) for name in files]
    )


def test_landing_file_again_overwrites_only_that_file(spark, folder):
    landing_area = LandingArea(folder, lines_per_part=2)
    initial_lines = make_file_lines("again", list("abcde")) + make_file_lines(
        "other", list("xyz")
    )
    landing_area.land(frame(spark, initial_lines, LINES_SCHEMA))
    landing_area.land(frame(spark, make_file_lines("again", list("123")), LINES_SCHEMA))
    assert_rows_equal(
        landing_area.measure(),
        [expected_file_stats("again", "123"), expected_file_stats("other", "xyz")],
    )


def test_partially_landed_file_is_not_read_or_streamed(
    spark, folder, warehouse, monkeypatch
):
    landing_area = LandingArea(folder, lines_per_part=2)
    original_save = DataFrameWriter.save
    texts = ["HEADER", "1,2,3,,,,4,", "2,2,3,,,,4,", "broken"]
    landing_area.land(frame(spark, make_file_lines("whole", texts), LINES_SCHEMA))

    def fail_after_first_part(writer, path, file_format, mode, **options):
        if mode == "append":
            raise Stopped(path)
        original_save(writer, path, file_format, mode, **options)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(DataFrameWriter, "save", fail_after_first_part)
        landing_area.land(frame(spark, make_file_lines("half", texts), LINES_SCHEMA))
    job = ExtractIngest(warehouse)
    job.start(landing_area).awaitTermination()
    assert_rows_equal(landing_area.read(), make_file_lines("whole", texts))
    assert_rows_equal(job.read(), [("whole", 2, 1, 8)])

    landing_area.land(frame(spark, make_file_lines("half", texts), LINES_SCHEMA))
    job.start(landing_area).awaitTermination()
    assert_rows_equal(job.read(), [("whole", 2, 1, 8), ("half", 2, 1, 8)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": ["x" * (number % 7) for number in range(500)],
        "short.csv": ["a", ""],
    }
    for name, texts in files.items():
        (tmp_path / name).write_text("".join(f"{text}\n" for text in texts))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_lines(Folder(spark, str(tmp_path)))
    assert_rows_equal(
        lines_df, [line for file in files.items() for line in make_file_lines(*file)]
    )


def test_landing_job_reports_stats_for_delivered_files(spark, any_source):
    files = defaultdict(list)
    for name, _, text in collect_sorted(any_source.delivered_lines()):
        files[name].append(text)
    assert_rows_equal(
        land_extracts(spark, any_source.path),
        [expected_file_stats(*file) for file in files.items()],
    )


def parse_and_collect(spark, entity, texts):
    lines_df = frame(spark, make_file_lines("file", ["header", *texts]), LINES_SCHEMA)
    return parse_lines(lines_df, entity).orderBy("line_no").collect()


def test_sales_fields_are_trimmed_and_rounded(spark):
    (line,) = parse_and_collect(
        spark, SALES, [f" -007 ,1,2, ,2024-2-29 1:2:3,,-1.005,0.004{'9' * 60}"]
    )
    expected = [
        -7,
        1,
        2,
        None,
        datetime(2024, 2, 29, 1, 2, 3),
        None,
        Decimal("-1.01"),
        0,
    ]
    assert [line[name] for name in SALES.columns] == expected
    assert line.reason is None


def test_as_written_preserves_raw_field_text(spark):
    lines = make_file_lines("file", ["header", "1,2,3, , 2024-2-9 1:2:3 ,,,"])
    fields_df = get_valid_raw_fields(
        frame(spark, lines, LINES_SCHEMA), SALES, as_written=True
    )
    assert_rows_equal(
        fields_df.select("CUSTOMER_ID", "TRANSACTION_TIME"),
        [(None, " 2024-2-9 1:2:3 ")],
    )


def test_first_parse_error_in_line_is_reported(spark):
    expected_errors = {
        "": ("field_count", None),
        "x,,,,,,,": ("bad_value", "id"),
        ",,x,,,,,": ("missing_value", "store_id"),
        ",1,2\t,,,,,": ("bad_value", "product_id"),
        ",1,2,+3,,,,": ("bad_value", "customer_id"),
        ",1,2,,2023-2-29 0:0:0,,,": ("bad_value", "transaction_time"),
        ",1,2,,2023-1-1 0:0:60,,,": ("bad_value", "transaction_time"),
        f",1,2,,,,{'1' * 18},": ("bad_value", "amount"),
        ",1,2,,,,,1\r": ("bad_value", "discount"),
    }
    lines = parse_and_collect(spark, SALES, expected_errors)
    assert {
        line.line_text: (line.reason, line.column_name) for line in lines
    } == expected_errors


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a"",' * 50_000
    (line,) = parse_and_collect(spark, CUSTOMER, [f'"1",NULL,"", \\ ,"{text}"'])
    assert [line[name] for name in CUSTOMER.columns] == [
        1,
        "NULL",
        None,
        " \\ ",
        'a",' * 50_000,
    ]
