"""Tests that streams match batch results despite out-of-order data and mid-batch failures."""

import os
import random
import time
from datetime import datetime, timedelta
from importlib.resources import files

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import generate_dirty_tables, make_sale, write_source
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    frame,
    stop_before_publishing,
)
from tillhouse.model.retail import CUSTOMER, SALES
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.landing import LandingArea
from tillhouse.sources.members import build_source_lookups
from tillhouse.streaming import customers, extracts, facts, totals, visits


def backdate_files(paths, days=30):
    timestamp = time.time() - days * 24 * 3600
    for path in paths:
        os.utime(path, (timestamp, timestamp))


@pytest.fixture
def arriving(spark, tmp_path):
    return SourceFolder(spark, str(tmp_path / "arriving"))


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Stream a table in three chunks of randomly ordered rows, failing during the second.

    The third chunk is backdated by a month to simulate a restored file.
    """

    def run(table_name, start_query, last_written_table):
        rows = generate_dirty_tables()[table_name]
        random.Random(5).shuffle(rows)

        def ingest_chunk(chunk_index):
            write_source(
                tmp_path / "arriving",
                {table_name: rows[chunk_index::3]},
                f"part{chunk_index}",
            )
            backdate_files((tmp_path / "arriving").rglob("part2.parquet"))
            start_query().awaitTermination()

        ingest_chunk(0)
        first_snapshot_df = last_written_table.read()
        with stop_before_publishing(monkeypatch, last_written_table):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                ingest_chunk(1)
        ingest_chunk(2)
        return first_snapshot_df

    return run


def test_hourly_store_sales(warehouse, dirty, arriving, feed):
    job = totals.HourlyStoreSales(warehouse)
    feed(
        "retail_sales",
        lambda: job.start(arriving.table_stream(SALES)),
        job.report.table,
    )
    assert_matches_sql(job.read(), totals.stream_hourly_store_sales, dirty.path)
    invalid_df = dirty.table(SALES).where(
        "store_id IS NULL OR transaction_time IS NULL"
    )
    assert_rows_equal(job.rejected.read().drop("reason"), invalid_df.collect())


def test_corrected_store_totals(warehouse, dirty, arriving, feed):
    job = totals.CorrectedStoreTotals(warehouse)
    extract_df = dirty.table(SALES)
    feed(
        "sales_delta",
        lambda: job.start(extract_df, arriving.delivery_stream(SALES)),
        job.report,
    )
    job.store(dirty.deliveries(SALES), 2)
    assert_matches_sql(job.read(), totals.stream_corrected_store_totals, dirty.path)


def test_resolved_sales(warehouse, dirty, arriving, feed):
    job = facts.SalesResolver(
        warehouse, build_source_lookups(dirty, SALES.parents, reused=True)
    )
    feed(
        "retail_sales",
        lambda: job.start(arriving.table_stream(SALES)),
        job.rejected.table,
    )
    assert_matches_sql(job.read(), facts.stream_resolve_sales, dirty.path)
    reasons_df = job.rejected.read().select("reason").distinct()
    assert_rows_equal(reasons_df, [("null_id",), ("no_store",), ("no_product",)])
    assert job.rejected.read().count() == job.rejected.read().distinct().count()


def test_customer_visits(warehouse, dirty, arriving, feed):
    job = visits.CustomerVisits(warehouse)
    feed(
        "retail_sales",
        lambda: job.start(arriving.table_stream(SALES)),
        job.visits.table,
    )
    job.store(dirty.table(SALES), 2)
    assert_matches_sql(job.read(), visits.stream_customer_visits, dirty.path)


def test_late_sale_merges_visits_across_month_boundary(spark, warehouse, empty_dir):
    job = visits.CustomerVisits(warehouse)
    job.start(SourceFolder(spark, empty_dir).table_stream(SALES)).awaitTermination()
    first = datetime(2023, 1, 31, 23, 40)
    middle = first + timedelta(minutes=30)
    last = first + timedelta(minutes=60)
    for batch_id, event_times in enumerate([(first, last), (middle,)], start=1):
        rows = [make_sale(1, customer=2, time=event_time) for event_time in event_times]
        job.store(frame(spark, rows, SALES.schema), batch_id)
    assert_rows_equal(job.read(), [(2, 100, first, last, 3, 3)])


def test_customer_merge_preserves_surrogate_keys(warehouse, dirty, arriving, feed):
    job = customers.CustomerMerge(warehouse)
    extract_df = dirty.table(CUSTOMER)
    first_snapshot_df = feed(
        "customer_delta",
        lambda: job.start(extract_df, arriving.delivery_stream(CUSTOMER)),
        job.dimension.table,
    )
    reference_sql = (
        files("tillhouse.streaming") / "sql" / "newest_customers.sql"
    ).read_text()
    assert_rows_equal(
        job.read().drop("customer_key"),
        connect_duckdb(dirty.path).execute(reference_sql).fetchall(),
    )
    keys_by_id = dict(job.read().select("id", "customer_key").collect())
    assert sorted(keys_by_id.values()) == list(range(1, len(keys_by_id) + 1))
    assert (
        dict(first_snapshot_df.select("id", "customer_key").collect()).items()
        < keys_by_id.items()
    )


def test_each_landed_file_is_staged_exactly_once(
    warehouse, dirty, monkeypatch, tmp_path
):
    job = extracts.ExtractIngest(warehouse)
    lines_df = dirty.delivered_lines(SALES)
    landing_area = LandingArea(
        warehouse.landing_area("sales").folder, lines_per_part=25
    )
    landing_area.land(lines_df.where("file_name = 'clean.csv'"))
    with stop_before_publishing(monkeypatch, job.log.table):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.start(landing_area).awaitTermination()
    job.start(landing_area).awaitTermination()
    landing_area.land(lines_df)
    backdate_files((tmp_path / "warehouse" / "landing").rglob("part-*"))
    job.start(landing_area).awaitTermination()
    assert_matches_sql(job.read(), extracts.stream_ingest_extracts, dirty.path)
    data_line_count = lines_df.where("line_no > 1").count()
    assert job.staged.read().count() + job.rejected.read().count() == data_line_count
