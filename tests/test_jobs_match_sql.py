"""Check that every job with an exact result matches its equivalent SQL in DuckDB.

Scheduling overhead dominates on tables this small, so the selected jobs of each test class run
concurrently and each test waits only for its own future.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_INPUT_CONF, assert_matches_sql, settings
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.jobs import all_jobs

parametrize_exact_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in all_jobs().items()
        if equivalent_sql(job)
    ],
)


def compare_selected_jobs(request, spark, source_dir):
    def run_and_compare(job):
        assert_matches_sql(job(spark, source_dir), job, source_dir)

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_and_compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample_tables(request, spark, data_dir):
    yield from compare_selected_jobs(request, spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="class")
def on_dirty_tables(request, spark, dirty_dir):
    with settings(spark, LARGE_INPUT_CONF):
        yield from compare_selected_jobs(request, spark, dirty_dir)


class TestOnSampleTables:
    @parametrize_exact_jobs
    def test_job(self, on_sample_tables, job):
        on_sample_tables[job].result()


class TestOnDirtyTablesTreatedAsLarge:
    @parametrize_exact_jobs
    def test_job(self, on_dirty_tables, job):
        on_dirty_tables[job].result()
