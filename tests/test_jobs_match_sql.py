"""Compare Spark output with DuckDB results for every job that has a reference SQL query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from offerlake.cli import discover_table_jobs
from tests.support import LARGE_SCALE_CONF, assert_matches_sql


def sql_of(job) -> str | None:
    sql_module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), job.__name__.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Run the selected comparisons concurrently, since query planning dominates small jobs."""
    large_scale_spark = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_spark.conf.set(key, value)
    setups = {
        "sample": (spark, sample),
        "awkward": (large_scale_spark, awkward),
        "empty": (spark, empty),
    }

    def compare(job, tables):
        session, input_dir = setups[tables]
        assert_matches_sql(job(session, input_dir), sql_of(job), input_dir)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", list(filter(sql_of, discover_table_jobs())), ids=lambda job: job.__name__
)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_sql(request, comparisons, tables, job):
    comparisons[request.node].result()
