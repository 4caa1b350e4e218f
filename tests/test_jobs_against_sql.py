"""Compare every job that has an equivalent SQL query with the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopmirror.catalog import get_equivalent_sql, discover_jobs
from tests.support import assert_matches_sql, settings

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_equivalent_sql(job)
}


def compare(spark, name, folder):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, folder),
        get_equivalent_sql(JOBS_WITH_SQL[name]),
        folder,
    )


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop", "empty_shop"])
def comparisons(spark, request):
    """Return a completed comparison future per selected job. Jobs are small, so they run concurrently."""
    folder = request.getfixturevalue(request.param)
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, spark, name, folder) for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["orders_as_of", "daily_merge_log", "stream_hourly_changes"]
)
def test_results_are_independent_of_session_time_zone(spark, odd_shop, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        compare(spark, name, odd_shop)
