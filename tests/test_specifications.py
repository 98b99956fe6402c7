"""Test that every job with a SQL specification returns the same rows as its query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokelake.jobs import JOBS
from spokelake.specification import get_job_sql
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield a comparison future per selected job, run concurrently because jobs on small tables mostly wait."""

    def compare(job):
        assert_matches_sql(job(spark, data_dir), data_dir, get_job_sql(job))

    job_names = (
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(compare, JOBS[name]) for name in dict.fromkeys(job_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_sql_specification(comparisons, name):
    comparisons[name].result()
