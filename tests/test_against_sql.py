"""Every job with a reference SQL query must return the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from freightlens.jobs import all_jobs, sql_files
from tests.support import LARGE_DATA_CONF, assert_matches_sql


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a comparison future for each selected job on one dataset. The jobs are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_dir":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def compare_with_sql(job):
        assert_matches_sql(all_jobs()[job](session, data_dir), data_dir, job)

    selected_jobs = {
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {job: pool.submit(compare_with_sql, job) for job in sorted(selected_jobs)}


@pytest.mark.parametrize("job", [name for name in all_jobs() if name in sql_files()])
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
