"""Compare every job that has an exact result against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tempoboard.catalog import JOBS
from tempoboard.sql import has_sql, load_sql
from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings


@pytest.fixture(scope="module", params=["samples", "crowded", "empty"])
def comparisons(request, spark):
    """Run the selected jobs' comparisons concurrently on one dataset; yield futures by job name."""
    dataset_path = request.getfixturevalue(request.param)
    data_dir = str(
        dataset_path / "sf0.01" if request.param == "samples" else dataset_path
    )
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
        and test.callspec.params["comparisons"] == request.param
    ]

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, load_sql(name))

    with settings(spark, LARGE_DATA_CONF if request.param == "crowded" else {}):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
