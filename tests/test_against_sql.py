"""Compare every job with an exact result to its reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from territory_stats import sql_specs
from territory_stats.catalog import JOBS
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL_SPECS = [name for name in JOBS if name in sql_specs.names()]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(name: str, data_dir: str) -> int:
        return assert_matches_sql(JOBS[name](spark, data_dir), data_dir, name)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPECS)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, name, data):
    rows_compared = comparisons[name, data].result()
    assert rows_compared > 0 or data == "empty_dir"
