"""Test that every deterministic job matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollcall.jobs import JOBS
from rollcall.sql_specs import SPEC_FILES, spec_sql
from tests.comparing import assert_results_equal, run_sql

# These jobs report on the source tables themselves, so they return rows even when the tables are empty.
_ROWS_WHEN_EMPTY = {"source_extract": 30, "orphan_key_audit": 10}


@pytest.fixture(scope="module")
def results(spark, request, small, awkward, empty):
    """Run the jobs for the selected tests and yield their futures.

    Jobs run concurrently because query planning dominates the runtime on such small tables.
    """
    sources = {"small": small, "awkward": awkward, "empty": empty}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, school):
        return JOBS[name](spark, sources[school]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["school"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("school", ["small", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in SPEC_FILES])
def test_job_matches_reference_sql(results, request, name, school):
    assert_results_equal(
        results[name, school].result(),
        run_sql(request.getfixturevalue(school), spec_sql(name)),
    )


@pytest.mark.parametrize("school", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(results, name, school):
    assert results[name, school].result().num_rows == _ROWS_WHEN_EMPTY.get(name, 0)
