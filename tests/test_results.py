"""Tests that run each batch job against its reference SQL, where available, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tickflow.cli import BATCH_JOBS
from tickflow.plans import feeds_sql, markets_sql, replays_sql, shocks_sql, tables_sql

JOBS = {job.__name__: job for job in BATCH_JOBS}
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (feeds_sql, markets_sql, replays_sql, shocks_sql, tables_sql)
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield the selected cases' results as futures. Jobs this small mostly wait, so they run concurrently."""

    def run_job(name, input_dir):
        return JOBS[name](spark, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    assert len(expected) > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(results, name, tables):
    assert len(results[name, tables].result()) == 0
