"""Test that jobs match their SQL definitions, where present, and all jobs handle empty input."""

import pytest

from slotcast.catalog import jobs
from slotcast.definitions import list_definition_names
from tests.support import (
    assert_same_records,
    run_sql_definition,
    get_physical_plan,
    collect_records,
    running_ahead,
)

JOBS = jobs()
SQL_DEFINED_JOBS = sorted(JOBS.keys() & list_definition_names())
EXPECTED_EMPTY_INPUT_RESULTS = {
    "model_coefficients": [
        dict(term="intercept", train_rows=0, train_noshows=0, coefficient=None)
    ]
}


@pytest.fixture(scope="module")
def on_messy_tables(request, at_scale, messy):
    def run_job(job):
        df = JOBS[job](at_scale, messy)
        return collect_records(df), get_physical_plan(df)

    with running_ahead(request, "on_messy_tables", run_job) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample):
    def run_job(job):
        return collect_records(JOBS[job](spark, sample))

    with running_ahead(request, "on_sample_tables", run_job) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty):
    def run_job(job):
        return collect_records(JOBS[job](spark, empty))

    with running_ahead(request, "on_empty_tables", run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", SQL_DEFINED_JOBS)
def test_matches_sql_on_messy_skewed_data_without_broadcasts(
    job, on_messy_tables, messy
):
    actual, plan = on_messy_tables[job].result()
    assert actual
    assert_same_records(actual, run_sql_definition(messy, job))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("job", SQL_DEFINED_JOBS)
def test_matches_sql_on_sample_data(job, on_sample_tables, sample):
    assert_same_records(on_sample_tables[job].result(), run_sql_definition(sample, job))


@pytest.mark.parametrize("job", sorted(JOBS))
def test_handles_empty_tables(job, on_empty_tables, empty):
    expected = (
        run_sql_definition(empty, job)
        if job in SQL_DEFINED_JOBS
        else EXPECTED_EMPTY_INPUT_RESULTS.get(job, [])
    )
    assert_same_records(on_empty_tables[job].result(), expected)
