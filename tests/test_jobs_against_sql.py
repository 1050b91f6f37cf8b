"""Tests that every job expressible in SQL returns the same result as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from quayside.cli import JOBS
from quayside.session import session_settings
from tests.building import CLUSTER_LIKE_SETTINGS
from tests.comparing import assert_same_table, run_sql

# A job's reference query is the constant with its uppercased name in the sibling ``_sql`` module.
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def run_selected_jobs(request, spark, data_dir):
    """Run jobs concurrently for the selected tests that use the calling fixture. Return completed futures by job."""
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda name: JOBS[name](spark, data_dir).toArrow(), job)
            for job in jobs
        }


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


def test_reference_queries_are_discovered():
    assert len(SQL_STATEMENTS) >= 75


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(on_sample_tables, small_dir, job):
    assert_same_table(
        on_sample_tables[job].result(), run_sql(SQL_STATEMENTS[job], small_dir)
    )


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(on_awkward_tables, awkward_dir, job):
    expected = run_sql(SQL_STATEMENTS[job], awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(on_awkward_tables[job].result(), expected)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(on_empty_tables, empty_dir, job):
    assert_same_table(
        on_empty_tables[job].result(), run_sql(SQL_STATEMENTS[job], empty_dir)
    )
