"""Tests comparing each job with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starhatch.jobs import discover_jobs
from starhatch.session import scoped_settings
from starhatch.statements import load_sql_statements
from tests.support import LARGE_DATA_SETTINGS, to_multiset, query

JOBS = discover_jobs()
STATEMENTS = load_sql_statements()


def run(spark, name, data_dir, settings):
    session = spark.newSession()
    with scoped_settings(session, settings):
        result_df = JOBS[name](session, data_dir)
        return result_df.columns, to_multiset(result_df)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since query planning dominates their runtime on small tables."""
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module and "results" in item.fixturenames:
            name = item.callspec.params["name"]
            tables = item.callspec.params["tables"]
            settings = LARGE_DATA_SETTINGS if tables == "awkward" else {}
            futures[name, tables] = pool.submit(
                run, spark, name, request.getfixturevalue(f"{tables}_dir"), settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["catalog", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, results, name, tables):
    columns, rows = results[name, tables].result()
    reference_result = query(request.getfixturevalue(f"{tables}_dir"), STATEMENTS[name])
    expected = to_multiset(reference_result.fetchall())
    assert columns == reference_result.columns
    assert (rows - expected, expected - rows) == ({}, {})
    assert rows or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_job_without_reference_sql_accepts_empty_tables(results, name, tables):
    columns, rows = results[name, tables].result()
    assert columns and not rows


def test_every_sql_statement_has_matching_job():
    assert STATEMENTS.keys() <= JOBS.keys()
