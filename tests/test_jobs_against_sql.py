"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from seatpost.plans.catalog import JOBS, result_sql
from tests.support import assert_same_rows, query, run_selected_jobs


@pytest.fixture(scope="module")
def results(request, spark, module_data_dir):
    return run_selected_jobs(request, spark, module_data_dir)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if result_sql(job)]
)
def test_job_matches_reference_sql(results, module_data_dir, name):
    expected = query(module_data_dir, result_sql(JOBS[name]))
    result = results[name].result()

    assert expected
    assert result.column_names == list(expected[0])
    assert_same_rows(result.to_pylist(), expected)
