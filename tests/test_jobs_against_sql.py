"""Compare every job that has a reference SQL query with that query's result in DuckDB on the same tables."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from oddsloom.plans.catalog import JOBS
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows,
    query,
    run_jobs_concurrently,
    settings,
)


def _get_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


SQL_BY_JOB = {name: sql for name in JOBS if (sql := _get_job_sql(name))}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def results(request, spark):
    """Run the jobs on a dataset and return its directory and a function that looks up each job's result."""
    data_dir = request.getfixturevalue(request.param)
    with settings(spark, LARGE_TABLE_CONF if request.param == "awkward_dir" else {}):
        return data_dir, run_jobs_concurrently(spark, SQL_BY_JOB, data_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(results, name):
    data_dir, get_result = results
    assert_rows(get_result(name), query(data_dir, SQL_BY_JOB[name]))
