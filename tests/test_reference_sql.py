"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from headcount.plans import jobs, reference_sql
from headcount.streaming import jobs as stream_jobs
from headcount.testing import compare, duckdb_connection

GRID = sorted(reference_sql.GRID_SQL)
TABLE_JOBS = sorted(n for n in reference_sql.ALL if n not in reference_sql.GRID_SQL)
STREAMS = sorted(n for n in reference_sql.STREAM_SQL if hasattr(stream_jobs, n))


def _tables(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no tables folder {name}")
    return path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = _tables(data_dir, request.param)
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    ok, msg = compare(getattr(jobs, name)(spark, path), con, reference_sql.ALL[name])
    assert ok, msg


# The grid jobs emit every 15-minute point of each place's history; the smallest tables suffice.
@pytest.mark.parametrize("name", GRID)
def test_grid_job_matches_reference_sql(spark, data_dir, name):
    path = _tables(data_dir, "sf0.001")
    ok, msg = compare(getattr(jobs, name)(spark, path), duckdb_connection(path), reference_sql.ALL[name])
    assert ok, msg


@pytest.mark.parametrize("name", STREAMS)
def test_stream_final_table_matches_reference_sql(spark, data_dir, name):
    path = _tables(data_dir, "sf0.001")
    ok, msg = compare(getattr(stream_jobs, name)(spark, path), duckdb_connection(path), reference_sql.STREAM_SQL[name])
    assert ok, msg
