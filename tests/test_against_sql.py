"""Every job with a stored SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duckdb_over
from storelens.operators import sql
from storelens.plans import jobs

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, duck, sf001, name):
    job = getattr(jobs, name)
    result = job(spark, sf001)
    expected = duck.execute(sql.statement(name))
    expected_columns = [d[0] for d in expected.description]
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected.fetchall())


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb_over(data_dir("odd"))
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_duck, name):
    """The same comparison over a small copy of the tables with extra nulls, repeated rows
    and repeated keys."""
    result = getattr(jobs, name)(spark, data_dir("odd"))
    expected = odd_duck.execute(sql.statement(name))
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())
