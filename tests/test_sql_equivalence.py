"""Every job over a table folder that has a SQL statement of what it returns
is compared with that statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from dispatchlake.plans import over_tables, streaming_jobs, warehouse_jobs
from dispatchlake.plans.sql import sql_text, sql_names
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def job(name):
    for module in (over_tables, warehouse_jobs, streaming_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    con = duck(sf001)
    want = rows_of_duck(con, sql_text(name))
    got = rows_of_spark(df)
    assert_same_rows(got, want, df.columns)


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = job(name)(spark, odd)
    con = duck(odd)
    want = rows_of_duck(con, sql_text(name))
    got = rows_of_spark(df)
    assert_same_rows(got, want, df.columns)
