"""Every job with reference SQL matches DuckDB over the same tables, on the
sf0.01 data and on the small odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from flightdeck import jobs
from flightdeck.plans import reports
from flightdeck.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

SQL = reference_sql()
NAMES = sorted(n for n in SQL if n not in reports.REPORTS)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, SQL[name])
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)
