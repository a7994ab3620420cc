"""Every report with reference SQL matches DuckDB, on the sf0.01 tables and
on the small odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from flightdeck.plans import reports
from flightdeck.plans.sql import reference_sql
from flightdeck.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", [n for n in reports.REPORT_NAMES if n in SQL])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    _, inputs = reports.REPORTS[name]
    df = reports.build_report(name, {t: read_table(spark, data_dir, t) for t in inputs})
    cols, expected = duckdb_rows(data_dir, SQL[name])
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)
