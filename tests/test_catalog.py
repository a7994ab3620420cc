"""Setting up the reporting database, on rows made up for the test."""

from __future__ import annotations

import pytest

from flightdeck.schemas import TABLE_SCHEMAS
from flightdeck.sources.catalog import database_profile, provision_database


def test_database_is_replaced_not_doubled(spark, tmp_path):
    tables = {t: spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ("flights", "airports")}
    tables["airlines"] = spark.createDataFrame([("A1", ""), ("A1", ""), (None, None)], TABLE_SCHEMAS["airlines"])
    for _ in range(2):
        provision_database(spark, "reporting_test", str(tmp_path), tables)
        rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in database_profile(spark, "reporting_test").collect()}
        assert len(rows) == 42
        assert rows["airlines", "airline"] == ("string", 3, 2)
        assert rows["airports", "latitude"] == ("double", 0, 0)
        assert rows["flights", "year"] == ("int", 0, 0)
    reasons = spark.table("reporting_test.cancellation_reasons").orderBy("code").collect()
    assert [tuple(r) for r in reasons] == [
        ("A", "Airline/Carrier"), ("B", "Weather"), ("C", "National Air System"), ("D", "Security"),
    ]
    described = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED reporting_test.flights").collect()}
    assert described["Comment"]


def test_other_tables_are_left_alone(spark, tmp_path):
    spark.sql(f"CREATE DATABASE other_test LOCATION '{tmp_path}/other'")
    spark.sql("CREATE TABLE other_test.airports (a int) USING parquet")
    with pytest.raises(ValueError, match="not an external table"):
        provision_database(spark, "other_test", str(tmp_path), {})
    assert spark.table("other_test.airports").columns == ["a"]
