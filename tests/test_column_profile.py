"""The null profile of the flights table against plain Python counting over
the collected rows, on the odd tables and at sf0.01."""

from __future__ import annotations

import re

import pytest

from flightdeck.plans.quality import column_null_profile
from flightdeck.schemas import FLIGHT_COLUMNS, STRING_FLIGHT_COLUMNS
from flightdeck.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows

# White space as a regular expression's \s matches it in Java.
BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


@pytest.mark.parametrize("which", ["odd_dir", "sf001"])
def test_null_profile_matches_counting(spark, request, which):
    flights = read_table(spark, request.getfixturevalue(which), "flights")
    rows = [r.asDict() for r in flights.collect()]
    expected = []
    for c in FLIGHT_COLUMNS:
        values = [r[c] for r in rows]
        nulls = sum(v is None for v in values)
        blanks = sum(v is not None and BLANK.fullmatch(v) is not None for v in values) if c in STRING_FLIGHT_COLUMNS else 0
        expected.append((c, len(rows), nulls, blanks))
    profile = column_null_profile(flights)
    assert profile.columns == ["column_name", "rows", "null_count", "blank_count"]
    assert_same_rows(spark_rows(profile), expected)
    assert any(n > 0 for _, _, n, _ in expected)
