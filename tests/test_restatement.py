"""Restating reports after corrections, on flights made up for the test."""

from __future__ import annotations

import pytest

from flightdeck.plans import restatement
from flightdeck.plans.reports import REPORT_NAMES


def counts(found):
    return {r.report: tuple(r)[1:] for r in found.collect()}


def test_rows_pair_off_one_to_one(spark):
    schema = "a string, b int"
    before = spark.createDataFrame([("x", 1), ("x", 1), ("x", 1), (None, None), ("y", 2)], schema)
    after = spark.createDataFrame([("x", 1), (None, None), (None, None), ("Y", 2)], schema)
    compared = restatement.compare_rows(before, after)
    assert tuple(restatement.change_counts(compared, "r").first()) == ("r", 5, 4, 2, 3, 2)
    changes = sorted(map(str, map(tuple, restatement.changed_rows(compared).collect())))
    assert changes == sorted(
        ["('x', 1, 'withdrawn')"] * 2 + ["('y', 2, 'withdrawn')", "('Y', 2, 'added')", "(None, None, 'added')"]
    )
    nothing = restatement.compare_rows(before.limit(0), after.limit(0))
    assert tuple(restatement.change_counts(nothing, "r").first()) == ("r", 0, 0, 0, 0, 0)
