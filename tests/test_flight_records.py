"""Flight records from status messages made up for the test, taken in file by
file, with a restart and a failure on the way."""

from __future__ import annotations

import datetime as dt

import pytest

from flightdeck.schemas import FLIGHT_EVENTS_SCHEMA
from flightdeck.streaming import records
from tests.test_feed_replay import D1, D2, msg

T = dt.datetime

FILES = [
    [
        msg(1, D1, "10", "SCHEDULED", T(2015, 3, 30), T(2015, 3, 30)),
        msg(2, D1, "10", "Departed", T(2015, 3, 31, 8, 5), T(2015, 3, 31, 8, 6), 5),
        msg(3, D2, "11", "DELAYED", T(2015, 3, 31, 9), T(2015, 3, 31, 9), 30),
        msg(4, D2, "12", "CANCELLED", T(2015, 3, 31, 9), T(2015, 3, 31, 9), None, "B"),
    ],
    [
        # Delivered again as another flight: the first copy counts.
        msg(4, D1, "99", "CANCELLED", T(2015, 3, 31, 23), T(2015, 3, 31, 10), None, "C"),
        msg(5, D1, "10", "WHEELS_OFF", T(2015, 3, 31, 8, 20, 59), T(2015, 3, 31, 10)),
        # Before take-off by its clock, so that the time in the air is below zero.
        msg(6, D1, "10", "WHEELS_ON", T(2015, 3, 31, 8, 19, 58), T(2015, 3, 31, 10)),
    ],
    [
        msg(7, D1, "10", "DEPARTED", T(2015, 3, 31, 8, 4), T(2015, 3, 31, 11), 4),
        msg(8, D1, "10", "ARRIVED", T(2015, 3, 31, 10), T(2015, 3, 31, 11), -7),
        msg(9, D1, "10", "ARRIVED", T(2015, 3, 31, 10), T(2015, 3, 31, 11), 12),
        msg(10, D2, "12", "DIVERTED", T(2015, 4, 1, 6), T(2015, 4, 1, 6), None, "ORD"),
    ],
]

EXPECTED = {
    (2015, 3, 31, "AA", "10", "ATL", "JFK", "N1", 5, 15, -2, 100, "12", 0, 0, None),
    (2015, 4, 1, "AA", "12", "ATL", "JFK", "N1", None, None, None, None, None, 1, 1, "B"),
}


def test_records_after_restart_and_failure(spark, tmp_path, monkeypatch):
    feed, state, checkpoint = (str(tmp_path / n) for n in ("feed", "state", "checkpoint"))

    def take_in(rows=()):
        if rows:
            spark.createDataFrame(rows, FLIGHT_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        return records.run_flight_records(spark, feed, state, checkpoint, max_files_per_trigger=1)

    assert take_in(FILES[0]).read().count() == 2
    take_in(FILES[1])
    drop_old = records.FlightRecords._drop_old
    monkeypatch.setattr(records.FlightRecords, "_drop_old", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        take_in(FILES[2])
    monkeypatch.setattr(records.FlightRecords, "_drop_old", drop_old)
    assert {tuple(r) for r in take_in().read().collect()} == EXPECTED
    assert take_in().read().count() == 2


def test_many_batches_keep_only_recent_files(spark, tmp_path):
    kept = records.FlightRecords(spark, str(tmp_path))
    assert kept.read().count() == 0
    messages = spark.createDataFrame(FILES[0] + FILES[2], FLIGHT_EVENTS_SCHEMA)
    for batch in range(4):
        kept.apply_batch(messages.where(f"event_id % 4 = {batch}"), batch)
    assert kept.read().count() == 2
    assert len(list((tmp_path / "records").glob("*/flight_month=2015-03"))) == 2
