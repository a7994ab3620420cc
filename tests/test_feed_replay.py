"""The feed job applied batch by batch, with the last batch applied twice as
after a failure, ends in the same state as one pass over all messages."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from flightdeck.schemas import FLIGHT_EVENTS_SCHEMA
from flightdeck.streaming import feed
from tests.compare import assert_same_rows, spark_rows

T = dt.datetime
D1 = dt.date(2015, 3, 31)
D2 = dt.date(2015, 4, 1)


def msg(event_id, date, flight, kind, ts, received, delay=None, detail=None, origin="ATL"):
    return (event_id, date, "AA", flight, origin, "JFK", "N1", kind, ts, received, delay, detail)


# Status messages made up for the test, with the odd cases of a real feed.
BATCH_0 = [
    msg(1, D1, "10", "DEPARTED", T(2015, 3, 31, 8, 5), T(2015, 3, 31, 8, 6), 5),
    msg(2, D1, "10", "ARRIVED", T(2015, 3, 31, 10, 30), T(2015, 3, 31, 10, 31), 20),
    # received more than two hours after it happened; lower-case type
    msg(3, D1, "11", "departed", T(2015, 3, 31, 23, 50), T(2015, 4, 1, 3, 0), 0),
    msg(4, D2, "12", "CANCELLED", T(2015, 4, 1, 6, 0), T(2015, 4, 1, 6, 1), None, "B"),
    # the same message delivered twice in one batch
    msg(4, D2, "12", "CANCELLED", T(2015, 4, 1, 6, 0), T(2015, 4, 1, 6, 2), None, "B"),
    # no flight date
    msg(7, None, "14", "DEPARTED", T(2015, 4, 1, 8, 20), T(2015, 4, 1, 8, 21), 1),
]
BATCH_1 = [
    # delivered again one batch later
    msg(1, D1, "10", "DEPARTED", T(2015, 3, 31, 8, 5), T(2015, 3, 31, 9, 0), 5),
    # delivered again with a flight date in another month
    msg(2, D2, "10", "ARRIVED", T(2015, 3, 31, 10, 30), T(2015, 4, 1, 9, 0), 20),
    msg(5, D2, "13", "DEPARTED", T(2015, 4, 1, 8, 10), T(2015, 4, 1, 8, 11), 12, origin="ORD"),
    msg(6, D2, "13", "ARRIVED", T(2015, 4, 1, 10, 0), T(2015, 4, 1, 10, 0), None, origin="ORD"),
    # no flight date, delivered again one batch later
    msg(7, None, "14", "DEPARTED", T(2015, 4, 1, 8, 20), T(2015, 4, 1, 8, 25), 1),
]


@pytest.fixture(scope="module")
def replayed(spark):
    state = feed.FeedState(spark, tempfile.mkdtemp(prefix="feed-state-"))
    batches = [spark.createDataFrame(b, FLIGHT_EVENTS_SCHEMA) for b in (BATCH_0, BATCH_1)]
    state.apply_batch(batches[0], 0)
    state.apply_batch(batches[1], 1)
    state.apply_batch(batches[1], 1)
    messages = spark.createDataFrame(BATCH_0 + BATCH_1, FLIGHT_EVENTS_SCHEMA)
    return state, messages, feed.first_copies(messages)


def test_events_kept_once(replayed):
    state, _, clean = replayed
    assert_same_rows(spark_rows(feed.clean_events(state)), spark_rows(clean.select(*feed.EVENT_COLUMNS)))
    assert feed.clean_events(state).count() == 7


def test_departure_windows(replayed):
    state, _, clean = replayed
    expected = feed.departure_windows(clean).select("origin_airport", "window_start", "window_end", "departures")
    actual = feed.departures_table(state).select(*expected.columns)
    assert_same_rows(spark_rows(actual), spark_rows(expected))


def test_lateness(replayed):
    state, _, clean = replayed
    expected = feed.lateness_by_hour(clean).drop("received_date")
    actual = feed.lateness_table(state).select(*expected.columns)
    assert_same_rows(spark_rows(actual), spark_rows(expected))


def test_status_board_and_cancellations(replayed):
    state, messages, clean = replayed
    status = feed.flight_status(clean, messages)
    assert_same_rows(spark_rows(feed.status_table(state).select(*status.columns)), spark_rows(status))
    # The copy delivered with another flight date counts for its message's flight.
    first = feed.status_table(state).where("flight_number = '10'").collect()
    assert [(r.flight_date, r.last_received_ts) for r in first] == [(D1, T(2015, 4, 1, 9, 0))]
    board = feed.on_time_board(clean)
    assert_same_rows(spark_rows(feed.board_table(state).select(*board.columns)), spark_rows(board))
    cancelled = feed.cancelled_flights(clean)
    stored = state.read("cancellations").select(*cancelled.columns)
    assert_same_rows(spark_rows(stored), spark_rows(cancelled))
