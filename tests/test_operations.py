"""Operations and aircraft queries on flights made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightdeck.plans import aircraft, operations, punctuality, quality
from flightdeck.schemas import FLIGHT_EVENTS_SCHEMA, FLIGHTS_SCHEMA
from tests.test_feed_replay import D1, msg

BASE = {
    "year": 2015, "month": 1, "day": 31, "airline": "AA", "flight_number": "1", "tail_number": "N1", "origin_airport": "ATL",
    "destination_airport": "JFK", "scheduled_departure_time": "0900", "cancelled": 0, "diverted": 0, "departure_delay": 0,
}


def flights(spark, *rows):
    return spark.createDataFrame([tuple((BASE | r).get(c) for c in FLIGHTS_SCHEMA.names) for r in rows], FLIGHTS_SCHEMA)


def test_rebooking(spark):
    gone = {"cancelled": 1}
    found = operations.rebooking_after_cancellation(
        flights(
            spark,
            gone | {"flight_number": "1"},
            gone | {"flight_number": "1"},
            gone | {"flight_number": "2", "scheduled_departure_time": "2400"},
            gone | {"flight_number": "3", "year": 2016, "month": 5, "day": 1},
            gone | {"flight_number": "4", "destination_airport": None},
            gone | {"flight_number": "5", "scheduled_departure_time": "0900\n"},
            # The same minute is too early; diverted and cancelled flights don't help.
            {"flight_number": "6"},
            {"flight_number": "7", "scheduled_departure_time": "0901", "diverted": 1},
            {"flight_number": "9", "scheduled_departure_time": "1000"},
            {"flight_number": "10", "scheduled_departure_time": "1000"},
            {"flight_number": "8", "scheduled_departure_time": "1000", "airline": "BB"},
            {"flight_number": "11", "month": 2, "day": 1, "scheduled_departure_time": "0000"},
            {"flight_number": "12", "year": 2016, "month": 1, "day": 1, "scheduled_departure_time": "0001"},
        )
    )
    assert {(r.flight_number, r.next_airline, r.next_flight_number, r.wait_minutes) for r in found.collect()} == {
        ("1", "AA", "10", 60),
        ("2", "AA", "12", 334 * 1440 + 1),
        ("3", None, None, None),
    }
    assert found.count() == 3


def test_taxi_queues_are_cut_at_midnight(spark):
    found = operations.taxi_out_queue_peaks(
        flights(
            spark,
            {"flight_number": "1", "taxi_out": 10},
            {"flight_number": "1", "taxi_out": 10},
            {"flight_number": "2", "taxi_out": 5, "departure_delay": 9},
            {"flight_number": "3", "taxi_out": 5, "departure_delay": 10},
            {"flight_number": "4", "taxi_out": 20, "scheduled_departure_time": "2350", "origin_airport": "JFK"},
            {"flight_number": "5", "taxi_out": 5, "scheduled_departure_time": "0001", "departure_delay": -2, "origin_airport": "ORD"},
            {"flight_number": "6", "taxi_out": 0},
            {"flight_number": "7", "taxi_out": 9, "departure_delay": None},
        )
    )
    assert {tuple(r) for r in found.collect()} == {
        ("ATL", dt.date(2015, 1, 31), 2, 549),
        ("JFK", dt.date(2015, 1, 31), 1, 1430),
        ("JFK", dt.date(2015, 2, 1), 1, 0),
        ("ORD", dt.date(2015, 1, 30), 1, 1439),
        ("ORD", dt.date(2015, 1, 31), 1, 0),
    }


def test_delay_chains(spark):
    def leg(hour, delay, origin, **more):
        return {"scheduled_departure_time": f"{hour:02}00", "departure_delay": delay, "origin_airport": origin} | more

    found = aircraft.delay_chain_origins(
        flights(
            spark,
            leg(6, 10, "ATL"), leg(7, 20, "JFK"), leg(8, 5, "ORD"), leg(9, None, "ATL"), leg(10, 7, "JFK"), leg(11, -3, "ATL"),
            leg(12, 4, "ATL"), leg(12, 4, "ATL"),
            leg(13, 4, "ATL", day=1), leg(14, 4, "ATL", tail_number="N2"), leg(14, 4, "ATL", tail_number=None),
        )
    )
    assert {tuple(r) for r in found.collect()} == {("ATL", 4, 1, 2, 25, 3), ("JFK", 1, 0, 0, 0, 1)}


def test_idle_spells(spark):
    days = [(12, 30), (12, 30), (12, 31)]
    found = aircraft.tail_idle_spells(
        flights(
            spark,
            *[{"year": 2014, "month": m, "day": d} for m, d in days],
            {"day": 3}, {"day": 5, "cancelled": 1}, {"day": 10}, {"day": 30, "month": 2}, {"day": 9, "tail_number": "N2"},
        )
    )
    assert {tuple(r) for r in found.collect()} == {
        ("N1", dt.date(2015, 1, 1), dt.date(2015, 1, 2), 2, 2015, 6),
        ("N1", dt.date(2015, 1, 4), dt.date(2015, 1, 9), 6, 2015, 6),
    }


def test_legs_without_destination_come_first(spark):
    legs = flights(
        spark,
        {"destination_airport": None}, {"destination_airport": "ATL"},
        {"scheduled_departure_time": "1000", "destination_airport": "JFK"},
    )
    assert aircraft.aircraft_rotations(legs).first().breaks == 1


def test_delays_are_ordered_by_number(spark):
    legs = flights(
        spark, {"arrival_delay": "9"}, {"arrival_delay": "100"}, {"scheduled_departure_time": "1000", "departure_delay": 5}
    )
    found = aircraft.late_aircraft_propagation(legs).first()
    assert (found.legs, found.late_inbound, found.avg_delay_late_inbound) == (2, 1, 5.0)


def test_clock_followed_by_a_line_break_is_invalid(spark):
    rows = quality.invalid_clock_values(flights(spark, {"departure_time": "0830\n"}, {"departure_time": "0830"}))
    assert rows.where(F.col("column_name") == "departure_time").first().invalid == 1


def test_chronically_late_flights(spark):
    def month(year, month, late, on_time):
        days = range(1, late + on_time + 1)
        return [{"year": year, "month": month, "day": d, "departure_delay": int(d <= late)} for d in days]

    rows = month(2014, 11, 2, 2) + month(2014, 12, 3, 2) + month(2015, 1, 4, 0) + month(2015, 2, 3, 0) + month(2015, 3, 5, 1)
    # A second, late row of a date makes it a delayed one, and counts no date twice.
    rows += [{"year": 2014, "month": 12, "day": 5, "arrival_delay": " 3.0"}, {"month": 1, "day": 9, "cancelled": 1, "departure_delay": 1}]
    found = punctuality.chronically_late_flights(flights(spark, *rows))
    assert {tuple(r) for r in found.collect()} == {
        ("AA", "1", "ATL", dt.date(2014, 12, 1), dt.date(2015, 1, 1), 2, 9, 8),
        ("AA", "1", "ATL", dt.date(2015, 3, 1), dt.date(2015, 3, 1), 1, 6, 5),
    }


def test_punctuality_against_expected(spark):
    rows = [{"airline": a, "departure_delay": d, "origin_airport": o} for a, d, o in
            [("AA", 0, "ATL"), ("AA", 1, "ATL"), ("BB", 1, "ATL"), ("BB", None, "ATL"), ("BB", 5, "JFK")]]
    found = {r.airline: tuple(r)[1:] for r in punctuality.airline_punctuality_vs_expected(flights(spark, *rows)).collect()}
    assert found == {"AA": (2015, 2, 1, 1.0, 100.0), "BB": (2015, 3, 1, 1.0, 100.0)}


def test_overnight_positions(spark):
    found = aircraft.fleet_overnight_positions(
        flights(
            spark,
            {"day": 1}, {"day": 1}, {"day": 1, "scheduled_departure_time": "2300", "destination_airport": "ORD"},
            {"day": 3, "destination_airport": None}, {"day": 5}, {"day": 2, "tail_number": "N2", "destination_airport": "ORD"},
        )
    )
    day = lambda d: dt.date(2015, 1, d)
    assert {tuple(r) for r in found.collect()} == {("ORD", day(1), 1, 0), ("ORD", day(2), 2, 1), ("JFK", day(5), 1, 0)}


def test_delay_notices(spark):
    at = lambda hour, minute=0: dt.datetime(2015, 3, 31, hour, minute)
    messages = [
        msg(1, D1, "1", "DEPARTED", at(9), at(9), 60),
        msg(2, D1, "1", "delayed", at(6), at(6), 10),
        msg(3, D1, "1", "DELAYED", at(7, 30), at(8), 20),
        # Too late, and one without a delay.
        msg(4, D1, "1", "DELAYED", at(8), at(8), 55),
        msg(5, D1, "1", "DELAYED", at(7, 45), at(8)),
        msg(6, D1, "2", "DEPARTED", at(9), at(9), 15),
        msg(7, D1, "3", "DEPARTED", at(9), at(9), 14),
        msg(7, D1, "3", "DEPARTED", at(9), at(10), 99),
    ]
    found = punctuality.delay_notice_accuracy(spark.createDataFrame(messages, FLIGHT_EVENTS_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("AA", 2, 1, 30.0, 40.0, 1)]
