"""The ten reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import reports
from flightdeck.schemas import TABLE_SCHEMAS

ROWS = {
    "airlines": """iata_code,airline
A1,Alpha Air
A2,Alpha Air
B1,Bravo Air
C1,Charlie Air
D1,Dormant Air
""",
    "airports": """iata_code,airport
NOR,North Field
SOU,South Field
TW1,Twin Field
TW2,Twin Field
IDL,Idle Field
""",
    "flights": """row,year,month,airline,origin_airport,destination_airport,departure_delay,arrival_delay,cancellation_reason,air_system_delay,security_delay,airline_delay,late_aircraft_delay,weather_delay
1,2015,1,A1,NOR,SOU,0,0,,,,,,
2,2015,1,A1,SOU,NOR,1,-5,,,,,,
3,2015,1,A2,NOR,SOU,-2,30.0,,10,0,20,0,0
4,2015,2,A1,NOR,SOU,,,B,,,,,
5,2015,2,B1,NOR,TW1,,,D,,,,,
6,2015,2,B1,NOR,TW1,15,,A,,,,,
7,2015,1,B1,TW1,NOR,,,B,,,,,
8,2015,1,B1,TW2,NOR,-1,,B,,,,,
9,2015,10,C1,SOU,SOU,40,45,,5,10,0,10,20
10,2015,2,C1,SOU,,20,25,,,0,25,0,0
11,2014,12,A1,NOR,SOU,20,20,,20,0,0,0,0
12,2015,1,ZZ,NOR,SOU,,,C,,,,,
13,2015,2,C1,SOU,SOU,,,E,,,,,
14,2015,1,ZZ,XXX,NOR,30,30,,30,0,0,0,0
""",
}

EXPECTED = {
    "num_flights_by_airline_airport": """Alpha Air;North Field;12;2014;1
Alpha Air;North Field;1;2015;3
Alpha Air;North Field;2;2015;1
Alpha Air;South Field;12;2014;1
Alpha Air;South Field;1;2015;3
Alpha Air;South Field;2;2015;1
Bravo Air;North Field;1;2015;2
Bravo Air;North Field;2;2015;2
Bravo Air;Twin Field;1;2015;2
Bravo Air;Twin Field;2;2015;2
Charlie Air;South Field;2;2015;3
Charlie Air;South Field;10;2015;2""",
    "num_flights_by_airline": """Alpha Air;12;2014;1
Alpha Air;1;2015;3
Alpha Air;2;2015;1
Bravo Air;1;2015;2
Bravo Air;2;2015;2
Charlie Air;2;2015;2
Charlie Air;10;2015;1""",
    "on_time_percentage_by_airline": """Bravo Air;75.0
Alpha Air;50.0
Charlie Air;33.33""",
    "largest_num_of_delays_by_airline": """Alpha Air;3
Charlie Air;2
Bravo Air;1""",
    "cancellation_reasons_by_airport": """North Field;Airline/Carrier,Weather,National Air System,Security
Twin Field;Weather,Weather""",
    "cancellations_by_reasons_and_airports": """North Field;Airline/Carrier;1
North Field;National Air System;1
North Field;Security;1
North Field;Weather;1
Twin Field;Weather;2""",
    "delay_reasons_by_airport": """North Field;Air System,Airline
South Field;Air System,Late Aircraft,Security,Weather""",
    "delay_reason_counts_by_airport": """North Field;Air System;2
North Field;Airline;1
South Field;Air System;1
South Field;Late Aircraft;1
South Field;Security;1
South Field;Weather;1""",
    "airline_most_unique_routes": """Alpha Air""",
    "airline_unique_routes": """Alpha Air;3
Bravo Air;3
Charlie Air;2""",
}
UNORDERED = {"cancellations_by_reasons_and_airports", "delay_reasons_by_airport", "delay_reason_counts_by_airport"}


@pytest.fixture(scope="module")
def tables(spark):
    found = {}
    for name, text in ROWS.items():
        rows = [{k: v or None for k, v in r.items()} for r in csv.DictReader(io.StringIO(text))]
        df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in rows[0]))
        found[name] = df.select(
            *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name]]
        )
    return found


@pytest.mark.parametrize("name", EXPECTED)
def test_report(tables, name):
    _, inputs = reports.REPORTS[name]
    got = [";".join(map(str, r)) for r in reports.build_report(name, {t: tables[t] for t in inputs}).collect()]
    want = EXPECTED[name].split("\n")
    assert sorted(got) == sorted(want) if name in UNORDERED else got == want


def test_numbers_and_hours(spark):
    from flightdeck.functions.columns import number_from_text, scheduled_hour

    texts = ["NaN", "Infinity", "5d", "", " 12", "-7", "30.0", "1e3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(number_from_text("t")).collect()] == [None, None, None, None, 12, -7, 30, None, None]
    df = spark.createDataFrame([(t,) for t in ["2400", "0059", "2560", "12", None]], "t string")
    assert [r[0] for r in df.select(scheduled_hour("t")).collect()] == [0, 0, 25, None, None]
