"""Table schemas, the fixed cancellation-reason lookup and the delay-cause labels.

The flights table keeps the declared layout of the flight-operations warehouse:
calendar parts, durations and flags are integers; clock fields that must keep
their leading zeros (``0740``) are strings; ``arrival_delay`` is stored as text
and read as a number where a report compares it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()

# Declared flights columns, in table order.
FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("year", _I),
        T.StructField("month", _I),
        T.StructField("day", _I),
        T.StructField("day_of_week", _I),
        T.StructField("airline", _S),
        T.StructField("flight_number", _S),
        T.StructField("tail_number", _S),
        T.StructField("origin_airport", _S),
        T.StructField("destination_airport", _S),
        T.StructField("scheduled_departure_time", _S),
        T.StructField("departure_time", _S),
        T.StructField("departure_delay", _I),
        T.StructField("taxi_out", _I),
        T.StructField("wheels_off", _S),
        T.StructField("elapsed_time", _I),
        T.StructField("scheduled_time", _I),
        T.StructField("air_time", _I),
        T.StructField("distance", _I),
        T.StructField("wheels_on", _I),
        T.StructField("taxi_in", _I),
        T.StructField("scheduled_arrival", _I),
        T.StructField("arrival_time", _S),
        T.StructField("arrival_delay", _S),
        T.StructField("diverted", _I),
        T.StructField("cancelled", _I),
        T.StructField("cancellation_reason", _S),
        T.StructField("air_system_delay", _I),
        T.StructField("security_delay", _I),
        T.StructField("airline_delay", _I),
        T.StructField("late_aircraft_delay", _I),
        T.StructField("weather_delay", _I),
    ]
)

AIRLINES_SCHEMA = T.StructType([T.StructField("iata_code", _S), T.StructField("airline", _S)])

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("iata_code", _S),
        T.StructField("airport", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("country", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
    ]
)

CANCELLATION_REASONS_SCHEMA = T.StructType([T.StructField("code", _S), T.StructField("text", _S)])

# Flight-status feed messages.
FLIGHT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("airline", _S),
        T.StructField("flight_number", _S),
        T.StructField("origin_airport", _S),
        T.StructField("destination_airport", _S),
        T.StructField("tail_number", _S),
        T.StructField("event_type", _S),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("delay_minutes", _I),
        T.StructField("detail", _S),
    ]
)

TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "cancellation_reasons": CANCELLATION_REASONS_SCHEMA,
}

TABLE_COMMENTS = {
    "flights": "Flights flown, cancelled or diverted, with clocks, delays and delay causes",
    "airlines": "Carriers by two-character code",
    "airports": "Airports by three-letter code, with place and coordinates",
    "cancellation_reasons": "Text of each cancellation reason code",
}

# The cancellation-reason lookup: code and text, in code order.
CANCELLATION_REASONS = [
    ("A", "Airline/Carrier"),
    ("B", "Weather"),
    ("C", "National Air System"),
    ("D", "Security"),
]

# Delay-cause labels for the like-named *_delay columns, in the column order
# of the flights table. air_system_delay doubles as the guard: a row whose
# air_system_delay is NULL yields no cause at all.
DELAY_CAUSES = [
    ("air_system_delay", "Air System"),
    ("security_delay", "Security"),
    ("airline_delay", "Airline"),
    ("late_aircraft_delay", "Late Aircraft"),
    ("weather_delay", "Weather"),
]

CAUSE_GUARD_COLUMN = "air_system_delay"

# The flight key: one scheduled departure of one flight number.
FLIGHT_KEY = ["year", "month", "day", "airline", "flight_number", "origin_airport"]

# Flight key in the status feed.
FEED_FLIGHT_KEY = ["flight_date", "airline", "flight_number", "origin_airport"]

FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields]
INT_FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields if f.dataType == _I]
STRING_FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields if f.dataType == _S]
