-- For each cancelled flight, the next flight flown on the same route and the wait in minutes.
WITH f AS (
    SELECT *, make_date(year, month, day) AS flight_date,
           make_date(year, month, day)::TIMESTAMP
             + to_minutes(60 * substr(scheduled_departure_time, 1, 2)::INT + substr(scheduled_departure_time, 3, 2)::INT) AS departure
    FROM flights
    WHERE destination_airport IS NOT NULL
      AND regexp_full_match(scheduled_departure_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
),
flown AS (
    SELECT origin_airport, destination_airport, departure,
           min(struct_pack(a := encode(airline), n := encode(flight_number))) AS next_flight
    FROM f WHERE cancelled = 0 AND diverted = 0 GROUP BY ALL
),
asked AS (
    SELECT DISTINCT flight_date, airline, flight_number, origin_airport, destination_airport,
           scheduled_departure_time, departure
    FROM f WHERE cancelled = 1
)
SELECT a.flight_date, a.airline, a.flight_number, a.origin_airport, a.destination_airport, a.scheduled_departure_time,
       decode(n.next_flight.a) AS next_airline, decode(n.next_flight.n) AS next_flight_number,
       date_diff('minute', a.departure, n.departure) AS wait_minutes
FROM asked a ASOF LEFT JOIN flown n
  ON a.origin_airport = n.origin_airport AND a.destination_airport = n.destination_airport AND a.departure < n.departure
