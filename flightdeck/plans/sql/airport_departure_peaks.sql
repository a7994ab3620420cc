-- Busiest scheduled departure hour per origin airport and date.
WITH h AS (
    SELECT origin_airport, make_date(year, month, day) AS flight_date,
           CAST(substr(scheduled_departure_time, 1, 2) AS INT) % 24 AS hour, COUNT(*) AS n
    FROM flights
    WHERE cancelled = 0 AND origin_airport IS NOT NULL
      AND regexp_matches(scheduled_departure_time, '^[0-9]{4}$')
    GROUP BY ALL
),
ranked AS (
    SELECT *, SUM(n) OVER (PARTITION BY origin_airport, flight_date) AS departures,
           row_number() OVER (PARTITION BY origin_airport, flight_date ORDER BY n DESC, hour) AS r
    FROM h
)
SELECT origin_airport, flight_date, departures::BIGINT AS departures, hour AS peak_hour,
       n AS peak_departures, n / departures AS peak_share
FROM ranked WHERE r = 1
