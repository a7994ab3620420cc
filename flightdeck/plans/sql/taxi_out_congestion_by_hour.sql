-- Departures, dates and mean taxi-out per origin airport and scheduled departure hour.
WITH r AS (
    SELECT origin_airport, CAST(substr(scheduled_departure_time, 1, 2) AS INT) % 24 AS hour,
           TRY_CAST(make_date(year, month, day) AS DATE) AS flight_date, taxi_out
    FROM flights
    WHERE cancelled = 0 AND origin_airport IS NOT NULL
      AND regexp_matches(scheduled_departure_time, '^[0-9]{4}$')
)
SELECT origin_airport, hour, COUNT(*) AS departures, COUNT(DISTINCT flight_date) AS days,
       CASE WHEN COUNT(DISTINCT flight_date) <> 0 THEN COUNT(*) / COUNT(DISTINCT flight_date) END AS departures_per_day,
       AVG(taxi_out) AS avg_taxi_out
FROM r GROUP BY ALL
