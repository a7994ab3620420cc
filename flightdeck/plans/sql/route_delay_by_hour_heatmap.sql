-- On-time percentage per directed route and scheduled departure hour.
WITH c AS (
    SELECT origin_airport, destination_airport,
           CAST(substr(scheduled_departure_time, 1, 2) AS INT) % 24 AS hour,
           COUNT(*) AS flights,
           COUNT(*) FILTER (WHERE departure_delay > 0
                            OR TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0) AS delayed
    FROM flights
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND regexp_matches(scheduled_departure_time, '^[0-9]{4}$')
    GROUP BY ALL
)
SELECT *, CAST(((flights - delayed) * 20000 + flights) // (2 * flights) AS DOUBLE) / 100 AS on_time_percentage
FROM c
