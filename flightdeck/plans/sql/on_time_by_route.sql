-- On-time percentage per directed route and airline code.
WITH r AS (
    SELECT origin_airport, destination_airport, airline, COUNT(*) AS flights,
           COUNT(*) FILTER (WHERE departure_delay > 0
                            OR TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0) AS delayed
    FROM flights
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(((flights - delayed) * 20000 + flights) // (2 * flights) AS DOUBLE) / 100 AS on_time_percentage
FROM r
