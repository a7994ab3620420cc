-- Daily departures, arrivals and cancellations per airport code.
WITH moves AS (
    SELECT origin_airport AS airport_code, make_date(year, month, day) AS flight_date,
           CASE WHEN cancelled = 0 THEN 1 ELSE 0 END AS dep, 0 AS arr,
           CASE WHEN cancelled = 1 THEN 1 ELSE 0 END AS cxl
    FROM flights
    UNION ALL
    SELECT destination_airport, make_date(year, month, day), 0,
           CASE WHEN cancelled = 0 AND diverted = 0 THEN 1 ELSE 0 END, 0
    FROM flights
)
SELECT airport_code, flight_date, SUM(dep)::BIGINT AS departures, SUM(arr)::BIGINT AS arrivals,
       SUM(cxl)::BIGINT AS cancellations
FROM moves
WHERE airport_code IS NOT NULL
GROUP BY airport_code, flight_date
HAVING SUM(dep) + SUM(arr) + SUM(cxl) > 0
