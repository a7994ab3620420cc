-- Each airline code's share of rows per origin and year.
WITH c AS (
    SELECT year, origin_airport, airline, COUNT(*) AS flights
    FROM flights WHERE origin_airport IS NOT NULL GROUP BY ALL
)
SELECT year, origin_airport, airline, flights,
       flights / SUM(flights) OVER (PARTITION BY year, origin_airport) AS share
FROM c
