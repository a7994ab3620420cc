-- Monthly flight rows per airline code with the running total in the year.
WITH m AS (SELECT airline, year, month, COUNT(*) AS flights FROM flights GROUP BY ALL)
SELECT airline, year, month, flights,
       SUM(flights) OVER (PARTITION BY airline, year ORDER BY month)::BIGINT AS cumulative_flights
FROM m
