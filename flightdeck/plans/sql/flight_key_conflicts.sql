-- Flight keys carrying more than one distinct row.
WITH v AS (SELECT *, COUNT(*) AS n FROM flights GROUP BY ALL)
SELECT year, month, day, airline, flight_number, origin_airport, COUNT(*) AS versions, SUM(n)::BIGINT AS rows
FROM v GROUP BY year, month, day, airline, flight_number, origin_airport
HAVING COUNT(*) > 1
