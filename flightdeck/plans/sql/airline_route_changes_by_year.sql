-- Routes flown, entered and exited per airline code and year.
WITH served AS (
    SELECT DISTINCT airline, year, origin_airport, destination_airport
    FROM flights
    WHERE cancelled = 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND airline IS NOT NULL AND year IS NOT NULL
),
years AS (SELECT DISTINCT year FROM served),
comparable AS (SELECT year FROM years WHERE year - 1 IN (SELECT year FROM years)),
paired AS (
    SELECT COALESCE(c.airline, p.airline) AS airline, COALESCE(c.year, p.year + 1) AS year,
           c.year IS NOT NULL AS now, p.year IS NOT NULL AS before
    FROM served c
    FULL OUTER JOIN served p
      ON c.airline = p.airline AND c.year = p.year + 1
     AND c.origin_airport = p.origin_airport AND c.destination_airport = p.destination_airport
)
SELECT airline, year,
       COUNT(*) FILTER (WHERE now) AS routes,
       COUNT(*) FILTER (WHERE now AND NOT before) AS entered,
       COUNT(*) FILTER (WHERE before AND NOT now) AS exited
FROM paired
WHERE year IN (SELECT year FROM comparable)
GROUP BY ALL
