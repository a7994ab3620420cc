-- Herfindahl-Hirschman index of airline codes per origin and year.
WITH c AS (
    SELECT year, origin_airport, airline, COUNT(*) AS n
    FROM flights WHERE origin_airport IS NOT NULL GROUP BY ALL
),
t AS (SELECT year, origin_airport, SUM(n) AS total FROM c GROUP BY ALL)
SELECT c.year, c.origin_airport, t.total::BIGINT AS flights, COUNT(*) AS airlines,
       SUM(POWER(100.0 * c.n / t.total, 2)) AS hhi
FROM c JOIN t USING (year, origin_airport)
GROUP BY c.year, c.origin_airport, t.total
