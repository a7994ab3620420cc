-- Busiest origin and the origins holding half of the departures, per airline code and year.
WITH o AS (
    SELECT airline, year, origin_airport, COUNT(*) AS n
    FROM flights
    WHERE cancelled = 0 AND origin_airport IS NOT NULL
    GROUP BY ALL
),
r AS (
    SELECT *, SUM(n) OVER (PARTITION BY airline, year) AS total,
           row_number() OVER w AS rk,
           SUM(n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM o
    WINDOW w AS (PARTITION BY airline, year ORDER BY n DESC, origin_airport COLLATE "C")
)
SELECT airline, year, MAX(total)::BIGINT AS departures,
       MAX(CASE WHEN rk = 1 THEN origin_airport END) AS hub_airport,
       MAX(CASE WHEN rk = 1 THEN n END) AS hub_departures,
       MAX(CASE WHEN rk = 1 THEN n END) / MAX(total) AS hub_share,
       COUNT(*) FILTER (WHERE 2 * COALESCE(before, 0) < total) AS origins_for_half
FROM r GROUP BY ALL
