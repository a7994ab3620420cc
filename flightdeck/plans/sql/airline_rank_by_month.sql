-- Dense rank of airline codes by on-time percentage within each month.
WITH r AS (
    SELECT year, month, airline, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE departure_delay > 0
                            OR TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0) AS d
    FROM flights GROUP BY ALL
),
p AS (SELECT year, month, airline, CAST(((n - d) * 20000 + n) // (2 * n) AS DOUBLE) / 100 AS on_time_percentage FROM r)
SELECT *, dense_rank() OVER (PARTITION BY year, month ORDER BY on_time_percentage DESC)::INT AS rank FROM p
