-- Exact nearest-rank arrival-delay percentiles per airline code.
WITH r AS (
    SELECT airline, TRY_CAST(trim(arrival_delay) AS DOUBLE) AS a FROM flights
),
ranked AS (
    SELECT airline, a, row_number() OVER (PARTITION BY airline ORDER BY a) AS pos,
           COUNT(*) OVER (PARTITION BY airline) AS n
    FROM r WHERE a IS NOT NULL
)
SELECT airline, ANY_VALUE(n) AS flights,
       MAX(a) FILTER (WHERE pos = (n * 5 + 9) // 10) AS p50,
       MAX(a) FILTER (WHERE pos = (n * 9 + 9) // 10) AS p90,
       MAX(a) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99
FROM ranked GROUP BY airline
