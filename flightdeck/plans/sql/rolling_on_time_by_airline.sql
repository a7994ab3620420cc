-- Three-calendar-month rolling on-time percentage per airline code.
WITH m AS (
    SELECT airline, year, month, year * 12 + month - 1 AS idx, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE departure_delay > 0
                            OR TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0) AS d
    FROM flights GROUP BY ALL
),
r AS (
    SELECT a.airline, a.year, a.month, SUM(b.n) AS flights_3m, SUM(b.d) AS delayed_3m
    FROM m a JOIN m b ON b.airline = a.airline AND b.idx BETWEEN a.idx - 2 AND a.idx
    GROUP BY a.airline, a.year, a.month
)
SELECT airline, year, month, flights_3m::BIGINT AS flights_3m, delayed_3m::BIGINT AS delayed_3m,
       CAST(((flights_3m - delayed_3m) * 20000 + flights_3m) // (2 * flights_3m) AS DOUBLE) / 100
           AS rolling_on_time_percentage
FROM r
