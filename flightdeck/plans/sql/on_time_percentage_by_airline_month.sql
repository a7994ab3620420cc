-- Monthly on-time percentage per airline name.
WITH r AS (
    SELECT al.airline, f.year, f.month, COUNT(*) AS flights,
           COUNT(*) FILTER (WHERE f.departure_delay > 0
                            OR TRY_CAST(trim(f.arrival_delay) AS DOUBLE) > 0) AS delayed
    FROM flights f JOIN airlines al ON al.iata_code = f.airline
    GROUP BY ALL
)
SELECT *, CAST(((flights - delayed) * 20000 + flights) // (2 * flights) AS DOUBLE) / 100 AS on_time_percentage
FROM r
