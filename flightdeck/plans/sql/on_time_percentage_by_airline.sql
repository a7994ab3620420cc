-- Percentage of each airline's 2015 flight rows that were not delayed,
-- rounded half up to two decimals from the exact ratio.
WITH rows AS (
    SELECT al.airline,
           CASE WHEN f.departure_delay > 0
                  OR TRY_CAST(trim(f.arrival_delay) AS DOUBLE) > 0 THEN 1 END AS late
    FROM flights f
    JOIN airlines al ON al.iata_code = f.airline
    WHERE f.year = 2015
)
SELECT airline,
       CAST(((COUNT(*) - COUNT(late)) * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100
           AS on_time_percentage
FROM rows
GROUP BY airline
ORDER BY on_time_percentage DESC, airline
