-- Arrival-delay histogram per airline code.
WITH r AS (SELECT airline, TRY_CAST(trim(arrival_delay) AS DOUBLE) AS a FROM flights)
SELECT airline,
       CASE WHEN a IS NULL THEN 'unknown' WHEN a <= 0 THEN 'on_time' WHEN a <= 15 THEN '1-15'
            WHEN a <= 60 THEN '16-60' WHEN a <= 180 THEN '61-180' ELSE '181+' END AS bucket,
       COUNT(*) AS flights
FROM r GROUP BY ALL
