-- Departure delay made up before arrival, per airline code.
WITH r AS (
    SELECT airline, departure_delay AS dep, TRY_CAST(trim(arrival_delay) AS DOUBLE) AS arr FROM flights
)
SELECT airline, COUNT(*) AS flights, AVG(dep - arr) AS avg_recovery,
       CASE WHEN COUNT(*) FILTER (WHERE dep > 0) > 0 THEN
           (COUNT(*) FILTER (WHERE dep > 0 AND arr < dep)) / (COUNT(*) FILTER (WHERE dep > 0)) END
           AS recovered_share
FROM r WHERE dep IS NOT NULL AND arr IS NOT NULL
GROUP BY airline
