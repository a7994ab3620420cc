-- Departure delay profile by scheduled hour of day.
WITH r AS (
    SELECT CAST(substr(scheduled_departure_time, 1, 2) AS INT) % 24 AS hour, departure_delay
    FROM flights
    WHERE departure_delay IS NOT NULL AND regexp_matches(scheduled_departure_time, '^[0-9]{4}$')
)
SELECT hour, COUNT(*) AS flights, AVG(departure_delay) AS avg_departure_delay,
       COUNT(*) FILTER (WHERE departure_delay >= 15) AS late_15,
       (COUNT(*) FILTER (WHERE departure_delay >= 15)) / COUNT(*) AS late_15_share
FROM r GROUP BY hour
