-- Delay profile by day of week.
SELECT day_of_week, COUNT(*) AS flights,
       (COUNT(*) FILTER (WHERE departure_delay > 0
                         OR TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0)) / COUNT(*) AS delayed_share,
       AVG(TRY_CAST(trim(arrival_delay) AS DOUBLE)) AS avg_arrival_delay
FROM flights GROUP BY day_of_week
