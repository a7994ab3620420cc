-- Scheduled minus flown minutes per directed route and airline code.
WITH r AS (
    SELECT origin_airport, destination_airport, airline, scheduled_time - elapsed_time AS padding
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND scheduled_time IS NOT NULL AND elapsed_time IS NOT NULL
      AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
)
SELECT origin_airport, destination_airport, airline, COUNT(*) AS flights,
       AVG(padding) AS avg_padding_minutes,
       COUNT(*) FILTER (WHERE padding < 0) AS overruns,
       (COUNT(*) FILTER (WHERE padding < 0)) / COUNT(*) AS overrun_share
FROM r GROUP BY ALL
