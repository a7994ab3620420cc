-- Share of diverted rows per directed route.
SELECT origin_airport, destination_airport, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE diverted = 1) AS diverted,
       (COUNT(*) FILTER (WHERE diverted = 1)) / COUNT(*) AS diversion_rate
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY ALL
