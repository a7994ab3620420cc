-- Flights per directed route and calendar month against the route's average month.
WITH m AS (
    SELECT origin_airport, destination_airport, month, COUNT(*) AS flights
    FROM flights
    WHERE cancelled = 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT *, SUM(flights) OVER (PARTITION BY origin_airport, destination_airport)::BIGINT AS route_flights,
       12.0 * flights / SUM(flights) OVER (PARTITION BY origin_airport, destination_airport) AS seasonality_index
FROM m
