-- Routes flown by both airline codes of each pair.
WITH s AS (
    SELECT DISTINCT origin_airport, destination_airport, airline FROM flights
    WHERE cancelled = 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
)
SELECT a.airline AS airline_a, b.airline AS airline_b, COUNT(*) AS shared_routes
FROM s a JOIN s b USING (origin_airport, destination_airport)
WHERE a.airline COLLATE "C" < b.airline COLLATE "C"
GROUP BY ALL
