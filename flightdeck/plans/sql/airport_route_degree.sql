-- Distinct destinations, origins and departing airline codes per airport.
WITH flown AS (
    SELECT * FROM flights
    WHERE cancelled = 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
),
nodes AS (
    SELECT origin_airport AS airport_code FROM flown
    UNION SELECT destination_airport FROM flown
)
SELECT n.airport_code,
       (SELECT COUNT(DISTINCT destination_airport) FROM flown WHERE origin_airport = n.airport_code) AS out_degree,
       (SELECT COUNT(DISTINCT origin_airport) FROM flown WHERE destination_airport = n.airport_code) AS in_degree,
       (SELECT COUNT(DISTINCT airline) FROM flown WHERE origin_airport = n.airport_code) AS airlines
FROM nodes n
