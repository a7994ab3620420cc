-- Flights on time per airline and year, against the share on time at the same airports and months.
WITH f AS (
    SELECT airline, year, month, origin_airport,
           (NOT (COALESCE(departure_delay > 0, FALSE) OR COALESCE(TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0, FALSE)))::INT AS on_time
    FROM flights
),
cells AS (
    SELECT origin_airport, year, month, AVG(on_time) AS expected FROM f GROUP BY ALL
)
SELECT airline, year, COUNT(*) AS flights, SUM(on_time)::BIGINT AS on_time, SUM(expected) AS expected_on_time,
       CASE WHEN SUM(expected) > 0 THEN 100 * SUM(on_time) / SUM(expected) END AS on_time_index
FROM f JOIN cells USING (origin_airport, year, month) GROUP BY airline, year
