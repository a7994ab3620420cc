-- Legs, air minutes and first scheduled departure per aircraft and day.
SELECT tail_number, make_date(year, month, day) AS flight_date, COUNT(*) AS legs,
       SUM(air_time)::BIGINT AS air_minutes, MIN(scheduled_departure_time COLLATE "C") AS first_departure
FROM flights
WHERE tail_number IS NOT NULL AND cancelled IS DISTINCT FROM 1
GROUP BY ALL
