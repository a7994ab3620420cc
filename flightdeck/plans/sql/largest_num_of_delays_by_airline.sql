-- Delayed flight rows per airline name over all years.
SELECT al.airline, COUNT(*) AS number_of_delayed_flights
FROM flights f
JOIN airlines al ON al.iata_code = f.airline
WHERE f.departure_delay > 0 OR TRY_CAST(trim(f.arrival_delay) AS DOUBLE) > 0
GROUP BY al.airline
ORDER BY number_of_delayed_flights DESC, al.airline
