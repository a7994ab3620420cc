-- Tail numbers seen under at least two airline codes.
SELECT tail_number, COUNT(DISTINCT airline) AS airlines, COUNT(*) AS flights
FROM flights WHERE tail_number IS NOT NULL
GROUP BY tail_number HAVING COUNT(DISTINCT airline) >= 2
