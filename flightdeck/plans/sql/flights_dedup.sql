-- Distinct rows of the flights table.
SELECT DISTINCT * FROM flights
