-- Monthly departures per state of the origin airport.
WITH states AS (SELECT DISTINCT iata_code, state FROM airports)
SELECT s.state, f.year, f.month, COUNT(*) AS departures
FROM flights f JOIN states s ON s.iata_code = f.origin_airport
GROUP BY s.state, f.year, f.month
