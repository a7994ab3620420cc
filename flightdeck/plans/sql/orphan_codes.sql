-- Codes used in flights that match no dimension row.
SELECT 'airline' AS kind, airline AS code, COUNT(*) AS flights FROM flights
WHERE airline IS NOT NULL AND airline NOT IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL)
GROUP BY airline
UNION ALL
SELECT 'origin', origin_airport, COUNT(*) FROM flights
WHERE origin_airport IS NOT NULL AND origin_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)
GROUP BY origin_airport
UNION ALL
SELECT 'destination', destination_airport, COUNT(*) FROM flights
WHERE destination_airport IS NOT NULL
  AND destination_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)
GROUP BY destination_airport
