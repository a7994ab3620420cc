-- Reported route distances against the great-circle distance of the airports.
WITH pos AS (
    SELECT iata_code, ANY_VALUE(latitude) AS lat, ANY_VALUE(longitude) AS lon
    FROM (SELECT DISTINCT iata_code, latitude, longitude FROM airports
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
    GROUP BY iata_code HAVING COUNT(*) = 1
),
r AS (
    SELECT f.origin_airport, f.destination_airport, f.distance,
           2 * 3958.8 * asin(least(1.0, sqrt(
               power(sin(radians(d.lat - o.lat) / 2), 2)
               + cos(radians(o.lat)) * cos(radians(d.lat)) * power(sin(radians(d.lon - o.lon) / 2), 2)))) AS gc
    FROM flights f
    JOIN pos o ON o.iata_code = f.origin_airport
    JOIN pos d ON d.iata_code = f.destination_airport
)
SELECT origin_airport, destination_airport, COUNT(*) AS flights, MIN(distance) AS min_distance,
       MAX(distance) AS max_distance, ANY_VALUE(gc) AS great_circle_miles,
       bool_or(abs(distance - gc) > 0.1 * gc) AS flagged
FROM r GROUP BY origin_airport, destination_airport
