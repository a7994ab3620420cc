-- Average taxi-out at origin and taxi-in at destination per airport code.
WITH codes AS (
    SELECT origin_airport AS c FROM flights WHERE origin_airport IS NOT NULL
    UNION SELECT destination_airport FROM flights WHERE destination_airport IS NOT NULL
),
o AS (SELECT origin_airport AS c, COUNT(taxi_out) AS n, AVG(taxi_out) AS a FROM flights GROUP BY 1),
i AS (SELECT destination_airport AS c, COUNT(taxi_in) AS n, AVG(taxi_in) AS a FROM flights GROUP BY 1)
SELECT codes.c AS airport_code, COALESCE(o.n, 0) AS taxi_out_flights, o.a AS avg_taxi_out,
       COALESCE(i.n, 0) AS taxi_in_flights, i.a AS avg_taxi_in
FROM codes LEFT JOIN o ON o.c = codes.c LEFT JOIN i ON i.c = codes.c
