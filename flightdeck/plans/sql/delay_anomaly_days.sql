-- Origin days with a delayed share far above the origin's usual level.
WITH d AS (
    SELECT origin_airport, make_date(year, month, day) AS flight_date, COUNT(*) AS flights,
           (COUNT(*) FILTER (WHERE departure_delay > 0
                             OR TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0)) / COUNT(*) AS delayed_share
    FROM flights WHERE origin_airport IS NOT NULL
    GROUP BY ALL HAVING COUNT(*) >= 10
),
s AS (
    SELECT origin_airport, AVG(delayed_share) AS mean, STDDEV_SAMP(delayed_share) AS sd
    FROM d GROUP BY origin_airport HAVING COUNT(*) >= 30
)
SELECT d.origin_airport, d.flight_date, d.flights, d.delayed_share, (d.delayed_share - s.mean) / s.sd AS z
FROM d JOIN s USING (origin_airport)
WHERE s.sd > 0 AND (d.delayed_share - s.mean) / s.sd > 3
