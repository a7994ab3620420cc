-- Same-airline connections per airport, by listing every pair (small data only).
WITH rows AS (SELECT DISTINCT * FROM flights WHERE cancelled = 0),
i AS (
    SELECT destination_airport AS ap, airline, make_date(year, month, day) AS d, origin_airport AS came_from,
           CASE WHEN scheduled_arrival BETWEEN 0 AND 9999
                THEN (scheduled_arrival // 100) * 60 + scheduled_arrival % 100 END AS m
    FROM rows
),
o AS (
    SELECT origin_airport AS ap, airline, make_date(year, month, day) AS d, destination_airport AS goes_to,
           CASE WHEN regexp_matches(scheduled_departure_time, '^[0-9]{4}$')
                THEN CAST(substr(scheduled_departure_time, 1, 2) AS INT) * 60
                     + CAST(substr(scheduled_departure_time, 3, 2) AS INT) END AS m
    FROM rows
)
SELECT o.ap AS airport_code, o.airline, COUNT(*) AS connections
FROM i JOIN o ON i.ap = o.ap AND i.airline = o.airline AND i.d = o.d
WHERE o.goes_to <> i.came_from AND o.m - i.m BETWEEN 45 AND 180
GROUP BY ALL
