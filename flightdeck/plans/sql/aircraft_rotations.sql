-- Legs and breaks per aircraft and day.
WITH legs AS (
    SELECT DISTINCT * FROM flights WHERE cancelled = 0 AND tail_number IS NOT NULL
),
o AS (
    SELECT tail_number, make_date(year, month, day) AS flight_date, origin_airport,
           lag(destination_airport) OVER w AS prev_dest, row_number() OVER w AS leg
    FROM legs
    WINDOW w AS (PARTITION BY tail_number, make_date(year, month, day)
                 ORDER BY scheduled_departure_time COLLATE "C" NULLS FIRST, flight_number COLLATE "C" NULLS FIRST,
                          origin_airport COLLATE "C" NULLS FIRST, destination_airport COLLATE "C" NULLS FIRST,
                          departure_delay NULLS FIRST, TRY_CAST(trim(arrival_delay) AS DOUBLE) NULLS FIRST,
                          airline COLLATE "C" NULLS FIRST, departure_time COLLATE "C" NULLS FIRST,
                          arrival_time COLLATE "C" NULLS FIRST, scheduled_arrival NULLS FIRST)
)
SELECT tail_number, flight_date, COUNT(*) AS legs,
       COUNT(*) FILTER (WHERE leg > 1 AND (prev_dest IS NULL OR prev_dest <> origin_airport)) AS breaks
FROM o GROUP BY ALL
