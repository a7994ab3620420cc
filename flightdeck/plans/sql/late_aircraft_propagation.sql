-- Departure delay after a late inbound leg of the same aircraft, per airline code.
WITH legs AS (
    SELECT DISTINCT * FROM flights WHERE cancelled = 0 AND tail_number IS NOT NULL
),
o AS (
    SELECT airline, departure_delay,
           lag(TRY_CAST(trim(arrival_delay) AS DOUBLE)) OVER w AS prev_arr, row_number() OVER w AS leg
    FROM legs
    WINDOW w AS (PARTITION BY tail_number, make_date(year, month, day)
                 ORDER BY scheduled_departure_time COLLATE "C" NULLS FIRST, flight_number COLLATE "C" NULLS FIRST,
                          origin_airport COLLATE "C" NULLS FIRST, destination_airport COLLATE "C" NULLS FIRST,
                          departure_delay NULLS FIRST, TRY_CAST(trim(arrival_delay) AS DOUBLE) NULLS FIRST,
                          airline COLLATE "C" NULLS FIRST, departure_time COLLATE "C" NULLS FIRST,
                          arrival_time COLLATE "C" NULLS FIRST, scheduled_arrival NULLS FIRST)
)
SELECT airline, COUNT(*) AS legs, COUNT(*) FILTER (WHERE prev_arr >= 15) AS late_inbound,
       AVG(departure_delay) FILTER (WHERE prev_arr >= 15) AS avg_delay_late_inbound,
       AVG(departure_delay) FILTER (WHERE prev_arr IS NULL OR prev_arr < 15) AS avg_delay_other
FROM o WHERE leg > 1 AND departure_delay IS NOT NULL
GROUP BY airline
