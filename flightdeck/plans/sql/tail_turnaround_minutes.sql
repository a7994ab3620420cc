-- Turns between consecutive legs per aircraft and day, with short turns counted.
WITH legs AS (
    SELECT DISTINCT * FROM flights WHERE cancelled = 0 AND tail_number IS NOT NULL
),
c AS (
    SELECT *, make_date(year, month, day) AS flight_date,
           CASE WHEN regexp_matches(scheduled_departure_time, '^[0-9]{4}$')
                THEN CAST(substr(scheduled_departure_time, 1, 2) AS INT) * 60
                     + CAST(substr(scheduled_departure_time, 3, 2) AS INT) END AS dep_min,
           CASE WHEN scheduled_arrival BETWEEN 0 AND 9999
                THEN (scheduled_arrival // 100) * 60 + scheduled_arrival % 100 END AS arr_min
    FROM legs
),
o AS (
    SELECT tail_number, flight_date, dep_min,
           lag(dep_min) OVER w AS prev_dep, lag(arr_min) OVER w AS prev_arr, row_number() OVER w AS leg
    FROM c
    WINDOW w AS (PARTITION BY tail_number, flight_date
                 ORDER BY scheduled_departure_time COLLATE "C" NULLS FIRST, flight_number COLLATE "C" NULLS FIRST,
                          origin_airport COLLATE "C" NULLS FIRST, destination_airport COLLATE "C" NULLS FIRST,
                          departure_delay NULLS FIRST, TRY_CAST(trim(arrival_delay) AS DOUBLE) NULLS FIRST,
                          airline COLLATE "C" NULLS FIRST, departure_time COLLATE "C" NULLS FIRST,
                          arrival_time COLLATE "C" NULLS FIRST, scheduled_arrival NULLS FIRST)
),
t AS (
    SELECT tail_number, flight_date,
           CASE WHEN leg > 1
                THEN dep_min - CASE WHEN prev_arr < prev_dep THEN prev_arr + 1440 ELSE prev_arr END END AS turn
    FROM o
)
SELECT tail_number, flight_date, COUNT(*) AS legs, COUNT(turn) AS turns,
       MIN(turn) AS min_turn_minutes, AVG(turn) AS avg_turn_minutes,
       COUNT(*) FILTER (WHERE turn < 30) AS short_turns
FROM t GROUP BY ALL
