-- Unbroken runs of late legs within an aircraft's day, by the airport where they begin.
WITH legs AS (
    SELECT DISTINCT * FROM flights WHERE cancelled = 0 AND tail_number IS NOT NULL
),
o AS (
    SELECT tail_number, year, month, day, origin_airport, departure_delay,
           COALESCE(departure_delay > 0, FALSE) AS late, row_number() OVER w AS leg
    FROM legs
    WINDOW w AS (PARTITION BY tail_number, year, month, day
                 ORDER BY scheduled_departure_time COLLATE "C" NULLS FIRST, flight_number COLLATE "C" NULLS FIRST,
                          origin_airport COLLATE "C" NULLS FIRST, destination_airport COLLATE "C" NULLS FIRST,
                          departure_delay NULLS FIRST, TRY_CAST(trim(arrival_delay) AS DOUBLE) NULLS FIRST,
                          airline COLLATE "C" NULLS FIRST, departure_time COLLATE "C" NULLS FIRST,
                          arrival_time COLLATE "C" NULLS FIRST, scheduled_arrival NULLS FIRST)
),
runs AS (
    -- Late legs of one run keep the same distance to their number among late legs.
    SELECT *, leg - row_number() OVER (PARTITION BY tail_number, year, month, day ORDER BY leg) AS run FROM o WHERE late
),
chains AS (
    SELECT arg_min(origin_airport, leg) AS origin_airport, COUNT(*) AS legs,
           SUM(departure_delay) - arg_min(departure_delay, leg) AS knock_on
    FROM runs GROUP BY tail_number, year, month, day, run
)
SELECT origin_airport, COUNT(*) AS chains, COUNT(*) FILTER (WHERE legs > 1) AS spreading_chains,
       SUM(legs - 1)::BIGINT AS knock_on_legs, SUM(knock_on)::BIGINT AS knock_on_minutes, MAX(legs) AS longest_chain
FROM chains GROUP BY origin_airport
