-- Aircraft that stay at each airport each night, and those that did not fly that day.
WITH days AS (
    SELECT tail_number, make_date(year, month, day) AS flown, destination_airport FROM flights
    WHERE cancelled = 0 AND tail_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tail_number, year, month, day
        ORDER BY scheduled_departure_time DESC, flight_number DESC, origin_airport DESC, destination_airport DESC NULLS LAST) = 1
),
stays AS (
    SELECT *, COALESCE(lead(flown) OVER (PARTITION BY tail_number ORDER BY flown), flown + 1) AS gone FROM days
),
nights AS (
    SELECT destination_airport AS airport_code, flown, unnest(generate_series(flown, gone - 1, INTERVAL 1 DAY))::DATE AS night_date
    FROM stays WHERE destination_airport IS NOT NULL
)
SELECT airport_code, night_date, COUNT(*) AS aircraft, COUNT(*) FILTER (WHERE night_date > flown) AS idle
FROM nights GROUP BY ALL
