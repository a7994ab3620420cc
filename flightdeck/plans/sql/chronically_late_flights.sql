-- Scheduled flights delayed on most of their dates, by unbroken run of such months.
WITH days AS (
    SELECT airline, flight_number, origin_airport, make_date(year, month, day) AS flown,
           bool_or(COALESCE(departure_delay > 0, FALSE) OR COALESCE(TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0, FALSE)) AS late
    FROM flights WHERE cancelled = 0 GROUP BY ALL
),
months AS (
    SELECT airline, flight_number, origin_airport, date_trunc('month', flown)::DATE AS m, COUNT(*) AS dates,
           COUNT(*) FILTER (WHERE late) AS late_dates
    FROM days GROUP BY ALL HAVING COUNT(*) >= 4 AND 2 * COUNT(*) FILTER (WHERE late) > COUNT(*)
),
begins AS (
    SELECT *, COALESCE(lag(m) OVER w < m - INTERVAL 1 MONTH, TRUE) AS new_run
    FROM months WINDOW w AS (PARTITION BY airline, flight_number, origin_airport ORDER BY m)
),
runs AS (
    SELECT *, COUNT(*) FILTER (WHERE new_run) OVER (PARTITION BY airline, flight_number, origin_airport ORDER BY m) AS run FROM begins
)
SELECT airline, flight_number, origin_airport, MIN(m) AS first_month, MAX(m) AS last_month, COUNT(*)::INT AS months,
       SUM(dates)::BIGINT AS dates_flown, SUM(late_dates)::BIGINT AS dates_delayed
FROM runs GROUP BY airline, flight_number, origin_airport, run
