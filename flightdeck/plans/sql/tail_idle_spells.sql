-- Gaps between consecutive flying days of each aircraft, and the longest of each year.
WITH days AS (
    SELECT DISTINCT tail_number, make_date(year, month, day) AS flown FROM flights
    WHERE cancelled = 0 AND tail_number IS NOT NULL
),
gaps AS (
    SELECT tail_number, flown, lead(flown) OVER (PARTITION BY tail_number ORDER BY flown) AS next_flown FROM days
),
spells AS (
    SELECT tail_number, (flown + 1)::DATE AS idle_from, (next_flown - 1)::DATE AS idle_until,
           (next_flown - flown - 1)::INT AS idle_days
    FROM gaps WHERE next_flown - flown > 1
)
SELECT *, year(idle_from)::INT AS year,
       MAX(idle_days) OVER (PARTITION BY tail_number, year(idle_from)) AS longest_in_year
FROM spells
