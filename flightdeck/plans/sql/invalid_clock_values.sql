-- Present and invalid HHMM values per clock column.
SELECT 'scheduled_departure_time' AS column_name, COUNT(scheduled_departure_time) AS present,
       COUNT(*) FILTER (WHERE NOT (regexp_matches(scheduled_departure_time, '^([01][0-9]|2[0-3])[0-5][0-9]$')
                                   OR scheduled_departure_time = '2400')) AS invalid FROM flights
UNION ALL
SELECT 'departure_time', COUNT(departure_time),
       COUNT(*) FILTER (WHERE NOT (regexp_matches(departure_time, '^([01][0-9]|2[0-3])[0-5][0-9]$')
                                   OR departure_time = '2400')) FROM flights
UNION ALL
SELECT 'wheels_off', COUNT(wheels_off),
       COUNT(*) FILTER (WHERE NOT (regexp_matches(wheels_off, '^([01][0-9]|2[0-3])[0-5][0-9]$')
                                   OR wheels_off = '2400')) FROM flights
UNION ALL
SELECT 'arrival_time', COUNT(arrival_time),
       COUNT(*) FILTER (WHERE NOT (regexp_matches(arrival_time, '^([01][0-9]|2[0-3])[0-5][0-9]$')
                                   OR arrival_time = '2400')) FROM flights
UNION ALL
SELECT 'wheels_on', COUNT(wheels_on),
       COUNT(*) FILTER (WHERE NOT ((wheels_on BETWEEN 0 AND 2359 AND wheels_on % 100 < 60) OR wheels_on = 2400))
FROM flights
UNION ALL
SELECT 'scheduled_arrival', COUNT(scheduled_arrival),
       COUNT(*) FILTER (WHERE NOT ((scheduled_arrival BETWEEN 0 AND 2359 AND scheduled_arrival % 100 < 60)
                                   OR scheduled_arrival = 2400)) FROM flights
