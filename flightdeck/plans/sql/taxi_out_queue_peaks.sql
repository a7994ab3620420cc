-- Per origin airport and date, the most aircraft taxiing out in one minute, and when.
WITH f AS (
    SELECT DISTINCT * FROM flights
    WHERE cancelled = 0 AND departure_delay IS NOT NULL AND taxi_out > 0
      AND regexp_full_match(scheduled_departure_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
),
gone AS (
    SELECT origin_airport, taxi_out,
           make_date(year, month, day)::TIMESTAMP
             + to_minutes(60 * substr(scheduled_departure_time, 1, 2)::INT + substr(scheduled_departure_time, 3, 2)::INT
                          + departure_delay) AS gate_ts
    FROM f
),
minutes AS (
    SELECT origin_airport, unnest(generate_series(gate_ts, gate_ts + to_minutes(taxi_out - 1), INTERVAL 1 MINUTE)) AS taxi_ts FROM gone
),
queues AS (
    SELECT origin_airport, taxi_ts, COUNT(*) AS aircraft FROM minutes GROUP BY ALL
)
SELECT origin_airport, taxi_ts::DATE AS taxi_date, MAX(aircraft) AS peak_aircraft,
       (60 * hour(arg_max(taxi_ts, (aircraft, -epoch(taxi_ts)))) + minute(arg_max(taxi_ts, (aircraft, -epoch(taxi_ts)))))::INT AS peak_minute
FROM queues GROUP BY ALL
