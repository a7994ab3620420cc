-- Late departures that were announced before their scheduled time, per airline.
WITH m AS (
    SELECT * REPLACE (upper(event_type) AS event_type) FROM flight_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
departed AS (
    SELECT *, event_ts - to_minutes(delay_minutes) AS scheduled FROM (
        SELECT * FROM m WHERE event_type = 'DEPARTED'
        QUALIFY row_number() OVER (PARTITION BY flight_date, airline, flight_number, origin_airport
                                   ORDER BY event_ts DESC, event_id DESC) = 1)
    WHERE delay_minutes >= 15
),
noticed AS (
    SELECT d.event_id, d.airline, d.delay_minutes, d.scheduled, n.event_ts AS notice_ts, n.delay_minutes AS announced
    FROM departed d LEFT JOIN m n
      ON n.event_type = 'DELAYED' AND n.delay_minutes IS NOT NULL AND n.event_ts < d.scheduled
     AND n.flight_date = d.flight_date AND n.airline = d.airline AND n.flight_number = d.flight_number
     AND n.origin_airport = d.origin_airport
    QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY n.event_ts DESC NULLS LAST, n.event_id DESC) = 1
)
SELECT airline, COUNT(*) AS late_departures, COUNT(announced) AS announced,
       AVG((epoch_us(scheduled) - epoch_us(notice_ts)) / 60000000.0) AS avg_notice_minutes,
       AVG(abs(announced - delay_minutes)) AS avg_error_minutes,
       COUNT(*) FILTER (WHERE announced < delay_minutes) AS understated
FROM noticed GROUP BY airline
