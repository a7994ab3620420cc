-- Flight rows per origin airport name and cancellation reason text.
WITH reasons(code, text) AS (
    VALUES ('A', 'Airline/Carrier'), ('B', 'Weather'), ('C', 'National Air System'), ('D', 'Security')
)
SELECT ap.airport, r.text AS cancellation_reason, COUNT(*) AS cancellation_count
FROM flights f
JOIN reasons r ON r.code = f.cancellation_reason
JOIN airports ap ON ap.iata_code = f.origin_airport
GROUP BY ap.airport, r.text
