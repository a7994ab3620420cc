-- Monthly share of cancelled rows per airline code.
SELECT airline, year, month, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled,
       (COUNT(*) FILTER (WHERE cancelled = 1)) / COUNT(*) AS cancellation_rate
FROM flights GROUP BY ALL
