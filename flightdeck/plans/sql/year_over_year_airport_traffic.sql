-- Monthly departures per origin against the same month a year earlier.
WITH m AS (
    SELECT origin_airport, year, month, COUNT(*) AS departures
    FROM flights WHERE origin_airport IS NOT NULL GROUP BY ALL
)
SELECT a.origin_airport, a.year, a.month, a.departures, b.departures AS prior_departures,
       100.0 * (a.departures - b.departures) / b.departures AS change_pct
FROM m a LEFT JOIN m b
  ON b.origin_airport = a.origin_airport AND b.year = a.year - 1 AND b.month = a.month
