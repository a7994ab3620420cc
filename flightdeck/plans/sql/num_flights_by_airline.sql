-- Monthly flights per airline name.
SELECT al.airline, f.month, f.year, COUNT(*) AS flights
FROM flights f
JOIN airlines al ON al.iata_code = f.airline
GROUP BY al.airline, f.month, f.year
ORDER BY al.airline, f.year, f.month
