-- Codes listed more than once in a dimension.
SELECT 'airlines' AS table_name, iata_code, COUNT(*) AS rows, COUNT(DISTINCT airline) AS names
FROM airlines GROUP BY iata_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'airports', iata_code, COUNT(*), COUNT(DISTINCT airport)
FROM airports GROUP BY iata_code HAVING COUNT(*) > 1
