-- Flights with codes spelled as in their lookup, where case and outer white space are all that differs.
WITH lookups AS (
    SELECT 'airline' AS kind, iata_code AS code FROM airlines
    UNION SELECT 'airport', iata_code FROM airports
    UNION SELECT 'reason', unnest(['A', 'B', 'C', 'D'])
),
plain AS (
    SELECT kind, trim(translate(code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), E' \t\r\n') AS plain,
           list(code) AS codes
    FROM lookups WHERE code IS NOT NULL GROUP BY ALL
),
single AS (
    SELECT kind, plain, codes[1] AS code FROM plain WHERE len(codes) = 1
)
SELECT f.* REPLACE (
    COALESCE(a.code, f.airline) AS airline, COALESCE(o.code, f.origin_airport) AS origin_airport,
    COALESCE(d.code, f.destination_airport) AS destination_airport,
    COALESCE(r.code, f.cancellation_reason) AS cancellation_reason)
FROM flights f
LEFT JOIN single a ON a.kind = 'airline'
  AND a.plain = trim(translate(f.airline, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), E' \t\r\n')
LEFT JOIN single o ON o.kind = 'airport'
  AND o.plain = trim(translate(f.origin_airport, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), E' \t\r\n')
LEFT JOIN single d ON d.kind = 'airport'
  AND d.plain = trim(translate(f.destination_airport, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), E' \t\r\n')
LEFT JOIN single r ON r.kind = 'reason'
  AND r.plain = trim(translate(f.cancellation_reason, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), E' \t\r\n')
