-- Rows whose cancellation flag, reason and arrival data disagree.
SELECT 'cancelled_without_reason' AS issue,
       COUNT(*) FILTER (WHERE cancelled = 1 AND cancellation_reason IS NULL) AS flights FROM flights
UNION ALL
SELECT 'reason_without_cancelled',
       COUNT(*) FILTER (WHERE cancellation_reason IS NOT NULL AND cancelled IS DISTINCT FROM 1) FROM flights
UNION ALL
SELECT 'reason_not_in_lookup',
       COUNT(*) FILTER (WHERE cancellation_reason IS NOT NULL AND cancellation_reason NOT IN ('A', 'B', 'C', 'D'))
FROM flights
UNION ALL
SELECT 'cancelled_with_arrival',
       COUNT(*) FILTER (WHERE cancelled = 1 AND arrival_time IS NOT NULL) FROM flights
