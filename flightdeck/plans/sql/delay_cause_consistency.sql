-- Rows failing each delay-cause consistency check.
WITH r AS (SELECT *, TRY_CAST(trim(arrival_delay) AS DOUBLE) AS a FROM flights)
SELECT 'guard_null_others_set' AS "check", COUNT(*) FILTER (WHERE air_system_delay IS NULL AND (
        security_delay IS NOT NULL OR airline_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL
        OR weather_delay IS NOT NULL)) AS flights FROM r
UNION ALL
SELECT 'causes_without_late_arrival', COUNT(*) FILTER (WHERE (air_system_delay IS NOT NULL
        OR security_delay IS NOT NULL OR airline_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL
        OR weather_delay IS NOT NULL) AND (a IS NULL OR a < 15)) FROM r
UNION ALL
SELECT 'late_arrival_without_causes', COUNT(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND a >= 15
        AND air_system_delay IS NULL AND security_delay IS NULL AND airline_delay IS NULL
        AND late_aircraft_delay IS NULL AND weather_delay IS NULL) FROM r
UNION ALL
SELECT 'sum_mismatch', COUNT(*) FILTER (WHERE air_system_delay IS NOT NULL AND security_delay IS NOT NULL
        AND airline_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND weather_delay IS NOT NULL
        AND air_system_delay + security_delay + airline_delay + late_aircraft_delay + weather_delay <> a) FROM r
