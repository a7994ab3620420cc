-- Delay minutes by cause per airline code and month.
SELECT airline, year, month, COUNT(*) AS flights_with_causes,
       COALESCE(SUM(air_system_delay), 0)::BIGINT AS air_system_minutes,
       COALESCE(SUM(security_delay), 0)::BIGINT AS security_minutes,
       COALESCE(SUM(airline_delay), 0)::BIGINT AS airline_minutes,
       COALESCE(SUM(late_aircraft_delay), 0)::BIGINT AS late_aircraft_minutes,
       COALESCE(SUM(weather_delay), 0)::BIGINT AS weather_minutes
FROM flights
WHERE air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
   OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL
GROUP BY ALL
