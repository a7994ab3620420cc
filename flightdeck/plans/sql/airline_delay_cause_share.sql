-- Positive delay minutes and their share per cause, airline code and year.
WITH p AS (
    SELECT airline, year,
           COALESCE(SUM(air_system_delay) FILTER (WHERE air_system_delay > 0), 0)::BIGINT AS air_system,
           COALESCE(SUM(security_delay) FILTER (WHERE security_delay > 0), 0)::BIGINT AS security,
           COALESCE(SUM(airline_delay) FILTER (WHERE airline_delay > 0), 0)::BIGINT AS carrier,
           COALESCE(SUM(late_aircraft_delay) FILTER (WHERE late_aircraft_delay > 0), 0)::BIGINT AS late_aircraft,
           COALESCE(SUM(weather_delay) FILTER (WHERE weather_delay > 0), 0)::BIGINT AS weather
    FROM flights
    GROUP BY ALL
),
t AS (
    SELECT *, air_system + security + carrier + late_aircraft + weather AS total
    FROM p
    WHERE air_system + security + carrier + late_aircraft + weather > 0
)
SELECT airline, year, 'Air System' AS delay_reason, air_system AS delay_minutes, air_system / total AS share FROM t
UNION ALL SELECT airline, year, 'Security', security, security / total FROM t
UNION ALL SELECT airline, year, 'Airline', carrier, carrier / total FROM t
UNION ALL SELECT airline, year, 'Late Aircraft', late_aircraft, late_aircraft / total FROM t
UNION ALL SELECT airline, year, 'Weather', weather, weather / total FROM t
