-- The ten most delayed arrivals of each airline code.
WITH r AS (
    SELECT airline, year, month, day, flight_number, origin_airport, destination_airport,
           TRY_CAST(trim(arrival_delay) AS DOUBLE) AS arrival_delay_minutes
    FROM flights
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY airline ORDER BY arrival_delay_minutes DESC, year, month,
           day, flight_number COLLATE "C", origin_airport COLLATE "C",
           destination_airport COLLATE "C" NULLS LAST) AS rank
    FROM r WHERE arrival_delay_minutes IS NOT NULL
)
SELECT airline, rank::INT AS rank, year, month, day, flight_number, origin_airport, destination_airport,
       arrival_delay_minutes
FROM ranked WHERE rank <= 10
