-- Top 20 directed routes by flight rows in each year.
WITH r AS (
    SELECT year, origin_airport, destination_airport, COUNT(*) AS flights
    FROM flights
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY flights DESC,
           origin_airport COLLATE "C", destination_airport COLLATE "C") AS rank
    FROM r
)
SELECT year, rank::INT AS rank, origin_airport, destination_airport, flights
FROM ranked WHERE rank <= 20
