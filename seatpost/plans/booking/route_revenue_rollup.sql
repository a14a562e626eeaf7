-- Sales by airline, route and day, with subtotals.
WITH named AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM bookings
), sales AS (
    SELECT f.id, airline, origin, destination, departure_date, total_seats,
           sum(seats) FILTER (b.status = 'CONFIRMED') AS sold,
           sum(total_price) FILTER (b.status = 'CONFIRMED') AS earned,
           count(*) FILTER (b.status = 'CANCELLED') AS cancelled
    FROM flights f LEFT JOIN named b ON flight = f.id
    GROUP BY ALL
)
SELECT (grouping(airline) + grouping(origin) + grouping(departure_date))::INT AS rollup_level,
       airline, origin, destination, departure_date, count(*) AS flight_count,
       coalesce(sum(total_seats), 0)::BIGINT AS capacity,
       coalesce(sum(sold), 0)::BIGINT AS seats_sold,
       coalesce(sum(earned), 0)::DECIMAL(38, 0) AS revenue,
       coalesce(sum(cancelled), 0)::BIGINT AS cancelled_bookings,
       seats_sold / nullif(capacity, 0) AS load_factor
FROM sales
GROUP BY ROLLUP (airline, (origin, destination), departure_date)
