-- The fewest legs, and their lowest fare, from the busiest airport to each other.
WITH RECURSIVE bookable AS (
    SELECT origin, destination, price
    FROM flights
    WHERE status = 'SCHEDULED' AND available_seats > 0
), busiest AS (
    SELECT origin FROM bookable GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), walks AS (
    SELECT origin AS airport, 0 AS legs, 0::HUGEINT AS fare FROM busiest
    UNION ALL
    SELECT destination, legs + 1, min(fare + price)
    FROM walks JOIN bookable ON origin = airport
    WHERE legs < (SELECT count(DISTINCT origin) FROM bookable)
    GROUP BY destination, legs
)
SELECT airport, min(legs) AS legs, arg_min(fare, legs)::DECIMAL(38, 0) AS fare
FROM walks
GROUP BY airport
