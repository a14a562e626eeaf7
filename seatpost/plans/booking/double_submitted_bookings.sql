-- Confirmed bookings made at most ten minutes after an identical one.
WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER twins AS gap_us
    FROM bookings
    WHERE status = 'CONFIRMED' AND created_at IS NOT NULL
    WINDOW twins AS (PARTITION BY flight_id, passenger_name, passenger_email, seats
                     ORDER BY created_at, id)
)
SELECT id AS booking_id,
       last_value(if(gap_us <= 600000000, NULL, id) IGNORE NULLS) OVER chain AS original_id,
       gap_us, total_price
FROM gaps
WINDOW chain AS (PARTITION BY flight_id, passenger_name, passenger_email, seats
                 ORDER BY created_at, id)
QUALIFY gap_us <= 600000000
