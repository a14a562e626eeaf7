-- Confirmed bookings on cancelled flights, with their refunds.
WITH standing AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM bookings
    WHERE status = 'CONFIRMED'
), holds AS (
    SELECT booking_id, arg_min(seat_count, id) AS seat_count
    FROM seat_reservations
    WHERE status = 'ACTIVE'
    GROUP BY booking_id
)
SELECT b.id AS booking_id, f.id AS flight_id, passenger_email, total_price AS refund,
       coalesce(h.seat_count, 0) AS seats_returned
FROM standing b
JOIN flights f ON f.id = flight AND f.status = 'CANCELLED'
LEFT JOIN holds h ON h.booking_id = b.id::VARCHAR
