-- Active holds that have no confirmed booking or are not its first.
WITH holds AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM seat_reservations
    WHERE status = 'ACTIVE'
), checked AS (
    SELECT *,
           CASE WHEN booking_id NOT IN (
                    SELECT b.id::VARCHAR FROM bookings b WHERE b.status = 'CONFIRMED'
                ) THEN 'ORPHAN'
                WHEN id > min(id) OVER (PARTITION BY booking_id) THEN 'SURPLUS' END AS reason
    FROM holds
)
SELECT h.id AS hold_id, booking_id, reason, seat_count AS seats_returned, f.id AS flight_id,
       (f.available_seats + sum(seat_count) OVER (PARTITION BY f.id))::BIGINT AS available_seats
FROM checked h LEFT JOIN flights f ON f.id = flight
WHERE reason IS NOT NULL
