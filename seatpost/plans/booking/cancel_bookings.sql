-- Each cancel, with the hold whose seats it returns.
WITH undos AS (
    SELECT seq, booking_id, seq = min(seq) OVER (PARTITION BY booking_id) AS is_first
    FROM (SELECT DISTINCT seq, booking_id FROM booking_commands WHERE op = 'cancel')
), holds AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(flight_id AS BIGINT) END AS flight
    FROM seat_reservations
    WHERE status = 'ACTIVE'
    QUALIFY id = min(id) OVER (PARTITION BY booking_id)
)
SELECT seq, u.booking_id,
       if(h.id IS NULL, 'NOT_FOUND', 'OK') AS outcome,
       if(h.id IS NULL, 500, 200) AS http_status,
       coalesce(is_first AND b.status = 'CONFIRMED', false) AS was_confirmed,
       h.id AS hold_id, h.seat_count AS seats_returned,
       (f.available_seats + sum(h.seat_count) OVER (PARTITION BY f.id ORDER BY seq))::BIGINT
           AS seats_left
FROM undos u
LEFT JOIN bookings b ON b.id = u.booking_id
LEFT JOIN holds h ON h.booking_id = if(is_first, u.booking_id::VARCHAR, NULL)
LEFT JOIN flights f ON f.id = h.flight
