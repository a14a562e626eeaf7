-- The holds that bind seats.
SELECT id AS hold_id, booking_id AS reservation_id, flight_id, seat_count, status,
       1 AS status_code, expires_at AS expire_ts
FROM seat_reservations
WHERE status = 'ACTIVE'
