-- Each create and reserve, with the first active hold that its booking has in the snapshot.
SELECT seq, op, c.booking_id, min(h.id) AS hold_id, arg_min(h.flight_id, h.id) AS hold_flight_id,
       count(h.id) > 0 AS already_held
FROM booking_commands c
LEFT JOIN seat_reservations h ON h.booking_id = c.booking_id::VARCHAR AND h.status = 'ACTIVE'
WHERE op IN ('create', 'reserve')
GROUP BY seq, op, c.booking_id
