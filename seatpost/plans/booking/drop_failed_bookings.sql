-- Confirmed bookings without any hold.
SELECT id AS booking_id, flight_id, passenger_email, seats, total_price
FROM bookings
WHERE status = 'CONFIRMED' AND id::VARCHAR NOT IN (SELECT h.booking_id FROM seat_reservations h)
