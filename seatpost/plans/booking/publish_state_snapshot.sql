-- Control totals of the three booking tables.
SELECT table_name, status, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(seats)::BIGINT AS seat_sum, max(created_at) AS last_created_at
FROM (
    SELECT 'bookings' AS table_name, status, id, seats, created_at FROM bookings
    UNION ALL SELECT 'flights', status, id, available_seats, created_at FROM flights
    UNION ALL SELECT 'seat_reservations', status, id, seat_count, created_at FROM seat_reservations
)
GROUP BY table_name, status
