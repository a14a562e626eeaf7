-- The bookings of each email that was asked for, newest first.
SELECT row_number() OVER (PARTITION BY passenger_email ORDER BY b.id DESC) AS list_position,
       b.id::VARCHAR AS id, flight_id, passenger_name, passenger_email, seats AS seat_count,
       total_price, status, created_at
FROM bookings b
WHERE passenger_email IN (
    SELECT params.passenger_email
    FROM api_requests
    WHERE http_method = 'GET' AND url_path = '/bookings'
)
