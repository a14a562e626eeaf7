-- The answer to each request for one booking.
WITH asked AS (
    SELECT DISTINCT seq, split_part(url_path, '/', 3) AS id_text
    FROM api_requests
    WHERE http_method = 'GET' AND regexp_full_match(url_path, '/bookings/[^/]+')
), numbered AS (
    SELECT seq,
           CASE WHEN regexp_full_match(id_text, ' *[+-]?[0-9]+ *')
                THEN try_cast(id_text AS BIGINT) END AS wanted
    FROM asked
)
SELECT seq,
       CASE WHEN wanted IS NULL THEN 'INVALID_ID' WHEN b.id IS NULL THEN 'NOT_FOUND'
            ELSE 'OK' END AS outcome,
       CASE outcome WHEN 'OK' THEN 200 WHEN 'NOT_FOUND' THEN 404 ELSE 500 END AS http_status,
       b.id::VARCHAR AS id, flight_id, passenger_name, passenger_email, seats AS seat_count,
       total_price, status, created_at
FROM numbered LEFT JOIN bookings b ON b.id = wanted
