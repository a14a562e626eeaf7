-- Each valid search with each flight that it finds.
WITH searches AS (
    SELECT DISTINCT seq, params.origin, params.destination,
           try_cast(params.departure_date AS DATE) AS departure_date
    FROM api_requests
    WHERE http_method = 'GET' AND url_path = '/flights'
      AND params.origin IS NOT NULL AND params.destination IS NOT NULL
      AND (params.departure_date IS NULL
           OR regexp_full_match(params.departure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_cast(params.departure_date AS DATE) IS NOT NULL)
)
SELECT seq, f.id AS flight_id, flight_number, departure_time, available_seats, price, status
FROM searches s JOIN flights f USING (origin, destination)
WHERE s.departure_date IS NULL OR s.departure_date = f.departure_date
