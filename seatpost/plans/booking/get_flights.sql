-- The answer to each request for one flight.
WITH asked AS (
    SELECT DISTINCT seq, split_part(url_path, '/', 3) AS id_text
    FROM api_requests
    WHERE http_method = 'GET' AND regexp_full_match(url_path, '/flights/[^/]+')
), numbered AS (
    SELECT seq,
           CASE WHEN regexp_full_match(id_text, ' *[+-]?[0-9]+ *')
                THEN try_cast(id_text AS BIGINT) END AS wanted
    FROM asked
)
SELECT seq,
       CASE WHEN wanted IS NULL THEN 'INVALID_ID' WHEN f.id IS NULL THEN 'NOT_FOUND'
            ELSE 'OK' END AS outcome,
       if(outcome = 'OK', 200, 500) AS http_status,
       f.id::VARCHAR AS id, airline, flight_number,
       if(outcome = 'OK', {'origin': origin, 'destination': destination}, NULL) AS route,
       departure_time, arrival_time, total_seats, available_seats, price, status,
       CASE WHEN outcome = 'OK' THEN coalesce(
           list_position(['SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED'], status), 0
       ) END AS status_code
FROM numbered LEFT JOIN flights f ON f.id = wanted
