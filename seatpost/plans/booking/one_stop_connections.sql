-- The number of one-stop trips, and the cheapest, for each search without a direct flight.
WITH searches AS (
    SELECT DISTINCT seq, params.origin, params.destination,
           try_cast(params.departure_date AS DATE) AS departure_date
    FROM api_requests
    WHERE http_method = 'GET' AND url_path = '/flights'
      AND params.origin IS NOT NULL AND params.destination IS NOT NULL
      AND (params.departure_date IS NULL
           OR regexp_full_match(params.departure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_cast(params.departure_date AS DATE) IS NOT NULL)
), bookable AS (
    SELECT * FROM flights WHERE status = 'SCHEDULED' AND available_seats > 0
), unserved AS (
    SELECT origin, destination, departure_date FROM searches WHERE origin <> destination
    EXCEPT
    SELECT origin, destination, departure_date FROM bookable
)
SELECT u.origin, u.destination, u.departure_date,
       count(*) OVER (PARTITION BY u.origin, u.destination, u.departure_date) AS trips,
       a.destination AS via, a.id AS first_flight_id, b.id AS second_flight_id,
       (a.price::HUGEINT + b.price)::DECIMAL(38, 0) AS total_price
FROM unserved u
JOIN bookable a ON a.origin = u.origin AND a.departure_date = u.departure_date
JOIN bookable b ON b.origin = a.destination AND b.destination = u.destination
WHERE a.destination NOT IN (u.origin, u.destination)
  AND b.departure_time BETWEEN a.arrival_time + INTERVAL 45 MINUTE
                           AND a.arrival_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY u.origin, u.destination, u.departure_date
                           ORDER BY total_price, a.id, b.id) = 1
