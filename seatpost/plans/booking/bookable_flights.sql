-- The flights that would accept a party of four.
SELECT id AS flight_id, origin, destination, departure_date, available_seats,
       try_cast(price::HUGEINT * 4 AS BIGINT) AS total_price
FROM flights
WHERE status = 'SCHEDULED' AND available_seats >= 4
