-- The flights after merging in the last valid line of each number and date.
WITH valid AS (
    SELECT *
    FROM schedule_feed
    WHERE length(flight_number) <= 10 AND length(airline) <= 100
      AND length(origin) <= 3 AND length(destination) <= 3
      AND departure_time IS NOT NULL AND arrival_time IS NOT NULL AND departure_date IS NOT NULL
      AND total_seats > 0 AND available_seats >= 0 AND price > 0
      AND status IN ('SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED')
), winners AS (
    SELECT *
    FROM valid
    QUALIFY line_id = max(line_id) OVER (PARTITION BY flight_number, departure_date)
)
SELECT flight_number, departure_date,
       CASE WHEN f.id IS NULL THEN 'INSERTED'
            WHEN w.airline <> f.airline OR w.origin <> f.origin OR w.destination <> f.destination
                 OR w.departure_time <> f.departure_time OR w.arrival_time <> f.arrival_time
                 OR w.price <> f.price OR w.status <> f.status THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS merge_action,
       f.id AS stored_id,
       coalesce(w.airline, f.airline) AS airline,
       coalesce(w.origin, f.origin) AS origin,
       coalesce(w.destination, f.destination) AS destination,
       coalesce(w.departure_time, f.departure_time) AS departure_time,
       coalesce(w.arrival_time, f.arrival_time) AS arrival_time,
       coalesce(f.total_seats, w.total_seats) AS total_seats,
       coalesce(f.available_seats, w.available_seats) AS available_seats,
       coalesce(w.price, f.price) AS price,
       coalesce(w.status, f.status) AS status
FROM flights f FULL JOIN winners w USING (flight_number, departure_date)
