-- The fate of each feed line, and the id of each flight that is loaded.
WITH valid AS (
    SELECT *
    FROM schedule_feed
    WHERE length(flight_number) <= 10 AND length(airline) <= 100
      AND length(origin) <= 3 AND length(destination) <= 3
      AND departure_time IS NOT NULL AND arrival_time IS NOT NULL AND departure_date IS NOT NULL
      AND total_seats > 0 AND available_seats >= 0 AND price > 0
      AND status IN ('SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED')
), admitted AS (
    SELECT min(line_id) AS line_id
    FROM valid ANTI JOIN flights USING (flight_number, departure_date)
    GROUP BY flight_number, departure_date
), numbered AS (
    SELECT line_id,
           (SELECT coalesce(max(id), 0) FROM flights) + row_number() OVER (ORDER BY line_id)
               AS flight_id
    FROM admitted
)
SELECT line_id,
       CASE WHEN line_id NOT IN (SELECT line_id FROM valid) THEN 'CONSTRAINT_VIOLATION'
            WHEN flight_id IS NULL THEN 'ALREADY_EXISTS' ELSE 'OK' END AS outcome,
       flight_id
FROM schedule_feed LEFT JOIN numbered USING (line_id)
