-- The flight numbers and dates that stored flights and feed lines carry more than once.
SELECT flight_number, departure_date, f.id AS stored_id, count(*) AS feed_lines,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(DISTINCT (s.airline, s.origin, s.destination, s.departure_time, s.arrival_time,
                       s.total_seats, s.available_seats, s.price, s.status)) AS versions
FROM schedule_feed s LEFT JOIN flights f USING (flight_number, departure_date)
WHERE flight_number IS NOT NULL AND departure_date IS NOT NULL
GROUP BY flight_number, departure_date, f.id
HAVING count(*) > 1 OR f.id IS NOT NULL
