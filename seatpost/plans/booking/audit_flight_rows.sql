-- Each way in which a flight contradicts itself.
WITH checked AS (
    SELECT id AS flight_id, flight_number,
           CAST(timezone('UTC', departure_time) AS DATE) AS departure_day,
           unnest([
               if(available_seats > total_seats, 'SEATS_ABOVE_TOTAL', NULL),
               if(arrival_time <= departure_time, 'ARRIVAL_NOT_AFTER_DEPARTURE', NULL),
               if(departure_date <> departure_day, 'DATE_MISMATCH', NULL),
               if(origin = destination, 'SAME_AIRPORT', NULL)
           ]) AS finding
    FROM flights
)
SELECT flight_id, finding, flight_number, departure_day
FROM checked
WHERE finding IS NOT NULL
